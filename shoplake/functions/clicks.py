"""Click events: flatten metadata, encode to topic payloads, decode payloads.

The same column expressions serve batch and streaming frames.

* Flatten: the click log's ``event_metadata`` is a Python dict literal whose
  keys are a subset of seven click columns. Absent keys and ``None`` give
  null, whole floats count as integers, unknown keys are ignored, and
  null or unparsable metadata keeps the event with seven null columns.
* Encode: one flat JSON object per event, keys in table order, nulls written
  as ``null``, non-ASCII kept, event_time as local ``...SSSSSS+0700`` text.
  The layout (``", "`` and ``": "`` separators, numbers as floats such as
  ``12.0``) is the one the topic already carries.
* Decode: a message value must be a single JSON object. Keys bind by name,
  unknown keys are ignored, whole numbers become int, other values null, and
  event_time keeps the wall-clock digits of its text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.literals import JSON_OPTIONS, is_dict_text, python_literal_to_json, whole_int
from shoplake.functions.times import parse_wall_clock, to_local_time, wire_time_text
from shoplake.schemas import CLICK_COLUMNS, CLICK_META_INT, CLICK_META_KEYS

_META_STRUCT = ", ".join(
    f"{k}: {'double' if k in CLICK_META_INT else 'string'}" for k in CLICK_META_KEYS
)
_META_SCHEMA = f"struct<{_META_STRUCT}>"
_MAP_SCHEMA = "map<string,string>"


def metadata_json(text: Column) -> Column:
    """Dict-literal metadata as JSON text, null unless the text is braced like a dict."""
    return F.when(is_dict_text(text), python_literal_to_json(text))


def metadata_map(text: Column) -> Column:
    """Metadata as ``map<string,string>`` (values as raw text, ``None`` as null); null when unparsable."""
    return F.from_json(metadata_json(text), _MAP_SCHEMA, JSON_OPTIONS)


def _typed_fields(parsed: Column) -> list:
    cols = []
    for k in CLICK_META_KEYS:
        v = parsed[k]
        cols.append((whole_int(v) if k in CLICK_META_INT else v).alias(k))
    return cols


def flatten_clicks(df: DataFrame) -> DataFrame:
    """Click log rows to the twelve click columns, event_time in local time with microseconds.

    The metadata is parsed once in its own projection; the seven columns are
    then read from the parsed struct (a malformed dict parses to all nulls).
    """
    parsed = F.from_json(metadata_json(F.col("event_metadata")), _META_SCHEMA, JSON_OPTIONS)
    step = df.select(
        "session_id", "event_name",
        to_local_time(F.col("event_time"), keep_fraction=True).alias("event_time"),
        "event_id", "traffic_source", parsed.alias("_meta"),
    )
    return step.select("session_id", "event_name", "event_time", "event_id", "traffic_source",
                       *_typed_fields(F.col("_meta")))


def _json_value(col: Column, is_number: bool) -> Column:
    """One JSON value as text; numbers written as floats (``12.0``), null as ``null``."""
    if is_number:
        text = F.when(col.isNotNull(), F.format_string("%.1f", col.cast("double")))
    else:
        # to_json escapes the text; strip the {"v": wrapper from {"v":"..."}
        wrapped = F.to_json(F.struct(col.alias("v")))
        text = F.when(col.isNotNull(), F.substring(wrapped, F.lit(6), F.length(wrapped) - F.lit(6)))
    return F.coalesce(text, F.lit("null"))


def encode_clicks(flat: DataFrame) -> DataFrame:
    """Flattened click rows to ``event_id`` and the JSON ``value`` text of their topic message."""
    parts = []
    for i, c in enumerate(CLICK_COLUMNS):
        col = F.col(c)
        if c == "event_time":
            col = wire_time_text(col)
        sep = "{" if i == 0 else ", "
        parts.append(F.lit(f'{sep}"{c}": '))
        parts.append(_json_value(col, c in CLICK_META_INT))
    parts.append(F.lit("}"))
    return flat.select("event_id", F.concat(*parts).alias("value"))


def is_json_object(value_text: Column) -> Column:
    """True when the text is one whole JSON object (not truncated, not another JSON type, nothing after it).

    The JSON reader stops at the end of the first value. Inside brackets, text after it breaks the array or adds to
    it. Text that closes the bracket itself hides what follows, but then one more value at the end is not counted.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value_text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), value_text, F.lit(",0]"))) == 2
    return F.coalesce(value_text.rlike(r"(?s)^\s*\{.*\}\s*$") & alone & (~F.contains(value_text, F.lit("]")) | followed), F.lit(False))


def decode_clicks(messages: DataFrame, keep=()) -> DataFrame:
    """Topic messages (a ``value`` column) to typed click rows; malformed messages are dropped.

    Columns named in ``keep`` (such as partition and offset) come first in the
    output. Use :func:`malformed` for the messages this leaves out. The JSON is
    parsed once per message, in its own projection.
    """
    text = F.col("value").cast("string")
    extra = list(keep)
    good = messages.select(*extra, text.alias("_text")).where(is_json_object(F.col("_text")))
    step = good.select(*extra, F.from_json(F.col("_text"), _wire_schema()).alias("_msg"))
    cols = []
    for c in CLICK_COLUMNS:
        v = F.col("_msg")[c]
        if c in CLICK_META_INT:
            v = whole_int(v)
        elif c == "event_time":
            v = parse_wall_clock(v, keep_fraction=True)
        cols.append(v.alias(c))
    return step.select(*extra, *cols)


def _wire_schema() -> str:
    fields = []
    for c in CLICK_COLUMNS:
        fields.append(f"{c}: {'double' if c in CLICK_META_INT else 'string'}")
    return "struct<" + ", ".join(fields) + ">"


def malformed(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a single JSON object: partition, offset, timestamp, value text."""
    text = F.col("value").cast("string")
    return messages.where(~is_json_object(text)).select(
        "partition", "offset", "timestamp", text.alias("value"))
