"""Zoned time text to local wall-clock time, and back to wire text.

Exports write instants as ISO text with ``Z``, ``+00:00`` or ``+07:00``; some
rows lack a zone (read as UTC) and some are unparsable (null). The stored
warehouse type is ``timestamp_ntz`` holding the shop's local wall-clock time.
All arithmetic here is on ``timestamp_ntz`` values, so results do not depend
on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.config import LOCAL_ZONE

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ISO date and time, optional fraction, optional zone
_ISO = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,9})?\s*(Z|[+-]\d{2}:?\d{2})?\s*$"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})\s*$"


def is_iso_time(text: Column) -> Column:
    """True for zoned or zoneless ISO time text with a valid calendar date and time."""
    return text.rlike(_ISO) & parse_wall_clock(text).isNotNull()


def parse_wall_clock(text: Column, keep_fraction: bool = True) -> Column:
    """The digits of the text as ``timestamp_ntz``, ignoring any zone suffix."""
    wall = F.when(text.rlike(_ISO), F.regexp_replace(text, _ZONE_SUFFIX, "").try_cast("timestamp_ntz"))
    if keep_fraction:
        return wall
    micros = ntz_epoch_micros(wall)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(1_000_000)), F.expr(_EPOCH))


def to_local_time(text: Column, keep_fraction: bool = True, zone: str = LOCAL_ZONE) -> Column:
    """Zoned (or zoneless = UTC) ISO text to wall-clock ``timestamp_ntz`` in ``zone``.

    With ``keep_fraction=False`` the fraction of a second is dropped, never rounded.
    Null or unparsable text gives null. Zoneless text gets an explicit ``Z``
    so the session time zone never takes part; the instant then goes through
    epoch microseconds to a UTC wall clock and on to ``zone``.
    """
    # once the ISO pattern matched, a zone shows as a final Z or a sign 5 or 6 characters from the end
    t = F.btrim(text, F.lit(" \t\n\r\f\u000b"))
    has_zone = (F.substring(t, -1, 1) == "Z") | F.substring(t, -6, 1).isin("+", "-") | \
        F.substring(t, -5, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    instant = F.when(text.rlike(_ISO), zoned.try_cast("timestamp"))
    micros = F.unix_micros(instant)
    if not keep_fraction:
        micros = micros - F.pmod(micros, F.lit(1_000_000))
    utc = F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_to_utc(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local wall-clock ``timestamp_ntz`` to UTC wall-clock ``timestamp_ntz``."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)


def zone_offset_text(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """The numeric offset (+HHMM) of ``zone`` at a local wall-clock time."""
    minutes = F.timestamp_diff("MINUTE", local_to_utc(local, zone), local)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
                    F.lpad((a % 60).cast("string"), 2, "0"))


def wire_time_text(local: Column, zone: str = LOCAL_ZONE) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss.SSSSSS+0700`` (the topic's event_time text)."""
    return F.when(local.isNotNull(),
                  F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSSSSS"), zone_offset_text(local, zone)))


def whole_second_text(local: Column) -> Column:
    """Local time as ``yyyy-MM-dd HH:mm:ss`` (the staging files' time text)."""
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


def month_start(local: Column) -> Column:
    """First day of the local calendar month, as a date."""
    return F.trunc(F.to_date(local), "month")


def hour_start(local: Column) -> Column:
    """The local time truncated to the hour, as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local),
                                F.lit(0), F.lit(0))
