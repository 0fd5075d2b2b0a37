"""Read Python-literal text (carts, click metadata) with Spark's JSON reader.

The exports write lists and dicts with Python's ``repr``: single or double
quotes, ``None``/``True``/``False`` and floats such as ``2.0``. Spark's JSON
parser already accepts single quotes; the main rewrite needed is of the three
bare Python constants, and it must not touch text inside quoted strings
(search phrases contain the word "None"). The pattern below walks quoted
strings as whole tokens and rewrites a constant only outside them; possessive
quantifiers keep it linear on very long texts. Python also writes some
characters, such as a no-break space, as ``\\xa0``; JSON knows them as ``\\u00a0``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything up to the next bare Python constant, skipping quoted strings.
_PREFIX = r"""\G((?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|(?!(?:None|True|False)\b)[^'"])*+)"""

# A two-digit escape whose own backslash is not escaped.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"

# Parser options: Python escapes such as \' are not JSON escapes.
JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowSingleQuotes": "true"}


def python_literal_to_json(text: Column) -> Column:
    """Rewrite bare None/True/False outside quoted strings, and two-digit escapes, as JSON writes them.

    The rewrites run only on text that contains one of the words or escapes at
    all, which most rows do not.
    """
    out = F.regexp_replace(text, _HEX_ESCAPE, r"$1\\u00$2")
    for word, json_word in (("None", "null"), ("True", "true"), ("False", "false")):
        out = F.regexp_replace(out, _PREFIX + word + r"\b", "$1" + json_word)
    return F.when(text.rlike(r"\b(None|True|False)\b|\\x"), out).otherwise(text)


def is_list_text(text: Column) -> Column:
    """True when the text is bracketed like a list (the JSON reader alone would wrap a bare dict)."""
    return text.rlike(r"(?s)^\s*\[.*\]\s*$")


def is_dict_text(text: Column) -> Column:
    """True when the text is braced like a dict."""
    return text.rlike(r"(?s)^\s*\{.*\}\s*$")


def whole_int(value: Column) -> Column:
    """A double that holds a whole number in 32-bit range as int; anything else null."""
    return F.when(
        (value == F.floor(value)) & (value >= -2147483648) & (value <= 2147483647),
        value.cast("int"),
    )
