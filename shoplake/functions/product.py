"""Catalogue cleaning: null tokens, the integer year and the brand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.config import AUDIENCE_WORDS, NULL_TOKENS


def null_tokens(col: Column, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of the null tokens; other text is kept byte for byte."""
    return F.when(~col.isin(list(tokens)), col)


def null_text_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Apply :func:`null_tokens` to every string column of a frame."""
    return df.select([
        null_tokens(F.col(f.name), tokens).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def year_of(text: Column) -> Column:
    """Catalogue year text to int: the number truncated toward zero; unknown gives 0."""
    return F.coalesce(text.try_cast("double").try_cast("int"), F.lit(0))


def _audience_pattern(words) -> str:
    alternatives = "|".join(w.lower() for w in sorted(words, key=len, reverse=True))
    # shortest prefix, then whitespace, then an audience word ending at a word boundary
    return r"(?isU)^(.*?)\s+(?:" + alternatives + r")\b"


def brand_of(name: Column, words=AUDIENCE_WORDS) -> Column:
    """Brand from a display name: the text before the first audience word, else the first word.

    Leading and trailing (Unicode) whitespace is removed; null or blank names give null.
    """
    pattern = _audience_pattern(words)
    before_word = F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))
    first_word = F.nullif(F.regexp_extract(name, r"(?U)(\S+)", 1), F.lit(""))
    brand = F.coalesce(before_word, first_word)
    return F.regexp_replace(brand, r"(?U)^\s+|\s+$", "")
