"""Header normalization: camelCase export headers to snake_case columns."""

import re

from pyspark.sql import DataFrame

_CAMEL_BOUNDARY = re.compile(r"([a-z])([A-Z])")


def to_snake_case(name: str) -> str:
    """Underscore between an ASCII lower-case letter and the capital after it, then lower-case.

    ``customerID`` gives ``customer_id``; ``HTTPCode`` gives ``httpcode``;
    ``line1Text`` gives ``line1text``.
    """
    return _CAMEL_BOUNDARY.sub(r"\1_\2", name).lower()


def snake_case_names(names) -> list:
    """New names for a list of headers; raises if two headers collide."""
    new = [to_snake_case(n) for n in names]
    seen = {}
    for old, n in zip(names, new):
        if n in seen:
            raise ValueError(f"headers {seen[n]!r} and {old!r} both become {n!r}")
        seen[n] = old
    return new


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column of a batch to snake_case (a metadata-only projection)."""
    return df.toDF(*snake_case_names(df.columns))
