"""Headered CSV: the raw export scan and the gzip staging area.

Raw exports quote text with double quotes and double the quotes inside.
Spark's CSV reader would otherwise treat a backslash as the escape and
silently drop surplus fields; here surplus fields mark the line through a
``_corrupt_record`` column, and null tokens become null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.config import NULL_TOKENS
from shoplake.functions.product import null_tokens
from shoplake.sources.warehouse import latest_version, new_version_name

# Spark trims whitespace around values when writing CSV unless told not to;
# text must survive a staging round trip byte for byte.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    tokens=NULL_TOKENS, multi_line: bool = False, files_at_once: int = None) -> DataFrame:
    """Read a headered CSV with a declared schema; with ``files_at_once`` as a stream that takes so many files a time.

    Text fields equal to a null token become null. The result has an extra
    ``_corrupt_record`` column, non-null for lines that do not fit the
    schema (for example a line with a surplus field).
    """
    full = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType(), True)])
    reader = spark.readStream.option("maxFilesPerTrigger", files_at_once) if files_at_once else spark.read
    df = (reader.options(**CSV_OPTIONS)
          .option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("multiLine", str(multi_line).lower())
          .schema(full)
          .csv(path))
    return df.select(
        *[null_tokens(F.col(f.name), tokens).alias(f.name) if isinstance(f.dataType, T.StringType)
          else F.col(f.name) for f in schema.fields],
        "_corrupt_record")


def staging_path(root: str, table: str, start: str, end: str, mode: str) -> str:
    """Folder of one staged batch: ``root/table/start_end_mode`` (colons removed from the interval)."""
    if mode not in ("full", "incremental"):
        raise ValueError(f"mode must be 'full' or 'incremental', not {mode!r}")
    clean = lambda s: str(s).replace(":", "").replace(" ", "T")
    return f"{root.rstrip('/')}/{table}/{clean(start)}_{clean(end)}_{mode}"


def write_staged(df: DataFrame, path: str) -> str:
    """Write a batch as gzip CSV parts with a header; a rerun replaces the batch.

    Times are written as ``yyyy-MM-dd HH:mm:ss``, nulls as empty fields and
    quotes doubled inside quoted fields. Each run writes a new version folder
    under ``path`` and readers take the newest committed one, so a rerun
    replaces the batch without deleting anything a reader may be using.
    """
    loc = f"{path.rstrip('/')}/{new_version_name()}"
    (df.write.mode("errorifexists")
     .options(**CSV_OPTIONS)
     .option("compression", "gzip")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("nullValue", "")
     .csv(loc))
    return loc


def read_staged(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a staged batch back as text columns bound by header name, in ``ddl`` order.

    Columns stay text so that type conformance can be checked before anything
    is written (see :mod:`shoplake.operators.conform`). A header that lacks a
    declared column fails the read.
    """
    names = [p.strip().split(" ")[0] for p in ddl.split(",")]
    loc = latest_version(spark, path.rstrip("/"))
    if loc is None:
        raise LookupError(f"no staged batch under {path}")
    # Staged files are gzip (never split), so multi-line parsing costs nothing and keeps
    # newlines inside quoted values. Nulls were written as unquoted empty fields; a
    # null token that never occurs keeps a quoted "" as the empty string.
    raw = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").option("multiLine", "true")
           .option("nullValue", "\u0000").csv(loc))
    missing = [n for n in names if n not in raw.columns]
    if missing:
        raise ValueError(f"staged batch at {path} lacks columns {missing}")
    return raw.select(*names)
