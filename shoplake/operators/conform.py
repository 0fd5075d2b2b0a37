"""Schema conformance: coerce text columns to declared types and report what does not fit.

A warehouse load rejects a whole batch when one value does not fit its
column type. Here every value is converted with ``try_cast`` and a violation
is non-null input with null output, so the violations are an ordinary
DataFrame that can be counted or shown before anything is written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _convert(col, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, T.TimestampNTZType):
        return col.try_cast("timestamp_ntz")
    if isinstance(data_type, T.DateType):
        return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), col.try_cast("date"))
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        # integers only: "2.5" or "1e3" do not fit an integer column
        return F.when(col.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(col).try_cast(data_type))
    return col.try_cast(data_type)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name from a frame of text, converted to their declared types."""
    return df.select(*[_convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def conformance_violations(df: DataFrame, schema: T.StructType, row_key: str) -> DataFrame:
    """One row per (row, column) whose non-null text does not convert: row_key, column_name, raw_value."""
    checks = [
        F.when(F.col(f.name).isNotNull() & _convert(F.col(f.name), f.dataType).isNull(),
               F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("raw_value")))
        for f in schema.fields if not isinstance(f.dataType, T.StringType)
    ]
    if not checks:
        return df.sparkSession.createDataFrame([], "row_key string, column_name string, raw_value string")
    bad = df.select(F.col(row_key).cast("string").alias("row_key"),
                    F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    return bad.select("row_key", "v.column_name", "v.raw_value")
