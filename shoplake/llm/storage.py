"""Tables that a job writes once and reads again, in the folder all executors share."""

import uuid

from pyspark.sql import DataFrame

from shoplake.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table under the session's checkpoint folder.

    The rows are computed once, lost executors cost nothing, and Spark knows
    the table's size when it plans the joins that follow.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
