"""Session settings the jobs rely on."""

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set from the session's configuration.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used as is. Only when nothing is configured (a local run or a test) a folder
    under the warehouse root is chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
