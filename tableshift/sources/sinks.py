"""Writing target tables.

A target is a Parquet folder. ``replace_table`` is the full refresh (the old
rows are discarded and the new ones loaded in one job commit), and ``truncate_table`` empties a table while keeping its schema.
Each returns the table as read back from storage, so callers continue from
the committed data rather than re-running the lineage that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def truncate_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Empty the table at ``path``, keeping ``schema``; returns the empty table."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders below ``root`` whose write was committed, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(p.getName() for p in found if fs.exists(p.suffix("/_SUCCESS")))
