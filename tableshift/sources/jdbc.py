"""Loading target tables into a relational database over JDBC.

Each table is emptied in place with ``TRUNCATE`` (the table, its indexes and
comments stay) and loaded by parallel batched inserts, one connection per
partition. For MySQL targets ``tinyInt1isBit=false`` keeps one-wide
``TINYINT`` code columns as integers, and times are sent as written, without
a zone conversion. Rows are counted back from the database after the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MYSQL_URL_OPTIONS = "tinyInt1isBit=false&zeroDateTimeBehavior=CONVERT_TO_NULL&useLegacyDatetimeCode=false"


def load_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict,
    partitions: int = 16,
    batch_size: int = 1000,
) -> None:
    """Replace the rows of ``table`` with ``df``, keeping the table definition."""
    (
        df.repartition(partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .option("sessionInitStatement", "SET time_zone = '+00:00'")
        .jdbc(url, table, properties=properties)
    )


def count_rows(spark: SparkSession, url: str, table: str, properties: dict) -> int:
    """Rows of ``table`` as the database counts them."""
    return spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties=properties).first().n
