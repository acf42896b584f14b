"""Extraction by half-open key ranges.

The legacy load copied each table in ranges ``(lo, lo + width]`` of its integer
key, starting at 0, so keys ``<= 0`` were never copied. Here the ranges are a
column (``batch``) rather than a loop: a Parquet scan keeps the ``id > 0``
filter in the scan, and a JDBC read turns the ranges into one predicate per
task, so many ranges are read in parallel and the result does not depend on
how ranges are grouped into tasks. ``write_by_range`` stores a table clustered by
key, so that reading some ranges opens only the files that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_WIDTH = 1000


def batch_of(key: str = "id", width: int = DEFAULT_WIDTH):
    """The range holding a key: ``floor((key - 1) / width)``, in whole numbers throughout."""
    place = F.col(key).cast("long") - 1
    return F.call_function("div", place - F.pmod(place, F.lit(width)), F.lit(width))


def scan_key_ranges(df: DataFrame, key: str = "id", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows with a positive key, each once, tagged with the range holding it."""
    return df.where(F.col(key) > 0).withColumn("batch", batch_of(key, width))


SPAN_BATCHES = 1000  # ranges in one folder


def write_by_range(df: DataFrame, path: str, key: str = "id", width: int = DEFAULT_WIDTH, span: int = SPAN_BATCHES) -> None:
    """Write the rows with a positive key below ``path``, one folder for every ``span`` ranges.

    Rows are dealt out by key, so each folder gets few, large files, and none of them
    mixes distant keys. That also narrows the key statistics in each file.
    """
    rows = scan_key_ranges(df, key, width).withColumn("span", F.call_function("div", F.col("batch"), F.lit(span)))
    rows.repartitionByRange(key).write.mode("overwrite").partitionBy("span").parquet(path)


def read_ranges(
    spark: SparkSession, path: str, schema: T.StructType, first: int = 0, last: int | None = None, span: int = SPAN_BATCHES
) -> DataFrame:
    """The rows of the ranges ``first`` to ``last`` (default: all) of a table that ``write_by_range`` wrote."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("span", T.LongType())])
    rows = spark.read.schema(stored).parquet(path).where((F.col("span") >= first // span) & (F.col("batch") >= first))
    if last is not None:
        rows = rows.where((F.col("span") <= last // span) & (F.col("batch") <= last))
    return rows.drop("span")


def range_counts(df: DataFrame, key: str = "id", width: int = DEFAULT_WIDTH) -> DataFrame:
    """``(batch, range_lo, range_hi, n_rows)`` for every non-empty range."""
    return (
        scan_key_ranges(df.select(key), key, width)
        .groupBy("batch")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "batch",
            (F.col("batch") * width).alias("range_lo"),
            ((F.col("batch") + 1) * width).alias("range_hi"),
            "n_rows",
        )
    )


def range_predicates(max_key: int, width: int = DEFAULT_WIDTH, tasks: int = 64, key: str = "id") -> list[str]:
    """JDBC predicates covering ``(0, max_key]`` in ranges of ``width``.

    Consecutive ranges are grouped into at most ``tasks`` predicates, one per
    read task; every positive key up to ``max_key`` falls in exactly one.
    """
    if max_key is None or max_key <= 0:
        return []
    n_ranges = (max_key + width - 1) // width
    per_task = max(1, -(-n_ranges // tasks))
    preds = []
    for first in range(0, n_ranges, per_task):
        lo = first * width
        hi = min(n_ranges, first + per_task) * width
        preds.append(f"{key} > {lo} AND {key} <= {hi}")
    return preds


def read_jdbc_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    key: str = "id",
    width: int = DEFAULT_WIDTH,
    tasks: int = 64,
) -> DataFrame:
    """Read a database table by key ranges, in parallel, with a ``batch`` column.

    The largest key is fetched first with one small query; the ranges then
    become per-task predicates, so no range is read twice and none is missed.
    """
    top = (
        spark.read.jdbc(url, f"(SELECT MAX({key}) AS m FROM {table}) t", properties=properties)
        .first()
        .m
    )
    preds = range_predicates(int(top) if top is not None else 0, width, tasks, key)
    if not preds:
        return spark.read.jdbc(url, table, properties=properties).where(F.lit(False))
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties)
    return df.withColumn("batch", batch_of(key, width))
