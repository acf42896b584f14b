"""Resuming a batched order load from its last finished key range.

The order load copies key ranges ``(w * b, w * (b + 1)]``, ``w = 1000``. After
each committed append it records the last finished range in a small progress
table beside the target. A resumed load reads that record (or, without one,
derives it from the largest id already loaded, since ranges finish whole),
appends only the ranges above it in one parallel job and records the new
progress. Whichever of the two is further counts, so neither a missing nor an
outdated record loads a range twice. Finished ranges are never reloaded, so every row lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.plans import shop
from tableshift.plans.targets import TARGETS
from tableshift.sources.key_ranges import DEFAULT_WIDTH
from tableshift.streaming.sources import is_dir

PROGRESS = "_progress"
PROGRESS_SCHEMA = "last_batch long, range_hi long"


def progress_path(table_dir: str) -> str:
    """The progress record lives beside the table, not inside its folder."""
    return table_dir.rstrip("/") + PROGRESS


def record_progress(spark: SparkSession, table_dir: str, finished_batches: int, width: int = DEFAULT_WIDTH) -> None:
    """Record that ranges ``0 .. finished_batches - 1`` are loaded."""
    spark.createDataFrame(
        [(finished_batches - 1, finished_batches * width)], PROGRESS_SCHEMA
    ).coalesce(1).write.mode("overwrite").parquet(progress_path(table_dir))


def finished_batches(spark: SparkSession, table_dir: str, width: int = DEFAULT_WIDTH) -> int:
    """How many leading key ranges are already loaded."""
    marker, recorded = progress_path(table_dir), 0
    if is_dir(spark, marker):
        row = spark.read.schema(PROGRESS_SCHEMA).parquet(marker).agg(F.max("last_batch").alias("b")).first()
        recorded = 0 if row.b is None else int(row.b) + 1
    if not is_dir(spark, table_dir):
        return 0  # a record without its table tells nothing
    top = spark.read.schema(TARGETS["shop_order"].schema).parquet(table_dir).agg(F.max("id").alias("m")).first().m
    # A load that stopped between its append and its record has more than it recorded.
    return max(recorded, 0 if top is None or top <= 0 else -(-int(top) // width))


def resume_order_load(
    spark: SparkSession, orders: DataFrame, table_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Append the order ranges a stopped load did not finish; returns the table."""
    done = finished_batches(spark, table_dir, width)
    todo = shop.shop_order_from(orders).where(F.col("id") > F.lit(done * width))
    todo.write.mode("append").parquet(table_dir)
    top = orders.where(shop.order_is_migrated()).agg(F.max("id").alias("m")).first().m
    total = 0 if top is None else -(-int(top) // width)
    record_progress(spark, table_dir, max(done, total), width)
    return spark.read.schema(TARGETS["shop_order"].schema).parquet(table_dir)
