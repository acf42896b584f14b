"""Planning jobs over the legacy sources: extraction, key ranges and profiles."""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.profile import (
    distinct_profile,
    key_quantiles,
    null_profile,
    top_values,
    union_all,
)
from tableshift.plans.shop import job_dir
from tableshift.sources.key_ranges import range_counts, read_ranges, write_by_range
from tableshift.sources.legacy import ALL_TABLES, LEGACY_SCHEMAS, SNAPSHOT_TABLES, read_legacy
from tableshift.sources.sinks import replace_table

# Sources the legacy load copied in key ranges.
BATCHED_SOURCES = ("legacy_users", "legacy_orders", "legacy_order_items", "legacy_alipay_notifies")

# Large sources worth splitting for parallel extraction.
SPLIT_SOURCES = (
    "legacy_users",
    "legacy_orders",
    "legacy_order_items",
    "legacy_coupons",
    "legacy_alipay_notifies",
    "legacy_comments",
)

# Join and grouping keys of the migration, which decide its shuffle balance.
SKEW_KEYS = (
    ("legacy_order_items", "order_id"),
    ("legacy_order_items", "product_id"),
    ("legacy_comments", "order_item_id"),
    ("legacy_coupons", "coupon_string"),
    ("legacy_alipay_notifies", "order_id"),
    ("legacy_orders", "user_id"),
)


def table_id_stats(df: DataFrame, table: str) -> DataFrame:
    return df.agg(
        F.max("id").alias("max_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("id") > 0).alias("n_positive"),
    ).select(F.lit(table).alias("table_name"), "max_id", F.col("n_rows").cast("long"), F.col("n_positive").cast("long"))


def source_max_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's largest id, which is not its row count, beside the counts."""
    return union_all([table_id_stats(read_legacy(spark, source_dir, t), t) for t in SNAPSHOT_TABLES])


def key_range_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per non-empty key range ``(1000 b, 1000 (b + 1)]`` of each batched source."""
    return union_all(
        [
            range_counts(read_legacy(spark, source_dir, t)).select(F.lit(t).alias("table_name"), "*")
            for t in BATCHED_SOURCES
        ]
    )


def scan_key_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a positive id, stored by key range and read back, tagged with their range."""
    path = posixpath.join(job_dir(spark, source_dir, "scan_key_ranges"), "legacy_order_items")
    write_by_range(read_legacy(spark, source_dir, "legacy_order_items"), path)
    return read_ranges(spark, path, LEGACY_SCHEMAS["legacy_order_items"])


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blank strings and longest value of every source column."""
    return union_all([null_profile(read_legacy(spark, source_dir, t), t) for t in ALL_TABLES])


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every source column (about 1% error)."""
    return union_all([distinct_profile(read_legacy(spark, source_dir, t), t) for t in ALL_TABLES])


def key_quantile_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """101 id bounds per large source splitting it into 100 balanced ranges."""
    return union_all([key_quantiles(read_legacy(spark, source_dir, t), t) for t in SPLIT_SOURCES])


def join_key_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent values of each join and grouping key."""
    return union_all([top_values(read_legacy(spark, source_dir, t), t, c) for t, c in SKEW_KEYS])


def stage_sources(spark: SparkSession, source_dir: str, staging_dir: str) -> DataFrame:
    """Copy the seven snapshot tables, schema-checked, into ``staging_dir``.

    A missing or retyped column stops the job before anything is written.
    The seven copies run as concurrent Spark jobs.
    Returns ``(table_name, n_rows, min_id, max_id)`` counted from the staged copies.
    """
    frames = {t: read_legacy(spark, source_dir, t) for t in SNAPSHOT_TABLES}

    def stage(t: str) -> DataFrame:
        return replace_table(frames[t], posixpath.join(staging_dir, t))

    with ThreadPoolExecutor(max_workers=4) as pool:
        staged_tables = dict(zip(SNAPSHOT_TABLES, pool.map(stage, SNAPSHOT_TABLES)))
    parts = []
    for t, staged in staged_tables.items():
        parts.append(
            staged.agg(
                F.count(F.lit(1)).cast("long").alias("n_rows"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
            ).select(F.lit(t).alias("table_name"), "n_rows", "min_id", "max_id")
        )
    return union_all(parts)


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the snapshot below the session's target folder and report it."""
    return stage_sources(spark, source_dir, job_dir(spark, source_dir, "extract_sources"))
