"""Final cutover: the ten target tables as of the end of the change log.

The migration runs from a snapshot, and the old shop goes on selling meanwhile. At
cutover the change log brings the orders up to date, all ten tables are built anew
from them, and a report says what differs from the tables of the snapshot.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.compare import table_changes
from tableshift.plans.changes import current_orders
from tableshift.plans.migration import migrated_targets, write_targets
from tableshift.plans.shop import job_dir
from tableshift.plans.targets import TARGET_ORDER, TARGETS
from tableshift.sources.legacy import read_legacy, read_snapshot
from tableshift.sources.sinks import replace_table


def compare_targets(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows, n_added, n_changed, n_removed)`` for each of the ten targets."""
    found = None
    for name in TARGET_ORDER:
        key = TARGETS[name].key[0] if TARGETS[name].key else "id"
        part = table_changes(old[name], new[name], key).select(F.lit(name).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def write_current_targets(spark: SparkSession, source_dir: str, target_dir: str) -> dict[str, DataFrame]:
    """Write the ten targets below ``target_dir`` from the snapshot and all changes after it."""
    sources = read_snapshot(spark, source_dir)
    current = current_orders(sources["legacy_orders"], read_legacy(spark, source_dir, "legacy_order_changes"))
    # Both the orders and the comments read it.
    current = replace_table(current, posixpath.join(target_dir, "_staging", "legacy_orders"))
    return write_targets({**sources, "legacy_orders": current}, target_dir)


def cut_over_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all ten targets as of the end of the change log; report what changed since the snapshot."""
    written = write_current_targets(spark, source_dir, job_dir(spark, source_dir, "cut_over_migration"))
    return compare_targets(migrated_targets(spark, source_dir), written)
