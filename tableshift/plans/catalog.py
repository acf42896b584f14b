"""The schema catalog of the ten targets: how each is patched, and what its table holds.

The migration does not create the new shop's tables but changes them. The patches
are derived from the schema before and after. The attributes listed here are read
back from the written tables, so the catalog shows what was stored with the data and
not what the code declares; rows, NULLs and longest texts stand beside them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.profile import null_profile, union_all
from tableshift.operators.schema import derive_patches, schema_rows
from tableshift.plans.migration import migrated_targets
from tableshift.plans.shop import job_dir
from tableshift.plans.targets import TARGET_ORDER, TARGETS

CATALOG_SCHEMA = (
    "table_name string, position int, column_name string, data_type string, required boolean, "
    "max_length int, default_value string, comment string, change string"
)


def stored_catalog(targets: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of the written tables, and for each column that the patches drop."""
    rows = []
    for t in TARGET_ORDER:
        kinds = {p.column: p.kind for p in derive_patches(TARGETS[t].old_schema, TARGETS[t].schema)}
        rows.extend((*row[:-1], kinds.get(row[2])) for row in schema_rows(targets[t].schema, t))
        rows.extend((t, None, c, None, False, None, None, None, kind) for c, kind in kinds.items() if kind == "drop")
    return targets[TARGET_ORDER[0]].sparkSession.createDataFrame(rows, CATALOG_SCHEMA)


def target_schema_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patched schema of every target column, as stored, joined with a profile of its values."""
    written = migrated_targets(spark, source_dir)
    observed = union_all([null_profile(written[t], t) for t in TARGET_ORDER]).select(
        "table_name", "column_name", "n_rows", "n_null", F.col("max_length").alias("observed_max_length")
    )
    # Without a given schema the reader takes the one stored in the files, attributes included.
    root = job_dir(spark, source_dir, "migrate_all")
    stored = {t: spark.read.parquet(posixpath.join(root, t)) for t in TARGET_ORDER}
    return stored_catalog(stored).join(observed, ["table_name", "column_name"], "left")
