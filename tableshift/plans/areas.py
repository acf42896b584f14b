"""Area-tree jobs: nested-set depth, ancestors, audits and interval rebuilds.

The legacy audit walked active areas one by one and counted the intervals
containing each with a query per area. Here every question is one distributed
plan over the whole table (see ``operators.hierarchy``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.hierarchy import (
    containment_pairs,
    descendant_count,
    nested_set_depth,
    nested_set_from_parents,
    parent_chains,
)
from tableshift.operators.intervals import stabbing_join
from tableshift.operators.joins import skew_join
from tableshift.plans.shop import shop_areas_from
from tableshift.sources.legacy import read_legacy


def _areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_legacy(spark, source_dir, "legacy_areas")


# ----------------------------------------------------------------- transforms
def childless_second_level(areas: DataFrame) -> DataFrame:
    """Active areas at nested-set depth 2 whose interval implies no descendants.

    ``areas`` is the migrated area table. Depth counts every row, active or
    not; only active rows are examined.
    """
    depth = nested_set_depth(areas, "area_id")
    return (
        areas.where(F.col("active") == 1)
        .where(descendant_count() == 0)
        .join(depth.where(F.col("depth") == 2), "area_id")
        .select("area_id", "area_name")
    )


def integrity_problems(areas: DataFrame) -> DataFrame:
    """``(area_id, problem)`` for every rule of a nested-set tree a row breaks."""
    a = areas.select(F.col("id").alias("area_id"), "parent_id", "lft", "rgt")
    null_interval = a.where(F.col("lft").isNull() | F.col("rgt").isNull()).select(
        "area_id", F.lit("null_interval").alias("problem")
    )
    inverted = a.where(F.col("lft") >= F.col("rgt")).select(
        "area_id", F.lit("inverted_interval").alias("problem")
    )
    ids = a.select(F.col("area_id").alias("parent_id"))
    dangling = (
        a.where(F.col("parent_id").isNotNull() & (F.col("parent_id") != 0))
        .join(ids, "parent_id", "left_anti")
        .select("area_id", F.lit("dangling_parent").alias("problem"))
    )
    bounds = a.select("area_id", F.explode(F.array_distinct(F.array("lft", "rgt"))).alias("bound")).where(
        F.col("bound").isNotNull()
    )
    shared_values = (
        bounds.groupBy("bound").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("bound")
    )
    shared = (
        bounds.join(shared_values, "bound", "left_semi")
        .select("area_id")
        .distinct()
        .select("area_id", F.lit("shared_bound").alias("problem"))
    )
    valid = a.where(F.col("lft").isNotNull() & F.col("rgt").isNotNull() & (F.col("lft") < F.col("rgt")))
    child = valid.select("area_id", "parent_id", F.col("lft").alias("c_l"), F.col("rgt").alias("c_r"))
    outer = valid.select(F.col("area_id").alias("o_id"), F.col("lft").alias("o_l"), F.col("rgt").alias("o_r"))
    expected = (
        stabbing_join(child, "c_l", outer, "o_l", "o_r")
        .where((F.col("o_l") < F.col("c_l")) & (F.col("o_r") > F.col("c_r")) & (F.col("o_id") != F.col("area_id")))
        .groupBy("area_id")
        .agg(
            F.max(
                F.struct(
                    F.col("o_l").alias("l"), (-F.col("o_r")).alias("neg_r"), (-F.col("o_id")).alias("neg_id")
                )
            ).alias("best")
        )
        .select("area_id", (-F.col("best.neg_id")).alias("expected"))
    )
    checked = child.join(expected, "area_id", "left")
    mismatch = checked.where(
        F.when(
            F.col("expected").isNull(),
            F.col("parent_id").isNotNull() & (F.col("parent_id") != 0),
        ).otherwise(F.col("parent_id").isNull() | (F.col("parent_id") != F.col("expected")))
    ).select("area_id", F.lit("parent_mismatch").alias("problem"))
    return null_interval.unionByName(inverted).unionByName(dangling).unionByName(shared).unionByName(mismatch)


def childless_by_parent(areas: DataFrame) -> DataFrame:
    """Active areas whose parent is a root and which no row names as parent."""
    a = areas.select("id", "parent_id", "name", "active")
    roots = a.where(F.col("parent_id").isNull() | (F.col("parent_id") == 0)).select(
        F.col("id").alias("parent_id")
    )
    named_parents = a.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("id")).distinct()
    candidates = a.where((F.col("active") == 1) & F.col("parent_id").isNotNull() & (F.col("parent_id") != 0))
    under_root = skew_join(candidates, roots, ["parent_id"], "left_semi", salt_by=["id"])
    return under_root.join(named_parents, "id", "left_anti").select(
        F.col("id").alias("area_id"), F.col("name").alias("area_name")
    )


# ----------------------------------------------------------------------- jobs
def tree_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested-set depth of every area: intervals containing it, itself included."""
    return nested_set_depth(_areas(spark, source_dir))


def tree_descendant_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descendants implied by each interval, ``floor((rgt - lft - 1) / 2)``."""
    return _areas(spark, source_dir).select(
        F.col("id").alias("area_id"), descendant_count().cast("long").alias("descendants")
    )


def area_ancestors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (area, containing area) pair, the area itself included."""
    pairs = containment_pairs(_areas(spark, source_dir))
    return pairs.select("area_id", "ancestor_id", (F.col("area_id") == F.col("ancestor_id")).alias("is_self"))


def audit_childless_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The debug audit: active depth-2 areas whose interval has no room for children."""
    return childless_second_level(shop_areas_from(_areas(spark, source_dir)))


def tree_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity_problems(_areas(spark, source_dir))


def area_depth_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth and root of every area by following parent pointers."""
    return parent_chains(_areas(spark, source_dir)).select("area_id", "depth", "root_id")


def area_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root-to-area path of names (``' / '``-joined) and of ids."""
    chains = parent_chains(_areas(spark, source_dir), name_col="name")
    return chains.select(
        "area_id",
        F.when(F.col("id_path").isNotNull(), F.array_join("name_path", " / ", "")).alias("path"),
        "id_path",
    )


def rebuild_area_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fresh nested-set intervals for every area on an unbroken parent chain."""
    areas = _areas(spark, source_dir)
    return nested_set_from_parents(parent_chains(areas), areas)


def childless_areas_by_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    return childless_by_parent(_areas(spark, source_dir))
