"""The shuffle path of every skew-safe join, forced on: no broadcast, tiny hot-key bound.

At test sizes every lookup side fits the broadcast bound, so these cases turn
broadcasting off and mark any key with more than 20 rows as hot, which makes
the salted joins run on real data.
"""

import pytest

from conftest import assert_same_rows
from tableshift.plans import areas, areas_sql, audits, audits_sql, shop, shop_sql

CASES = [
    (shop.migrate_comments, shop_sql.SHOP_COMMENT_SQL),
    (shop.migrate_coupon_numbers, shop_sql.SHOP_COUPON_NUMBER_SQL),
    (areas.tree_depth, areas_sql.TREE_DEPTH_SQL),
    (areas.area_ancestors, areas_sql.AREA_ANCESTORS_SQL),
    (areas.tree_integrity_audit, areas_sql.TREE_INTEGRITY_AUDIT_SQL),
    (areas.childless_areas_by_parent, areas_sql.CHILDLESS_AREAS_BY_PARENT_SQL),
    (audits.orphan_comments, audits_sql.ORPHAN_COMMENTS_SQL),
    (audits.payments_without_order, audits_sql.PAYMENTS_WITHOUT_ORDER_SQL),
]


@pytest.fixture()
def shuffle_only(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.tableshift.hotKeyRows", "20")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for key in ("spark.tableshift.hotKeyRows",):
        spark.conf.unset(key)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_salted_shuffle_path(shuffle_only, sf_dir, job, sql):
    assert_same_rows(job(shuffle_only, sf_dir), sql, sf_dir)


def test_parent_chains_on_shuffle_path(shuffle_only, sf_dir, spark):
    salted = sorted(areas.area_paths(shuffle_only, sf_dir).collect())
    rebuilt = sorted(areas.rebuild_area_intervals(shuffle_only, sf_dir).collect())
    for key in ("spark.tableshift.hotKeyRows", "spark.sql.autoBroadcastJoinThreshold"):
        spark.conf.unset(key)
    assert salted == sorted(areas.area_paths(spark, sf_dir).collect())
    assert rebuilt == sorted(areas.rebuild_area_intervals(spark, sf_dir).collect())


def test_hot_key_is_spread_over_tasks(spark):
    """A key holding a third of the rows lands in several tasks, not one."""
    from pyspark.sql import functions as F

    from tableshift.operators.joins import skew_join

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 30000).select(
            F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("k")
        )
        small = spark.range(0, 30000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
        joined = skew_join(big, small, ["k"], "left", hot_rows=1000, max_broadcast_bytes=0, salt_by=["id"])
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 30000
        # Unsalted, one task would hold the 10,000 hot rows plus its share of the rest.
        assert max(per_task) < 7500
        plain = big.join(small, ["k"], "left")
        assert sorted(joined.collect()) == sorted(plain.select(*joined.columns).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
