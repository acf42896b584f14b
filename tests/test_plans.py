"""Physical plans: filters reach the scan, no nested loops, no Python UDFs."""

from tableshift.plans import areas, shop
from tableshift.sources.legacy import read_legacy


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_order_filter_is_pushed_into_the_scan(spark, sf_dir):
    plan = _plan(shop.shop_order_from(read_legacy(spark, sf_dir, "legacy_orders")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all(f in pushed[0] for f in ("GreaterThan(id,0)", "IsNotNull(items_total_price)"))


def test_comment_lookup_prunes_columns(spark, sf_dir):
    comments = read_legacy(spark, sf_dir, "legacy_comments")
    items = read_legacy(spark, sf_dir, "legacy_order_items")
    orders = read_legacy(spark, sf_dir, "legacy_orders")
    plan = _plan(shop.shop_comment_from(comments, items, orders))
    assert "ReadSchema: struct<id:bigint,salt:string,created_at:timestamp_ntz>" in plan
    assert "ReadSchema: struct<id:bigint,order_id:bigint>" in plan


def test_interval_jobs_plan_no_nested_loop(spark, sf_dir):
    for df in (areas.tree_depth(spark, sf_dir), areas.area_ancestors(spark, sf_dir),
               areas.tree_integrity_audit(spark, sf_dir)):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_python_udfs(spark, sf_dir):
    for df in (areas.area_ancestors(spark, sf_dir), shop.migrate_coupons_ci(spark, sf_dir),
               shop.migrate_members_ci(spark, sf_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_shuffle_path_joins_on_salted_keys(spark, sf_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        comments = read_legacy(spark, sf_dir, "legacy_comments")
        items = read_legacy(spark, sf_dir, "legacy_order_items")
        orders = read_legacy(spark, sf_dir, "legacy_orders")
        plan = _plan(shop.shop_comment_from(comments, items, orders))
        # Every shuffled join carries the salt; the broadcast joins only tag hot keys.
        sections = [sec for sec in plan.split("\n\n") if sec.strip()]
        shuffled = [sec for sec in sections if "SortMergeJoin" in sec.splitlines()[0]]
        assert shuffled and all("__skew_salt" in sec for sec in shuffled)
        depth_plan = _plan(areas.tree_depth(spark, sf_dir))
        assert "NestedLoop" not in depth_plan and "Cartesian" not in depth_plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
