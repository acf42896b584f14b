"""The ten table mappings against their reference SQL, plus hand-built cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tableshift.plans import shop, shop_sql
from tableshift.plans.targets import TARGETS

CASES = [
    ("migrate_areas", "shop_areas", shop_sql.SHOP_AREAS_SQL),
    ("migrate_users", "shop_user", shop_sql.SHOP_USER_SQL),
    ("migrate_members", "shop_member", shop_sql.SHOP_MEMBER_SQL),
    ("migrate_members_ci", "shop_member", shop_sql.SHOP_MEMBER_CI_SQL),
    ("migrate_orders", "shop_order", shop_sql.SHOP_ORDER_SQL),
    ("migrate_order_goods", "shop_order_goods", shop_sql.SHOP_ORDER_GOODS_SQL),
    ("migrate_coupons", "shop_coupon", shop_sql.SHOP_COUPON_SQL),
    ("migrate_coupons_ci", "shop_coupon", shop_sql.SHOP_COUPON_CI_SQL),
    ("migrate_coupon_numbers", "shop_coupon_number", shop_sql.SHOP_COUPON_NUMBER_SQL),
    ("migrate_coupon_numbers_ci", "shop_coupon_number", shop_sql.SHOP_COUPON_NUMBER_CI_SQL),
    ("migrate_refunds", "shop_refundment_doc", shop_sql.SHOP_REFUNDMENT_DOC_SQL),
    ("migrate_payments", "shop_collection_doc", shop_sql.SHOP_COLLECTION_DOC_SQL),
    ("migrate_payments_ci", "shop_collection_doc", shop_sql.SHOP_COLLECTION_DOC_CI_SQL),
    ("migrate_comments", "shop_comment", shop_sql.SHOP_COMMENT_SQL),
]


@pytest.mark.parametrize("job,target,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, job, target, sql):
    df = getattr(shop, job)(spark, sf_dir)
    assert [f.name for f in df.schema] == [f.name for f in TARGETS[target].schema]
    assert [f.dataType for f in df.schema] == [f.dataType for f in TARGETS[target].schema]
    assert_same_rows(df, sql, sf_dir)


def test_rerun_writes_identical_table(spark, sf_dir):
    first = sorted(shop.migrate_coupons(spark, sf_dir).collect())
    second = sorted(shop.migrate_coupons(spark, sf_dir).collect())
    assert first == second


def test_time_shift_is_wall_clock(spark):
    # 2014-03-09 02:30 does not exist in New York; wall-clock arithmetic ignores that.
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2014-12-31 20:00:00' AS a, TIMESTAMP_NTZ'2014-03-09 00:30:00' AS b,"
        " CAST(NULL AS TIMESTAMP_NTZ) AS c"
    )
    from tableshift.functions.columns import shift_hours

    row = df.select(shift_hours("a"), shift_hours("b"), shift_hours("c")).first()
    assert row[0] == dt.datetime(2015, 1, 1, 4, 0)
    assert row[1] == dt.datetime(2014, 3, 9, 8, 30)
    assert row[2] is None


def test_enum_and_flag_recoding(spark):
    from tableshift.functions.columns import invert_flag, recode_nullable_enum

    df = spark.createDataFrame([(None,), (0,), (1,), (2,)], "v int")
    got = {r.v: (r.e, r.f) for r in df.select("v", recode_nullable_enum("v").alias("e"),
                                              invert_flag("v").alias("f")).collect()}
    assert got == {None: (0, None), 0: (1, 1), 1: (2, 0), 2: (3, 1)}


def _coupons(spark, rows):
    cols = ["id", "coupon_string", "obtain_reason", "coupon_name", "limit_price", "discount_fee",
            "coupon_start", "coupon_end", "updated_at", "coupon_number", "user_id", "is_used",
            "order_id", "created_at"]
    from tableshift.sources.legacy import LEGACY_SCHEMAS

    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, LEGACY_SCHEMAS["legacy_coupons"])


def test_campaign_numbering_and_links(spark):
    d = dt.datetime
    coupons = _coupons(spark, [
        {"id": 1, "coupon_string": "A", "coupon_start": d(2014, 1, 1), "user_id": 7},
        {"id": 2, "coupon_string": "A", "coupon_start": d(2014, 3, 1), "obtain_reason": "late"},
        {"id": 3, "coupon_string": "B", "coupon_start": d(2014, 2, 1), "user_id": 8, "is_used": None},
        {"id": 4, "coupon_string": "C", "user_id": 9},
        {"id": 5, "coupon_string": "it's", "user_id": 9, "discount_fee": Decimal("3.00")},
        {"id": 6, "coupon_string": "x"},
        {"id": 7, "coupon_string": "X"},
        {"id": 8, "coupon_string": None, "user_id": 1},
    ])
    campaigns = shop.shop_coupon_from(coupons)
    ids = {r.old_string: r.id for r in campaigns.collect()}
    # NULL starts first, then by latest start; ties by string in binary order.
    assert ids == {"C": 1, "X": 2, "it's": 3, "x": 4, "B": 5, "A": 6}
    a = campaigns.where("old_string = 'A'").first()
    assert a.obtain_reason is None  # taken from the lowest id row, NULL included
    assert a.startTime == d(2014, 3, 1, 8)
    numbers = {r.id: r for r in shop.shop_coupon_number_from(coupons, campaigns).collect()}
    assert set(numbers) == {1, 3, 4, 5}
    assert numbers[3].isUse == 1 and numbers[3].order_id == 0
    assert numbers[5].cid == ids["it's"] and numbers[5].money == Decimal("3.00")
    ci = {r.old_string: r.id for r in shop.shop_coupon_from(coupons, True).collect()}
    assert "X" not in ci and "x" in ci


def test_salted_lookup_equals_plain_join(spark, sf_dir):
    from tableshift.operators.joins import skew_join
    from tableshift.sources.legacy import read_legacy

    items = read_legacy(spark, sf_dir, "legacy_order_items")
    orders = read_legacy(spark, sf_dir, "legacy_orders").select(
        F.col("id").alias("order_id"), F.col("salt"))
    salted = skew_join(items, orders, ["order_id"], "left", hot_rows=3, max_broadcast_bytes=0)
    plain = items.join(orders, ["order_id"], "left").select(*salted.columns)
    assert salted.count() == items.count()
    assert sorted(salted.collect()) == sorted(plain.collect())
    for how in ("inner", "left_semi", "left_anti"):
        s = skew_join(items, orders, ["order_id"], how, hot_rows=3, max_broadcast_bytes=0)
        p = items.join(orders, ["order_id"], how).select(*s.columns)
        assert sorted(s.collect()) == sorted(p.collect()), how


def test_user_load_reports_duplicate_emails(spark, sf_dir):
    import os

    from tableshift.plans import quality

    written = shop.migrate_users(spark, sf_dir)
    folder = os.path.dirname(os.path.dirname(written.inputFiles()[0]))
    report = spark.read.parquet(os.path.join(folder, "_reports", "duplicate_emails"))
    assert sorted(report.collect()) == sorted(quality.check_unique_email(spark, sf_dir).collect())
    assert report.count() > 0


def test_campaign_keys_stable_under_repartitioning(spark, sf_dir):
    from tableshift.sources.legacy import read_legacy

    coupons = read_legacy(spark, sf_dir, "legacy_coupons")
    base = sorted(shop.shop_coupon_from(coupons).collect())
    assert sorted(shop.shop_coupon_from(coupons.repartition(13, "user_id")).collect()) == base
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        distributed = shop.shop_coupon_from(coupons.repartition(5))
        assert sorted(distributed.collect()) == base
        assert sorted(r.id for r in distributed.collect()) == list(range(1, len(base) + 1))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
