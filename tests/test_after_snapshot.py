"""Jobs for the time after the snapshot: changes, merged accounts, later loads and published sets."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tableshift.operators.compare import table_changes
from tableshift.operators.joins import hot_keys
from tableshift.plans import audits, campaigns, changes_sql, cutover, places, shop
from tableshift.plans.targets import TARGETS
from tableshift.sources.legacy import LEGACY_SCHEMAS, read_legacy


def frame(spark, table, rows):
    schema = LEGACY_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def target(spark, table, rows):
    schema = TARGETS[table].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def same_rows(one, other):
    return sorted(map(str, one.collect())) == sorted(map(str, other.select(*one.columns).collect()))


def test_cutover_builds_orders_and_comments_anew(spark, sf_dir):
    report = {r.table_name: r for r in cutover.cut_over_migration(spark, sf_dir).collect()}
    written = spark.read.parquet(shop.job_dir(spark, sf_dir, "cut_over_migration") + "/shop_order")
    assert_same_rows(written, changes_sql.UPSERT_ORDERS_FROM_CHANGES_SQL, sf_dir)
    before = shop.shop_order_from(read_legacy(spark, sf_dir, "legacy_orders")).count()
    orders = report["shop_order"]
    assert orders.n_rows == written.count() == before + orders.n_added - orders.n_removed
    assert orders.n_changed and report["shop_comment"].n_changed
    assert all(r.n_added == r.n_changed == r.n_removed == 0 for r in report.values() if r.table_name not in ("shop_order", "shop_comment"))


def test_table_changes_sees_moved_nulls(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", "b"), (3, None, None), (4, "x", "y")], "id long, a string, b string")
    new = spark.createDataFrame([(1, None, "a"), (2, "b", "b"), (3, None, None), (5, "x", "y")], "id long, a string, b string")
    assert tuple(table_changes(old, new, "id").first()) == (4, 1, 1, 1)
    assert tuple(table_changes(old.where("false"), new.where("false"), "id").first()) == (0, 0, 0, 0)


# ------------------------------------------------------------- payments, areas
def test_resent_receipts_are_one_payment(spark):
    def receipt(i, order, trade, amount):
        return {"id": i, "order_id": order, "ali_trade_no": trade, "amount": None if amount is None else Decimal(amount)}

    receipts = target(spark, "shop_collection_doc", [
        receipt(2, 1, "t", "9.00"), receipt(1, 1, "t", "5.00"), receipt(3, 1, None, "1.00"), receipt(4, 1, None, "1.00"),
        receipt(5, 2, "t", None), receipt(6, 3, "u", "2.00"), receipt(7, 99, "v", "2.00"), receipt(8, 6, "w", "3.00"),
    ])
    orders = target(spark, "shop_order", [
        {"id": i, "status": s, "order_amount": None if a is None else Decimal(a)}
        for i, s, a in [(1, 1, "7.00"), (2, 2, "0.00"), (3, 0, "2.00"), (4, 3, "1.00"), (5, 0, "1.00"), (6, 10, None), (7, 5, "1.00"), (8, None, None)]
    ])
    got = {r.id: (r.n_payments, r.paid_amount, r.finding) for r in audits.orders_against_payments(orders, receipts).collect()}
    assert got == {3: (1, Decimal(2), "unexpected"), 4: (0, Decimal(0), "missing"), 6: (1, Decimal(3), "amount_differs")}


AREAS = [
    (1, 0, "North "), (2, 0, "South"), (3, 1, "Mill"), (4, 2, "Mill"), (5, 4, "Old"), (6, 4, "Old  "), (7, 3, "New"),
    (8, 0, None), (9, 8, "Lost"), (10, 77, "Gone"), (11, 12, "A"), (12, 11, "B"), (13, 0, "SouthMill"),
]


def test_equal_names_under_different_parents(spark):
    areas = target(spark, "shop_areas", [{"area_id": i, "parent_id": p, "area_name": n} for i, p, n in AREAS])
    wanted = [("North", "Mill", "New"), ("South ", "Mill", "Old"), ("South", "Mill", "New"), ("South", None, "Old"), ("", "Mill", None), (None,) * 3, ("north", "Mill", "New")]
    orders = target(spark, "shop_order", [dict(zip(("id", "province", "city", "area"), (i, *w))) for i, w in enumerate(wanted)])
    got = {r.id: tuple(r)[1:] for r in places.orders_in_areas(orders, areas).collect()}
    none = (None, None, None)
    assert got == {0: (1, 3, 7), 1: (2, 4, 5), 2: (2, 4, None), 3: (2, None, None), 4: none, 5: none, 6: none}

    addresses = ["SouthMillOld 5", "SouthMillO", "NorthMill", " North", "Lost", "Gone", "AB", "", None, "Sou"]
    members = target(spark, "shop_member", [{"user_id": i, "contact_addr": a} for i, a in enumerate(addresses)])
    got = {r.user_id: r.area_id for r in places.members_in_areas(members, areas).collect()}
    assert got == {0: 5, 1: 4, 2: 3, **{i: None for i in range(3, 10)}}


# ------------------------------------------------------- later loads, versions
def test_later_loads_keep_campaign_ids(spark, scratch_dir):
    def coupon(i, code, start):
        return {"id": i, "coupon_string": code, "coupon_start": dt.datetime(2013, 1, start), "user_id": i}

    first = [coupon(1, "b", 2), coupon(2, "a", 5)]
    later = [*first, coupon(3, "c", 1), coupon(4, "d", 3), coupon(5, "b", 9)]
    ids = lambda df: {r.old_string: r.id for r in df.collect()}
    assert ids(campaigns.load_coupons(frame(spark, "legacy_coupons", first), scratch_dir)) == {"b": 1, "a": 2}
    for _ in range(2):
        loaded = campaigns.load_coupons(frame(spark, "legacy_coupons", later), scratch_dir)
        assert ids(loaded) == {"b": 1, "a": 2, "c": 3, "d": 4}
        assert {r.id: r.cid for r in spark.read.parquet(scratch_dir + "/shop_coupon_number").collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1}
    assert loaded.where("old_string = 'b'").first().startTime == dt.datetime(2013, 1, 9, 8)
    assert campaigns.load_coupons(frame(spark, "legacy_coupons", []), scratch_dir + "/none").isEmpty()


def test_a_hot_key_gets_more_salts_as_it_grows(spark):
    def salts(rows):
        df = spark.range(rows).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"))
        return hot_keys(df, ["k"], 100).first()["__skew_hot"]

    assert (salts(900), salts(9000)) == (3, 30)
