"""Hand-derived cases for the mappings and checks, on rows the tests build."""

import datetime as dt
from decimal import Decimal
from tableshift.plans import audits, shop
from tableshift.sources.legacy import LEGACY_SCHEMAS


def _frame(spark, table, rows):
    names = LEGACY_SCHEMAS[table].names
    return spark.createDataFrame(
        [tuple(r.get(c) for c in names) for r in rows], LEGACY_SCHEMAS[table]
    )


def test_payment_texts_and_resends(spark):
    t = dt.datetime(2014, 1, 1, 20, 0)
    notifies = _frame(spark, "legacy_alipay_notifies", [
        {"id": 1, "order_id": 7, "total_fee": Decimal("12.50"), "notify_time": t,
         "trade_status": "TRADE_SUCCESS", "notify_id": "n1"},
        {"id": 2, "order_id": 7, "total_fee": Decimal("12.50"), "notify_time": t,
         "trade_status": "TRADE_SUCCESS", "notify_id": "n1"},
        {"id": 3, "order_id": 7, "trade_status": "TRADE_FINISHED"},
        {"id": 4, "order_id": 8, "trade_status": "TRADE_SUCCESS "},
        {"id": 0, "order_id": 9, "trade_status": "TRADE_SUCCESS"},
    ])
    receipts = {r.id: r for r in shop.shop_collection_doc_from(notifies).collect()}
    assert set(receipts) == {1, 2}
    r = receipts[1]
    assert (r.ali_total_fee, r.ali_notify_time, r.time) == ("12.50", "2014-01-01 20:00:00", dt.datetime(2014, 1, 2, 4))
    assert set(r.id for r in shop.shop_collection_doc_from(notifies, True).collect()) == {1, 2, 4}
    dup = audits.receipts_per_order(shop.shop_collection_doc_from(notifies)).first()
    assert (dup.order_id, dup.n_receipts, dup.n_notify_ids, dup.total_amount) == (7, 2, 1, Decimal("25.00"))


def test_dropped_order_keeps_its_line_and_comment(spark):
    created = dt.datetime(2013, 5, 1, 10, 0)
    orders = _frame(spark, "legacy_orders", [
        {"id": 1, "salt": "NO1", "items_total_price": None, "created_at": created},
        {"id": 2, "salt": "NO2", "items_total_price": Decimal("5.00"), "created_at": created},
    ])
    items = _frame(spark, "legacy_order_items", [{"id": 10, "order_id": 1}, {"id": 11, "order_id": 99}])
    comments = _frame(spark, "legacy_comments", [
        {"id": 100, "order_item_id": 10, "disabled": 2},
        {"id": 101, "order_item_id": None, "disabled": None},
        {"id": 102, "order_item_id": 55, "disabled": 1},
        {"id": 103, "order_item_id": 11, "disabled": 0},
    ])
    assert [r.id for r in shop.shop_order_from(orders).collect()] == [2]
    assert sorted(r.id for r in shop.shop_order_goods_from(items).collect()) == [10, 11]
    got = {r.id: (r.order_no, r.time, r.status) for r in shop.shop_comment_from(comments, items, orders).collect()}
    assert got == {
        100: ("NO1", dt.datetime(2013, 5, 1, 18, 0), 1),
        101: (None, None, None),
        102: (None, None, 0),
        103: (None, None, 1),
    }
    reasons = {r.id: r.reason for r in audits.comments_without_order(comments, items, orders).collect()}
    assert reasons == {101: "no_line", 102: "line_missing", 103: "order_missing"}
    lines = {r.id: r.reason for r in audits.orphan_lines(items, orders).collect()}
    assert lines == {10: "order_dropped", 11: "order_missing"}


def test_descendant_count_rounds_down(spark):
    from tableshift.operators.hierarchy import descendant_count

    df = spark.createDataFrame([(1, 10), (3, 4), (3, 5), (3, 3), (None, None)], "lft int, rgt int")
    got = [r.d for r in df.select(descendant_count().alias("d")).collect()]
    assert got == [4, 0, 0, -1, -1]
