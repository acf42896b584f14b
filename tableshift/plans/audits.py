"""Audits of what the migration keeps, drops and links.

Each job explains one kind of loose end of the legacy data -- order lines
without a migrated order, comments without an order, unissued campaigns,
duplicate receipts -- or reconciles row counts between sources and targets.
Lookups against orders are skew-safe joins; per-key summaries are map-side
combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.joins import lookup
from tableshift.plans import shop
from tableshift.plans.migration import migrated_targets
from tableshift.sources.legacy import read_legacy, read_snapshot


def _order_status(orders: DataFrame) -> DataFrame:
    """One row per legacy order id: whether the order load keeps it."""
    return orders.select("id", shop.order_is_migrated().alias("migrated"))


def _order_reason(order_id: str = "order_id", migrated: str = "_ts_migrated"):
    return (
        F.when(F.col(order_id).isNull(), "null_order")
        .when(F.col(migrated).isNull(), "order_missing")
        .when(~F.col(migrated), "order_dropped")
    )


# ----------------------------------------------------------------- transforms
def orphan_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    goods = shop.shop_order_goods_from(items).select("id", "order_id")
    j = lookup(goods, _order_status(orders), "order_id", "id", {"migrated": "_ts_migrated"}, salt_by=["id"])
    return j.withColumn("reason", _order_reason()).where(F.col("reason").isNotNull()).select(
        "id", "order_id", "reason"
    )


def comments_without_order(comments: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    c = comments.select("id", "order_item_id")
    lines = items.select("id", "order_id", F.lit(True).alias("_found"))
    with_line = lookup(
        c, lines, "order_item_id", "id", {"order_id": "_ts_order_id", "_found": "_ts_line"}, salt_by=["id"]
    )
    heads = orders.select("id", "salt", "created_at", F.lit(True).alias("_found"))
    with_order = lookup(
        with_line,
        heads,
        "_ts_order_id",
        "id",
        {"salt": "_ts_salt", "created_at": "_ts_created", "_found": "_ts_order"},
        salt_by=["id"],
        materialize=True,
    )
    reason = (
        F.when(F.col("order_item_id").isNull(), "no_line")
        .when(F.col("_ts_line").isNull(), "line_missing")
        .when(F.col("_ts_order_id").isNull(), "no_order")
        .when(F.col("_ts_order").isNull(), "order_missing")
        .when(F.col("_ts_salt").isNull() | F.col("_ts_created").isNull(), "order_fields_null")
    )
    return with_order.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "id", "order_item_id", "reason"
    )


def campaign_usage(coupons: DataFrame, campaigns: DataFrame, numbers: DataFrame) -> DataFrame:
    per_campaign = numbers.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_issued"),
        F.count_if(F.col("isUse") == 1).alias("n_used"),
        F.countDistinct("userid").alias("n_holders"),
        F.count_if(F.col("order_id") != 0).alias("n_with_order"),
    )
    return campaigns.select(F.col("id").alias("cid"), "old_string").join(per_campaign, "cid", "left").select(
        "cid",
        "old_string",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_issued", "n_used", "n_holders", "n_with_order")],
    )


def campaigns_never_issued(coupons: DataFrame, campaigns: DataFrame, numbers: DataFrame) -> DataFrame:
    per_string = coupons.where(F.col("coupon_string").isNotNull()).groupBy(
        F.col("coupon_string").alias("old_string")
    ).agg(F.count(F.lit(1)).alias("n_coupons"))
    issued = numbers.select(F.col("cid").alias("id")).distinct()
    return (
        campaigns.select("id", "old_string")
        .join(issued, "id", "left_anti")
        .join(per_string, "old_string", "left")
        .select("id", "old_string", F.coalesce(F.col("n_coupons"), F.lit(0)).cast("long").alias("n_coupons"))
    )


def receipts_per_order(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_receipts"),
            F.countDistinct("ali_notify_id").alias("n_notify_ids"),
            F.sum("amount").alias("total_amount"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .where(F.col("n_receipts") > 1)
    )


def receipts_without_order(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    r = receipts.select("id", "order_id", "amount")
    j = lookup(r, _order_status(orders), "order_id", "id", {"migrated": "_ts_migrated"}, salt_by=["id"])
    return j.withColumn("reason", _order_reason()).where(F.col("reason").isNotNull()).select(
        "id", "order_id", "amount", "reason"
    )


def resent_notifications(notifies: DataFrame) -> DataFrame:
    return (
        notifies.where(F.col("notify_id").isNotNull())
        .groupBy("notify_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("notify_time").alias("first_time"),
            F.max("notify_time").alias("last_time"),
            F.countDistinct("trade_status").alias("n_statuses"),
            F.count_if(F.col("trade_status") == shop.SUCCESS_STATUS).alias("n_success"),
        )
        .where(F.col("n_rows") > 1)
    )


def row_reconciliation(sources: dict[str, DataFrame], targets: dict[str, DataFrame]) -> DataFrame:
    """Source rows, rows skipped by key, filtered, merged, and target rows."""
    pos = F.col("id") > 0

    def stats(table, skip_key, filtered=None):
        src = sources[table]
        aggs = [F.count(F.lit(1)).alias("n_source")]
        aggs.append((F.count_if(~pos) if skip_key else F.lit(0)).alias("n_skipped_key"))
        cond = filtered if filtered is not None else F.lit(False)
        aggs.append(F.count_if((pos if skip_key else F.lit(True)) & cond).alias("n_filtered"))
        return src.agg(*aggs)

    def target_count(name):
        return targets[name].agg(F.count(F.lit(1)).alias("n_target"))

    specs = [
        ("shop_areas", "legacy_areas", False, None),
        ("shop_user", "legacy_users", True, None),
        ("shop_member", "legacy_users", True, None),
        ("shop_order", "legacy_orders", True, F.col("items_total_price").isNull()),
        ("shop_order_goods", "legacy_order_items", True, None),
        ("shop_coupon", "legacy_coupons", False, F.col("coupon_string").isNull()),
        (
            "shop_coupon_number",
            "legacy_coupons",
            False,
            F.col("coupon_string").isNull() | F.col("user_id").isNull(),
        ),
        (
            "shop_collection_doc",
            "legacy_alipay_notifies",
            True,
            F.coalesce(F.col("trade_status") != shop.SUCCESS_STATUS, F.lit(True)),
        ),
        ("shop_comment", "legacy_comments", False, None),
    ]
    parts = []
    for target, source, skip, filtered in specs:
        s = stats(source, skip, filtered)
        t = target_count(target)
        row = s.withColumn("_k", F.lit(1)).join(t.withColumn("_k", F.lit(1)), "_k")
        merged = (
            F.col("n_source") - F.col("n_skipped_key") - F.col("n_filtered") - F.col("n_target")
            if target == "shop_coupon"
            else F.lit(0)
        )
        parts.append(
            row.select(
                F.lit(target).alias("table_name"),
                F.lit(source).alias("source_table"),
                F.col("n_source").cast("long"),
                F.col("n_skipped_key").cast("long"),
                F.col("n_filtered").cast("long"),
                merged.cast("long").alias("n_merged"),
                F.col("n_target").cast("long"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PAID_STATUSES = (1, 2, 3, 8, 9, 10)
UNPAID_STATUSES = (0, -10)  # awaiting payment, cancelled


def payments_per_order(receipts: DataFrame) -> DataFrame:
    """``(order_id, n_payments, paid_amount)``.

    The gateway sends a receipt again until it is confirmed, so receipts of one order
    with one trade number are one payment, of the lowest-id receipt's amount. A receipt
    without a trade number is a payment of its own.
    """
    own = F.when(F.col("ali_trade_no").isNull(), F.col("id")).alias("own_id")
    payments = (
        receipts.where("order_id IS NOT NULL")
        .groupBy("order_id", "ali_trade_no", own)
        .agg(F.min(F.struct("id", "amount")).alias("first"))
    )
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum(F.coalesce("first.amount", F.lit(0).cast("decimal(15,2)"))).alias("paid_amount")
    )


def orders_against_payments(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders whose status or amount does not agree with the payments received.

    ``finding`` is ``missing`` (should be paid, no payment), ``amount_differs`` or
    ``unexpected`` (awaits payment or was cancelled, but has payments).
    """
    paid = payments_per_order(receipts).withColumnRenamed("order_id", "id")
    both = orders.select("id", "status", "order_amount").join(paid, "id", "left")
    has = F.col("n_payments").isNotNull()
    finding = (
        F.when(F.col("status").isin(*PAID_STATUSES) & ~has, "missing")
        .when(F.col("status").isin(*PAID_STATUSES) & ~F.col("paid_amount").eqNullSafe(F.col("order_amount")), "amount_differs")
        .when(F.col("status").isin(*UNPAID_STATUSES) & has, "unexpected")
    )
    return both.select(
        "id",
        "status",
        "order_amount",
        F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
        F.coalesce("paid_amount", F.lit(0)).cast("decimal(25,2)").alias("paid_amount"),
        finding.alias("finding"),
    ).where("finding IS NOT NULL")


# ----------------------------------------------------------------------- jobs
def orphan_order_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated order lines whose order is not migrated, with the reason."""
    return orphan_lines(
        read_legacy(spark, source_dir, "legacy_order_items"), read_legacy(spark, source_dir, "legacy_orders")
    )


def orphan_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments that get no order number or time, naming the broken link."""
    return comments_without_order(
        read_legacy(spark, source_dir, "legacy_comments"),
        read_legacy(spark, source_dir, "legacy_order_items"),
        read_legacy(spark, source_dir, "legacy_orders"),
    )


def _coupon_tables(spark: SparkSession, source_dir: str):
    coupons = read_legacy(spark, source_dir, "legacy_coupons")
    campaigns = shop.shop_coupon_from(coupons)
    return coupons, campaigns, shop.shop_coupon_number_from(coupons, campaigns)


def unissued_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns no user holds, with their coupon count."""
    return campaigns_never_issued(*_coupon_tables(spark, source_dir))


def campaign_issue_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Issued, used, held and order-linked coupons per campaign."""
    return campaign_usage(*_coupon_tables(spark, source_dir))


def duplicate_payment_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with more than one successful-payment receipt."""
    receipts = shop.shop_collection_doc_from(read_legacy(spark, source_dir, "legacy_alipay_notifies"))
    return receipts_per_order(receipts)


def payments_without_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts whose order is not migrated, with the reason."""
    receipts = shop.shop_collection_doc_from(read_legacy(spark, source_dir, "legacy_alipay_notifies"))
    return receipts_without_order(receipts, read_legacy(spark, source_dir, "legacy_orders"))


def repeated_notifications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notification ids delivered more than once."""
    return resent_notifications(read_legacy(spark, source_dir, "legacy_alipay_notifies"))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per target, every difference between source and target rows explained."""
    sources = read_snapshot(spark, source_dir)
    return row_reconciliation(sources, migrated_targets(spark, source_dir))


def reconcile_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated orders whose status or amount does not agree with their payments."""
    orders = shop.shop_order_from(read_legacy(spark, source_dir, "legacy_orders"))
    return orders_against_payments(orders, shop.shop_collection_doc_from(read_legacy(spark, source_dir, "legacy_alipay_notifies")))
