"""The ten table mappings from the legacy shop to the new shop.

Each ``*_from`` function is a pure DataFrame transform from legacy tables to
one target table with the target's exact schema. Each job function of
``(spark, source_dir)`` reads the legacy tables below ``source_dir``, writes its
target below the session's target folder (full replacement) and returns the
written rows.

Semantics kept from the legacy load on purpose:

* the batched loads (users, members, orders, order lines, payments) skip keys
  ``<= 0``; areas, coupons and comments take every row;
* order lines of orders that are not migrated are still copied;
* comments look up the *source* orders, so they find orders the order load drops;
* all times move eight hours forward, except the payment's text copy of it.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions.collation import ci_key
from tableshift.functions.columns import (
    decimal_text,
    fill_null,
    invert_flag,
    recode_nullable_enum,
    shift_hours,
    timestamp_text,
)
from tableshift.operators.checks import duplicate_values
from tableshift.operators.joins import lookup, skew_join
from tableshift.operators.keys import dense_index, first_by_key
from tableshift.plans.targets import TARGETS, conform
from tableshift.session import target_root
from tableshift.sources.legacy import read_legacy
from tableshift.sources.sinks import replace_table, truncate_table


def positive_key(id_col: str = "id"):
    """The batched loads' key filter: only ids above zero are copied."""
    return F.col(id_col) > 0


# --------------------------------------------------------------------------- areas
def shop_areas_from(areas: DataFrame) -> DataFrame:
    """Every area row; roots (NULL parent) get parent 0; ``sort`` is not carried."""
    return conform(
        areas,
        "shop_areas",
        area_id=F.col("id"),
        parent_id=fill_null("parent_id", 0),
        area_name=F.col("name"),
    )


# --------------------------------------------------------------------------- users
def shop_user_from(users: DataFrame) -> DataFrame:
    """Credentials of users with a positive id, copied exactly."""
    return conform(
        users.where(positive_key()),
        "shop_user",
        password=F.col("encrypted_password"),
    )


def _group_id(user_type, case_insensitive: bool):
    key = ci_key(user_type) if case_insensitive else user_type
    return F.when(key == "staff", 5).when(key == "partner", 6).otherwise(4)


def shop_member_from(users: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """Member profiles of users with a positive id.

    ``group_id`` is 5 for staff, 6 for partners and 4 for everyone else;
    ``status`` is 3 for blocked users and 1 otherwise. With
    ``case_insensitive`` the user type is compared as the legacy database did
    (ignoring letter case and trailing spaces). The legacy load set these with
    keyed updates after the insert; since the keys come from the same rows, a
    ``CASE`` on each row gives the same result without a join.
    """
    return conform(
        users.where(positive_key()),
        "shop_member",
        user_id=F.col("id"),
        true_name=F.col("name"),
        contact_addr=F.col("address"),
        sex=F.col("gender"),
        group_id=_group_id(F.col("user_type"), case_insensitive),
        point=F.col("integral"),
        zip=F.col("zipcode"),
        status=F.when(F.col("blocked_at").isNotNull(), 3).otherwise(1),
        time=shift_hours("created_at"),
        last_login=shift_hours("last_sign_in_at"),
        history=F.lit(None),
    )


# --------------------------------------------------------------------------- orders
def map_orders(orders: DataFrame) -> DataFrame:
    """The order column mapping alone, without the load's row filter."""
    return conform(
        orders,
        "shop_order",
        order_no=F.col("salt"),
        pay_type=F.lit(5),
        status=F.col("state"),
        accept_name=F.col("shipping_contact_name"),
        postcode=F.col("shipping_zipcode"),
        telphone=F.col("shipping_telephone"),
        address=F.col("shipping_address"),
        mobile=F.col("shipping_mobile"),
        payable_amount=F.col("items_total_price"),
        real_amount=F.col("items_total_price"),
        payable_freight=F.col("shipping_fee"),
        real_freight=F.col("shipping_fee"),
        province=F.col("shipping_state"),
        city=F.col("shipping_city"),
        area=F.col("shipping_district"),
        cancel_time=shift_hours("cancel_time"),
        request_refundment_time=shift_hours("request_refundment_time"),
        affirm_refundment_time=shift_hours("affirm_refundment_time"),
        complete_refundment_time=shift_hours("complete_refundment_time"),
        create_time=shift_hours("created_at"),
        pay_time=shift_hours("deal_time"),
        send_time=shift_hours("send_goods_at"),
        completion_time=shift_hours("complete_time"),
        updated_at=shift_hours("updated_at"),
        invoice=recode_nullable_enum("invoice_type"),
        postscript=F.col("buyer_order_message"),
        note=F.col("seller_memo"),
        order_amount=F.col("total_price"),
        point=F.col("integral"),
        distribution=F.lit(None),
    )


def order_is_migrated(id_col="id", price_col="items_total_price"):
    """The order load's filter: positive id and a known item total."""
    return (F.col(id_col) > 0) & F.col(price_col).isNotNull()


def shop_order_from(orders: DataFrame) -> DataFrame:
    """Priced orders with a positive id."""
    return map_orders(orders.where(order_is_migrated()))


def shop_order_goods_from(items: DataFrame) -> DataFrame:
    """Order lines with a positive id, orphans included."""
    return conform(
        items.where(positive_key()),
        "shop_order_goods",
        goods_id=F.col("product_id"),
        goods_price=F.col("unit_price"),
        real_price=F.col("unit_price"),
        goods_nums=F.col("quantity"),
        color=F.col("swap_colors"),
        color_content=F.col("swap_colors_content"),
        img=F.lit(None),
    )


# --------------------------------------------------------------------------- coupons
_CAMPAIGN_FIELDS = ("coupon_string", "obtain_reason", "coupon_name", "limit_price", "discount_fee")


def shop_coupon_from(coupons: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """One campaign per distinct coupon string, numbered 1..N by latest start.

    Descriptive fields come from the campaign's lowest-id coupon. Start and end
    are the latest over the campaign, the update time the earliest. Campaigns
    are numbered by latest start ascending (unknown starts first), ties broken
    by the campaign string. With ``case_insensitive`` strings equal under the
    legacy collation form one campaign named by its lowest-id spelling.
    The grouping combines map-side, so a campaign holding a third of all
    coupons costs no more than any other.
    """
    group_key = ci_key("coupon_string") if case_insensitive else F.col("coupon_string")
    grouped = (
        coupons.where(F.col("coupon_string").isNotNull())
        .groupBy(group_key.alias("_ts_group"))
        .agg(
            first_by_key("id", _CAMPAIGN_FIELDS, "first"),
            F.max("coupon_start").alias("max_start"),
            F.max("coupon_end").alias("max_end"),
            F.min("updated_at").alias("min_updated"),
        )
        .select(
            F.col("first.coupon_string").alias("old_string"),
            F.col("first.obtain_reason").alias("obtain_reason"),
            F.col("first.coupon_name").alias("name"),
            F.col("first.limit_price").alias("rule"),
            F.col("first.discount_fee").alias("money"),
            "max_start",
            "max_end",
            "min_updated",
            F.col("_ts_group"),
        )
    )
    numbered = dense_index(
        grouped, [F.col("max_start").asc_nulls_first(), F.col("old_string").asc()], "id"
    )
    return conform(
        numbered,
        "shop_coupon",
        isActivity=F.lit(1),
        startTime=shift_hours("max_start"),
        endTime=shift_hours("max_end"),
        updateTime=shift_hours("min_updated"),
        reg_obtain=F.lit(False),
    )


def shop_coupon_number_from(
    coupons: DataFrame, campaigns: DataFrame, case_insensitive: bool = False
) -> DataFrame:
    """One row per issued coupon (string and holder known), linked to its campaign.

    The campaign id replaces the coupon string through a skew-safe join; each
    coupon keeps its own amount and dates.
    """
    issued = coupons.where(F.col("coupon_string").isNotNull() & F.col("user_id").isNotNull())
    if case_insensitive:
        issued = issued.withColumn("_ts_match", ci_key("coupon_string"))
        dim = campaigns.select(ci_key("old_string").alias("_ts_match"), F.col("id").alias("cid"))
    else:
        issued = issued.withColumn("_ts_match", F.col("coupon_string"))
        dim = campaigns.select(F.col("old_string").alias("_ts_match"), F.col("id").alias("cid"))
    linked = skew_join(issued, dim, ["_ts_match"], "inner", salt_by=["id"])
    return conform(
        linked,
        "shop_coupon_number",
        number=F.col("coupon_number"),
        userid=F.col("user_id"),
        money=F.col("discount_fee"),
        status=F.lit(1),
        isUse=fill_null("is_used", 1),
        order_id=fill_null("order_id", 0),
        startTime=shift_hours("coupon_start"),
        endTime=shift_hours("coupon_end"),
        createTime=shift_hours("created_at"),
    )


# --------------------------------------------------------------------------- payments
SUCCESS_STATUS = "TRADE_SUCCESS"


def payment_succeeded(case_insensitive: bool = False):
    if case_insensitive:
        return ci_key("trade_status") == ci_key(F.lit(SUCCESS_STATUS))
    return F.col("trade_status") == SUCCESS_STATUS


_ALI_FIELDS = (
    "body", "buyer_email", "buyer_id", "exterface", "is_success", "notify_id",
    "notify_type", "out_trade_no", "payment_type", "seller_email", "seller_id",
    "subject", "trade_no", "trade_status", "sign", "sign_type",
)


def map_payments(notifies: DataFrame) -> DataFrame:
    """The receipt column mapping alone, without the load's row filter."""
    return conform(
        notifies,
        "shop_collection_doc",
        amount=F.col("total_fee"),
        time=shift_hours("notify_time"),
        payment_id=F.lit(5),
        pay_status=F.lit(1),
        if_del=F.lit(0),
        ali_notify_time=timestamp_text("notify_time"),
        ali_total_fee=decimal_text("total_fee"),
        user_id=F.lit(None),
        **{f"ali_{n}": F.col(n) for n in _ALI_FIELDS},
    )


def shop_collection_doc_from(notifies: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """A receipt per successful notification with a positive id; resends are kept."""
    return map_payments(notifies.where(positive_key() & payment_succeeded(case_insensitive)))


# --------------------------------------------------------------------------- comments
def shop_comment_from(comments: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every comment, with order number and order time found through its line.

    Two left lookups: comment -> order line -> source order. Unmatched or NULL
    links leave the order fields NULL; no comment is dropped or repeated
    (item and order ids are unique). Both lookups are skew-safe, and comments
    without a line skip the shuffles entirely.
    """
    with_line = lookup(
        comments, items, "order_item_id", "id", {"order_id": "_ts_order_id"}, salt_by=["id"]
    )
    with_order = lookup(
        with_line,
        orders,
        "_ts_order_id",
        "id",
        {"salt": "_ts_order_no", "created_at": "_ts_order_created"},
        salt_by=["id"],
        materialize=True,
    )
    return conform(
        with_order,
        "shop_comment",
        goods_id=F.col("product_id"),
        order_no=F.col("_ts_order_no"),
        contents=F.col("content"),
        status=invert_flag("disabled"),
        time=shift_hours("_ts_order_created"),
        comment_time=shift_hours("created_at"),
    )


# --------------------------------------------------------------------------- jobs
def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Where ``job`` writes. Each source has a folder of its own, so a run over one leaves the other's tables alone."""
    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return posixpath.join(target_root(spark), f"{job}-{tag}")


def _out(spark: SparkSession, source_dir: str, job: str, table: str) -> str:
    return posixpath.join(job_dir(spark, source_dir, job), table)


def _write(spark: SparkSession, source_dir: str, job: str, table: str, df: DataFrame) -> DataFrame:
    return replace_table(df, _out(spark, source_dir, job, table))


def migrate_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``shop_areas`` with the legacy area tree."""
    areas = read_legacy(spark, source_dir, "legacy_areas")
    return _write(spark, source_dir, "migrate_areas", "shop_areas", shop_areas_from(areas))


def migrate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``shop_user`` and report the emails breaking its unique constraint.

    The rows are written as mapped; beside them ``_reports/duplicate_emails``
    lists every non-NULL email held by more than one written row.
    """
    users = read_legacy(spark, source_dir, "legacy_users")
    written = _write(spark, source_dir, "migrate_users", "shop_user", shop_user_from(users))
    replace_table(
        duplicate_values(written, "email"), _out(spark, source_dir, "migrate_users", "_reports/duplicate_emails")
    )
    return written


def migrate_members(spark: SparkSession, source_dir: str) -> DataFrame:
    users = read_legacy(spark, source_dir, "legacy_users")
    return _write(spark, source_dir, "migrate_members", "shop_member", shop_member_from(users))


def migrate_members_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    users = read_legacy(spark, source_dir, "legacy_users")
    return _write(spark, source_dir, "migrate_members_ci", "shop_member", shop_member_from(users, True))


def migrate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_legacy(spark, source_dir, "legacy_orders")
    return _write(spark, source_dir, "migrate_orders", "shop_order", shop_order_from(orders))


def migrate_order_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    items = read_legacy(spark, source_dir, "legacy_order_items")
    return _write(spark, source_dir, "migrate_order_goods", "shop_order_goods", shop_order_goods_from(items))


def migrate_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    coupons = read_legacy(spark, source_dir, "legacy_coupons")
    return _write(spark, source_dir, "migrate_coupons", "shop_coupon", shop_coupon_from(coupons))


def migrate_coupons_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    coupons = read_legacy(spark, source_dir, "legacy_coupons")
    return _write(spark, source_dir, "migrate_coupons_ci", "shop_coupon", shop_coupon_from(coupons, True))


def migrate_coupon_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``shop_coupon`` and then ``shop_coupon_number``, which refers to it."""
    coupons = read_legacy(spark, source_dir, "legacy_coupons")
    campaigns = _write(spark, source_dir, "migrate_coupon_numbers", "shop_coupon", shop_coupon_from(coupons))
    numbers = shop_coupon_number_from(coupons, campaigns)
    return _write(spark, source_dir, "migrate_coupon_numbers", "shop_coupon_number", numbers)


def migrate_coupon_numbers_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    coupons = read_legacy(spark, source_dir, "legacy_coupons")
    campaigns = _write(
        spark, source_dir, "migrate_coupon_numbers_ci", "shop_coupon", shop_coupon_from(coupons, True)
    )
    numbers = shop_coupon_number_from(coupons, campaigns, True)
    return _write(spark, source_dir, "migrate_coupon_numbers_ci", "shop_coupon_number", numbers)


def migrate_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty ``shop_refundment_doc``, keeping its schema (no rows are loaded)."""
    path = _out(spark, source_dir, "migrate_refunds", "shop_refundment_doc")
    return truncate_table(spark, path, TARGETS["shop_refundment_doc"].schema)


def migrate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    notifies = read_legacy(spark, source_dir, "legacy_alipay_notifies")
    return _write(spark, source_dir, "migrate_payments", "shop_collection_doc", shop_collection_doc_from(notifies))


def migrate_payments_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    notifies = read_legacy(spark, source_dir, "legacy_alipay_notifies")
    return _write(
        spark, source_dir, "migrate_payments_ci", "shop_collection_doc", shop_collection_doc_from(notifies, True)
    )


def migrate_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    comments = read_legacy(spark, source_dir, "legacy_comments")
    items = read_legacy(spark, source_dir, "legacy_order_items")
    orders = read_legacy(spark, source_dir, "legacy_orders")
    return _write(spark, source_dir, "migrate_comments", "shop_comment", shop_comment_from(comments, items, orders))
