"""Declared schemas of the legacy shop tables and a strict reader.

The legacy database is read with the column names and types below. A missing
column or a column of another type is an error, never a silent cast, so that a
changed upstream export cannot quietly corrupt the migration.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(15, 2)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_ORDER_COLUMNS = (
    ("id", T.LongType()),
    ("salt", T.StringType()),
    ("user_id", T.LongType()),
    ("state", T.ByteType()),
    ("shipping_contact_name", T.StringType()),
    ("shipping_zipcode", T.StringType()),
    ("shipping_telephone", T.StringType()),
    ("shipping_address", T.StringType()),
    ("shipping_mobile", T.StringType()),
    ("items_total_price", _MONEY),
    ("shipping_fee", _MONEY),
    ("shipping_state", T.StringType()),
    ("shipping_city", T.StringType()),
    ("shipping_district", T.StringType()),
    ("cancel_time", _TS),
    ("request_refundment_time", _TS),
    ("affirm_refundment_time", _TS),
    ("complete_refundment_time", _TS),
    ("created_at", _TS),
    ("deal_time", _TS),
    ("send_goods_at", _TS),
    ("complete_time", _TS),
    ("updated_at", _TS),
    ("invoice_type", T.IntegerType()),
    ("buyer_order_message", T.StringType()),
    ("seller_memo", T.StringType()),
    ("invoice_title", T.StringType()),
    ("total_price", _MONEY),
    ("integral", T.IntegerType()),
    ("order_type", T.StringType()),
)

LEGACY_SCHEMAS: dict[str, T.StructType] = {
    "legacy_users": _schema(
        ("id", T.LongType()),
        ("username", T.StringType()),
        ("encrypted_password", T.StringType()),
        ("password_salt", T.StringType()),
        ("email", T.StringType()),
        ("name", T.StringType()),
        ("telephone", T.StringType()),
        ("mobile", T.StringType()),
        ("address", T.StringType()),
        ("qq", T.StringType()),
        ("msn", T.StringType()),
        ("gender", T.ByteType()),
        ("birthday", T.DateType()),
        ("integral", T.IntegerType()),
        ("zipcode", T.StringType()),
        ("created_at", _TS),
        ("last_sign_in_at", _TS),
        ("user_type", T.StringType()),
        ("blocked_at", _TS),
    ),
    "legacy_orders": _schema(*_ORDER_COLUMNS),
    "legacy_order_items": _schema(
        ("id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("unit_price", _MONEY),
        ("quantity", T.IntegerType()),
        ("swap_colors", T.StringType()),
        ("swap_colors_content", T.StringType()),
    ),
    "legacy_coupons": _schema(
        ("id", T.LongType()),
        ("coupon_string", T.StringType()),
        ("obtain_reason", T.StringType()),
        ("coupon_name", T.StringType()),
        ("limit_price", _MONEY),
        ("discount_fee", _MONEY),
        ("coupon_start", _TS),
        ("coupon_end", _TS),
        ("updated_at", _TS),
        ("coupon_number", T.StringType()),
        ("user_id", T.LongType()),
        ("is_used", T.ByteType()),
        ("order_id", T.LongType()),
        ("created_at", _TS),
    ),
    "legacy_areas": _schema(
        ("id", T.LongType()),
        ("parent_id", T.LongType()),
        ("lft", T.IntegerType()),
        ("rgt", T.IntegerType()),
        ("name", T.StringType()),
        ("active", T.ByteType()),
        ("sort", T.IntegerType()),
    ),
    "legacy_alipay_notifies": _schema(
        ("id", T.LongType()),
        ("order_id", T.LongType()),
        ("total_fee", _MONEY),
        ("notify_time", _TS),
        ("body", T.StringType()),
        ("buyer_email", T.StringType()),
        ("buyer_id", T.StringType()),
        ("exterface", T.StringType()),
        ("is_success", T.StringType()),
        ("notify_id", T.StringType()),
        ("notify_type", T.StringType()),
        ("out_trade_no", T.StringType()),
        ("payment_type", T.StringType()),
        ("seller_email", T.StringType()),
        ("seller_id", T.StringType()),
        ("subject", T.StringType()),
        ("trade_no", T.StringType()),
        ("trade_status", T.StringType()),
        ("sign", T.StringType()),
        ("sign_type", T.StringType()),
    ),
    "legacy_comments": _schema(
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("product_id", T.LongType()),
        ("order_item_id", T.LongType()),
        ("content", T.StringType()),
        ("disabled", T.ByteType()),
        ("is_like", T.ByteType()),
        ("created_at", _TS),
    ),
    "legacy_order_changes": _schema(
        ("change_seq", T.LongType()),
        ("op", T.StringType()),
        ("changed_at", _TS),
        *_ORDER_COLUMNS,
    ),
}

# The seven tables of one snapshot; the change log is read separately.
SNAPSHOT_TABLES = (
    "legacy_users",
    "legacy_orders",
    "legacy_order_items",
    "legacy_coupons",
    "legacy_areas",
    "legacy_alipay_notifies",
    "legacy_comments",
)

ALL_TABLES = SNAPSHOT_TABLES + ("legacy_order_changes",)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(source_dir: str, table: str) -> str:
    """Location of one legacy table below a source folder (``<dir>/<table>.parquet``)."""
    return posixpath.join(source_dir, f"{table}.parquet")


def check_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every declared column with its type."""
    declared = LEGACY_SCHEMAS[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_legacy(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one legacy table, checked against its declared schema.

    Only the declared columns are returned, in declared order. The read stays
    lazy, so later ``select``/``where`` calls still prune columns and push
    filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(source_dir, table))
    check_schema(df, table)
    return df.select(*[f.name for f in LEGACY_SCHEMAS[table].fields])


def read_snapshot(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All seven snapshot tables of one source folder, keyed by table name."""
    return {t: read_legacy(spark, source_dir, t) for t in SNAPSHOT_TABLES}
