"""Schemas of the ten target tables of the new shop database.

Each target is an explicit ``StructType``. Declared constraints of the new
database travel in field metadata so that one definition drives the write, the
schema catalog and the rule checks:

* ``required``   -- the column is declared ``NOT NULL``;
* ``max_length`` -- ``VARCHAR(n)``: at most ``n`` characters;
* ``int32``      -- ``INT(11)``: the value must fit a signed 32-bit integer;
* ``default``    -- the declared default, used for columns a mapping leaves out;
* ``comment``    -- the column comment of the target database;
* ``change``     -- how the migration patches the column: ``add``, ``retype``,
  ``attributes`` (nullability, default or comment) or absent for untouched.

Parquet itself enforces none of these; ``operators.checks`` reports breaches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MONEY = T.DecimalType(15, 2)
_TS = T.TimestampNTZType()
S, L, I, B, TI = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.ByteType()


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    int32: bool = False
    default: object = None
    comment: str | None = None
    change: str | None = None

    def field(self) -> T.StructField:
        meta = {}
        for key in ("required", "max_length", "int32", "default", "comment", "change"):
            value = getattr(self, key)
            if value not in (None, False):
                meta[key] = value
        return T.StructField(self.name, self.dtype, True, meta)


@dataclass(frozen=True)
class Target:
    name: str
    key: tuple[str, ...]
    columns: tuple[Col, ...]
    dropped: tuple[Col, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([c.field() for c in self.columns])

    @property
    def old_schema(self) -> T.StructType:
        """The table before the migration patches it.

        A retyped column had another length, and attributes were set by the patch.
        """
        had = []
        for c in self.columns:
            if c.change == "retype":
                had.append(Col(c.name, c.dtype))
            elif c.change == "attributes":
                had.append(Col(c.name, c.dtype, max_length=c.max_length))
            elif c.change is None:
                had.append(c)
        return T.StructType([c.field() for c in (*had, *self.dropped)])


def _ali(name: str) -> Col:
    return Col(name, S, max_length=255, change="add")


TARGETS: dict[str, Target] = {
    t.name: t
    for t in (
        Target(
            "shop_areas",
            ("area_id",),
            (
                Col("area_id", L),
                Col("parent_id", L),
                Col("lft", I, required=True, comment="left bound", change="add"),
                Col("rgt", I, required=True, comment="right bound", change="add"),
                Col("area_name", S),
                Col("active", TI, required=True, default=0, comment="in use", change="add"),
            ),
        ),
        Target(
            "shop_user",
            ("id",),
            (
                Col("id", L),
                Col("username", S, required=True, max_length=255, comment="user name", change="retype"),
                Col("password", S, required=True, max_length=128, comment="password", change="retype"),
                Col("password_salt", S, required=True, max_length=255, comment="password salt", change="add"),
                Col("email", S),
            ),
        ),
        Target(
            "shop_member",
            ("user_id",),
            (
                Col("user_id", L),
                Col("true_name", S),
                Col("telephone", S),
                Col("mobile", S),
                Col("contact_addr", S),
                Col("qq", S, max_length=255, comment="QQ", change="retype"),
                Col("msn", S),
                Col("sex", TI, required=True, default=3,
                    comment="sex: 1 male, 2 female, 3 undisclosed", change="attributes"),
                Col("birthday", T.DateType()),
                Col("group_id", I),
                Col("point", I),
                Col("zip", S),
                Col("status", I),
                Col("time", _TS),
                Col("last_login", _TS),
                Col("history", S, max_length=255, change="add"),
            ),
        ),
        Target(
            "shop_order",
            ("id",),
            (
                Col("id", L),
                Col("order_no", S),
                Col("user_id", L),
                Col("pay_type", I),
                Col("status", TI, default=0,
                    comment="order status: 0 awaiting payment, 1 paid, 2 shipped, 3 completed, "
                            "8 refunding, 9 refund confirmed, 10 refunded, -10 cancelled",
                    change="attributes"),
                Col("accept_name", S),
                Col("postcode", S),
                Col("telphone", S),
                Col("address", S),
                Col("mobile", S),
                Col("payable_amount", _MONEY),
                Col("real_amount", _MONEY),
                Col("payable_freight", _MONEY),
                Col("real_freight", _MONEY),
                Col("province", S, max_length=255, comment="province", change="retype"),
                Col("city", S, max_length=255, comment="city", change="retype"),
                Col("area", S, max_length=255, comment="district", change="retype"),
                Col("cancel_time", _TS, change="add"),
                Col("request_refundment_time", _TS, change="add"),
                Col("affirm_refundment_time", _TS, change="add"),
                Col("complete_refundment_time", _TS, change="add"),
                Col("create_time", _TS),
                Col("pay_time", _TS),
                Col("send_time", _TS),
                Col("completion_time", _TS),
                Col("updated_at", _TS, change="add"),
                Col("invoice", I),
                Col("postscript", S),
                Col("note", S),
                Col("invoice_title", S),
                Col("order_amount", _MONEY),
                Col("point", I),
                Col("order_type", S, required=True, max_length=255, comment="order type", change="retype"),
                Col("distribution", S, max_length=255,
                    comment="delivery information returned by the ERP", change="retype"),
            ),
            dropped=(Col("accept_time", _TS),),
        ),
        Target(
            "shop_order_goods",
            ("id",),
            (
                Col("id", L),
                Col("order_id", L),
                Col("goods_id", L),
                Col("goods_price", _MONEY),
                Col("real_price", _MONEY),
                Col("goods_nums", I),
                Col("color", S),
                Col("color_content", S, required=True, max_length=255, change="add"),
                Col("img", S, max_length=255, comment="goods image", change="attributes"),
            ),
        ),
        Target(
            "shop_coupon",
            ("id",),
            (
                Col("id", L),
                Col("old_string", S, required=True, max_length=255,
                    comment="legacy coupon_string", change="add"),
                Col("obtain_reason", S, required=True, max_length=255,
                    comment="why the coupon was granted", change="add"),
                Col("name", S),
                Col("rule", _MONEY),
                Col("money", _MONEY),
                Col("isActivity", I),
                Col("startTime", _TS),
                Col("endTime", _TS),
                Col("updateTime", _TS),
                Col("reg_obtain", B, required=True, default=False,
                    comment="granted on registration: 1 granted", change="add"),
            ),
        ),
        Target(
            "shop_coupon_number",
            ("id",),
            (
                Col("id", L),
                Col("number", S),
                Col("cid", L),
                Col("userid", L),
                Col("money", _MONEY),
                Col("status", I),
                Col("isUse", TI),
                Col("order_id", L, int32=True, default=0, change="add"),
                Col("startTime", _TS),
                Col("endTime", _TS),
                Col("createTime", _TS),
            ),
        ),
        Target(
            "shop_refundment_doc",
            (),
            (Col("id", L),),
        ),
        Target(
            "shop_collection_doc",
            ("id",),
            (
                Col("id", L),
                Col("order_id", L),
                Col("amount", _MONEY),
                Col("time", _TS),
                Col("payment_id", I),
                Col("pay_status", I),
                Col("if_del", I),
                *(
                    _ali(f"ali_{n}")
                    for n in (
                        "body", "buyer_email", "buyer_id", "exterface", "is_success",
                        "notify_id", "notify_time", "notify_type", "out_trade_no",
                        "payment_type", "seller_email", "seller_id", "subject",
                        "total_fee", "trade_no", "trade_status", "sign", "sign_type",
                    )
                ),
                Col("user_id", L, comment="user id", change="attributes"),
            ),
        ),
        Target(
            "shop_comment",
            ("id",),
            (
                Col("id", L),
                Col("user_id", L),
                Col("goods_id", L),
                Col("order_no", S),
                Col("contents", S),
                Col("status", TI, required=True, default=0,
                    comment="comment status: 0 hidden, 1 visible", change="attributes"),
                Col("is_like", TI),
                Col("time", _TS),
                Col("comment_time", _TS),
            ),
            dropped=(Col("disable", TI),),
        ),
    )
}

# The order in which the whole-database job writes its targets; campaigns are
# written before the coupon numbers that refer to them.
TARGET_ORDER = (
    "shop_areas",
    "shop_user",
    "shop_member",
    "shop_order",
    "shop_order_goods",
    "shop_coupon",
    "shop_coupon_number",
    "shop_refundment_doc",
    "shop_collection_doc",
    "shop_comment",
)


def conform(df: DataFrame, target: str, **exprs: Column) -> DataFrame:
    """Project ``df`` onto a target schema, in the target's column order.

    Each target column takes, in this order of preference: an expression given
    in ``exprs``; a column of ``df`` with the same name; the declared default;
    NULL. Every value is cast to the declared type, so the written schema is
    exactly the target's whatever the source types were. The declared attributes go
    along as field metadata, which the Parquet writer stores with the table.
    """
    cols = []
    for c in TARGETS[target].columns:
        if c.name in exprs:
            e = exprs[c.name]
        elif c.name in df.columns:
            e = F.col(c.name)
        else:
            e = F.lit(c.default)
        cols.append(e.cast(c.dtype).alias(c.name, metadata=c.field().metadata))
    unknown = set(exprs) - {c.name for c in TARGETS[target].columns}
    if unknown:
        raise KeyError(f"{target} has no column(s) {sorted(unknown)}")
    return df.select(*cols)


def empty_target(spark, target: str) -> DataFrame:
    """An empty frame with a target's schema."""
    return spark.createDataFrame([], TARGETS[target].schema)
