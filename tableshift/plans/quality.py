"""Checks of the migrated tables: constraints, keys, references, code sets.

Every check reads the target tables as the migration has written them, running it
first if it has not, and is one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions.collation import ci_key
from tableshift.operators.checks import (
    dangling_references,
    duplicate_values,
    key_report,
    rule_counts,
    rule_violations,
    rules_from_schema,
    values_outside,
)
from tableshift.plans import shop
from tableshift.plans.migration import migrated_targets
from tableshift.plans.targets import TARGET_ORDER, TARGETS
from tableshift.sources.legacy import read_legacy

# Declared code sets of coded target columns.
CODE_SETS = (
    ("shop_member", "sex", (1, 2, 3)),
    ("shop_member", "group_id", (4, 5, 6)),
    ("shop_member", "status", (1, 3)),
    ("shop_order", "status", (0, 1, 2, 3, 8, 9, 10, -10)),
    ("shop_comment", "status", (0, 1)),
    ("shop_areas", "active", (0, 1)),
)

# References between migrated tables: child table, column, parent table, column,
# and the child value that means "none" rather than a broken link.
REFERENCES = (
    ("shop_member", "user_id", "shop_user", "id", ()),
    ("shop_order", "user_id", "shop_user", "id", ()),
    ("shop_coupon_number", "userid", "shop_user", "id", ()),
    ("shop_comment", "user_id", "shop_user", "id", ()),
    ("shop_order_goods", "order_id", "shop_order", "id", ()),
    ("shop_coupon_number", "order_id", "shop_order", "id", (0,)),
    ("shop_collection_doc", "order_id", "shop_order", "id", ()),
    ("shop_coupon_number", "cid", "shop_coupon", "id", ()),
    ("shop_areas", "parent_id", "shop_areas", "area_id", (0,)),
)

# Key columns of the written targets; the campaign table has two.
TARGET_KEYS = (
    ("shop_areas", "area_id"),
    ("shop_user", "id"),
    ("shop_member", "user_id"),
    ("shop_order", "id"),
    ("shop_order_goods", "id"),
    ("shop_coupon", "id"),
    ("shop_coupon", "old_string"),
    ("shop_coupon_number", "id"),
    ("shop_collection_doc", "id"),
    ("shop_comment", "id"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_key(table: str) -> str:
    return TARGETS[table].key[0] if TARGETS[table].key else "id"


# ----------------------------------------------------------------- transforms
def contract_counts(targets: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [rule_counts(targets[t], t, rules_from_schema(TARGETS[t].schema)) for t in TARGET_ORDER]
    )


def contract_violations(targets: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            rule_violations(targets[t], t, _row_key(t), rules_from_schema(TARGETS[t].schema))
            for t in TARGET_ORDER
        ]
    )


def unique_email_ci(users: DataFrame) -> DataFrame:
    return (
        users.where(F.col("email").isNotNull())
        .groupBy(ci_key("email").alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("email").alias("n_spellings"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("n_rows") > 1)
    )


# ----------------------------------------------------------------------- jobs
def check_unique_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails held by two or more migrated users, compared exactly."""
    users = shop.shop_user_from(read_legacy(spark, source_dir, "legacy_users"))
    return duplicate_values(users, "email").select("email", "n_rows", "min_id", "max_id")


def check_unique_email_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails that collide ignoring letter case and trailing spaces."""
    return unique_email_ci(shop.shop_user_from(read_legacy(spark, source_dir, "legacy_users")))


def check_column_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of every declared column rule of the ten targets, zeros included."""
    return contract_counts(migrated_targets(spark, source_dir))


def list_contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every target row that breaks a declared column rule, one row per breach."""
    return contract_violations(migrated_targets(spark, source_dir))


def check_target_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated keys of every written target."""
    targets = migrated_targets(spark, source_dir)
    return _union([key_report(targets[t], t, k) for t, k in TARGET_KEYS])


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between migrated tables that point at no row."""
    targets = migrated_targets(spark, source_dir)
    parts = []
    for child, ccol, parent, pcol, exempt in REFERENCES:
        parts.append(
            dangling_references(targets[child], ccol, targets[parent], pcol, exempt).select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.lit(pcol).alias("parent_column"),
                "n_child_rows",
                "n_null",
                "n_exempt",
                "n_dangling",
            )
        )
    return _union(parts)


def check_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coded values outside their declared sets, NULL included."""
    targets = migrated_targets(spark, source_dir)
    return _union([values_outside(targets[t], t, c, codes) for t, c, codes in CODE_SETS])
