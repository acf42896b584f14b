"""Load coupons again after go-live without changing the ids of known campaigns.

The new shop and its partners refer to campaigns by id, so an id once given must
stay. Every load records the ids it gives in a folder of its own, and later loads
number only the campaigns they find new.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.keys import dense_index
from tableshift.plans import shop
from tableshift.plans.targets import TARGETS
from tableshift.sources.legacy import read_legacy
from tableshift.sources.sinks import finished_folders, replace_table

GO_LIVE = dt.datetime(2014, 1, 1)
KEY_SCHEMA = "old_string string, id bigint"


def known_campaigns(spark: SparkSession, keys_dir: str) -> DataFrame:
    """``(old_string, id)`` of all campaigns that earlier loads numbered."""
    loads = [posixpath.join(keys_dir, name) for name in finished_folders(spark, keys_dir)]
    return spark.read.schema(KEY_SCHEMA).parquet(*loads) if loads else spark.createDataFrame([], KEY_SCHEMA)


def load_coupons(coupons: DataFrame, target_dir: str) -> DataFrame:
    """Replace ``shop_coupon`` and ``shop_coupon_number`` below ``target_dir``; returns the campaigns.

    New campaigns are numbered on from the highest id given so far, in the order the
    first load would give them. Their ids are recorded before any table is written, so
    a load that stops and starts again gives the same ones. Loading the same coupons
    again changes nothing.
    """
    spark = coupons.sparkSession
    keys_dir = posixpath.join(target_dir, "campaign_keys")
    fresh = shop.shop_coupon_from(coupons)
    known = known_campaigns(spark, keys_dir)
    new = fresh.select("old_string", F.col("id").alias("turn")).join(known, "old_string", "left_anti")
    if not new.isEmpty():
        highest = known.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        numbered = dense_index(new, [F.col("turn").asc()], "place").select("old_string", (F.col("place") + highest).alias("id"))
        replace_table(numbered, posixpath.join(keys_dir, f"load-{len(finished_folders(spark, keys_dir)):06d}"))
        known = known_campaigns(spark, keys_dir)
    kept = fresh.drop("id").join(known, "old_string").select(*TARGETS["shop_coupon"].schema.names)
    campaigns = replace_table(kept, posixpath.join(target_dir, "shop_coupon"))
    replace_table(shop.shop_coupon_number_from(coupons, campaigns), posixpath.join(target_dir, "shop_coupon_number"))
    return campaigns


def reload_campaigns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the coupons created before go-live, then all of them; returns the campaigns after the second load."""
    coupons = read_legacy(spark, source_dir, "legacy_coupons")
    target_dir = shop.job_dir(spark, source_dir, "reload_campaigns")
    load_coupons(coupons.where(F.col("created_at") < F.lit(GO_LIVE).cast("timestamp_ntz")), target_dir)
    return load_coupons(coupons, target_dir)
