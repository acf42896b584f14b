"""Link orders and members to the area tree by the names in their addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.operators.hierarchy import parent_chains
from tableshift.operators.joins import skew_join
from tableshift.plans import shop
from tableshift.session import reliable_checkpoint
from tableshift.sources.legacy import read_legacy

LEVELS = (("province", "province_id"), ("city", "city_id"), ("area", "district_id"))


def _name(column: str) -> Column:
    """A name without trailing spaces; NULL if nothing is left."""
    trimmed = F.rtrim(column)
    return F.when(trimmed != "", trimmed)


def orders_in_areas(orders: DataFrame, areas: DataFrame) -> DataFrame:
    """``(id, province_id, city_id, district_id)`` for each order.

    The names are looked up level by level down the tree: a city only among the
    children of the province found, a district only among those of the city. Of equal
    names under one parent the lowest id counts. A level that is not found leaves all
    levels below it NULL. Orders share few combinations of names, so each combination
    is looked up once.
    """
    names = [name for name, _ in LEVELS]
    wanted = orders.select("id", *[F.coalesce(_name(c), F.lit("")).alias(c) for c in names])
    children = areas.select("parent_id", _name("area_name").alias("name"), "area_id").where("name IS NOT NULL")
    children = children.groupBy("parent_id", "name").agg(F.min("area_id").alias("found_id"))
    found = wanted.select(*names).distinct().withColumn("parent_id", F.lit(0).cast("long"))
    for name, level in LEVELS:
        # An unused name is empty, and no child has an empty name.
        found = found.withColumn("name", F.col(name)).join(children, ["parent_id", "name"], "left").drop("parent_id", "name")
        found = found.withColumnRenamed("found_id", level).withColumn("parent_id", F.col(level))
    found = reliable_checkpoint(found.drop("parent_id"))
    return skew_join(wanted, found, names, "left", salt_by=["id"]).select("id", *[level for _, level in LEVELS])


def area_address_texts(areas: DataFrame) -> DataFrame:
    """``(area_id, path_text)``: the names from the root down, without trailing spaces, joined by nothing.

    Areas with a nameless area on their way, or with a broken chain of parents, are left out.
    """
    named = areas.withColumn("area_name", _name("area_name"))
    chains = parent_chains(named, "area_id", "parent_id", "area_name").where("id_path IS NOT NULL")
    whole = F.forall("name_path", lambda name: name.isNotNull())
    return chains.where(whole).select("area_id", F.concat_ws("", "name_path").alias("path_text"))


def members_in_areas(members: DataFrame, areas: DataFrame) -> DataFrame:
    """``(user_id, area_id)``: the area whose path text the member's address begins with.

    The longest path text wins, then the lowest id; NULL if there is none. An address
    is cut to the lengths of the path texts that share its first characters, and the
    pieces are looked up by equality, so no address is compared with every area.
    """
    paths = area_address_texts(areas).groupBy("path_text").agg(F.min("area_id").alias("area_id"))
    paths = reliable_checkpoint(paths)
    shortest = paths.agg(F.coalesce(F.min(F.char_length("path_text")), F.lit(1))).first()[0]
    lengths = paths.groupBy(F.left("path_text", F.lit(shortest)).alias("start")).agg(
        F.collect_set(F.char_length("path_text")).alias("lengths")
    )
    addresses = members.select("user_id", "contact_addr", F.left("contact_addr", F.lit(shortest)).alias("start"))
    pieces = (
        skew_join(addresses, lengths, "start", salt_by=["user_id"])
        .select("user_id", "contact_addr", F.explode("lengths").alias("length"))
        .where(F.col("length") <= F.char_length("contact_addr"))
        .select("user_id", F.left("contact_addr", F.col("length")).alias("path_text"), "length")
    )
    best = (
        skew_join(pieces, paths, "path_text", salt_by=["user_id"], materialize=True)
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.col("length")).alias("longest"), "area_id")).alias("best"))
        .select("user_id", "best.area_id")
    )
    return members.select("user_id").join(best, "user_id", "left")


def link_orders_to_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The province, city and district of each migrated order in the migrated area tree."""
    orders = shop.shop_order_from(read_legacy(spark, source_dir, "legacy_orders"))
    return orders_in_areas(orders, shop.shop_areas_from(read_legacy(spark, source_dir, "legacy_areas")))


def fill_member_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """The area each migrated member lives in, found from the address text."""
    members = shop.shop_member_from(read_legacy(spark, source_dir, "legacy_users"))
    return members_in_areas(members, shop.shop_areas_from(read_legacy(spark, source_dir, "legacy_areas")))
