"""Generic operators on small frames the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from tableshift.functions.collation import ci_key
from tableshift.operators.keys import dense_index, update_by_keys
from tableshift.operators.schema import add_column, change_type, drop_column, set_attributes
from tableshift.plans import shop
from tableshift.plans.catalog import target_schema_catalog
from tableshift.sources.key_ranges import range_predicates, scan_key_ranges
from tableshift.sources.legacy import read_legacy


def test_keyed_updates_reproduce_member_codes(spark, sf_dir):
    users = read_legacy(spark, sf_dir, "legacy_users")
    direct = shop.shop_member_from(users)
    staged = direct.withColumn("group_id", F.lit(4)).withColumn("status", F.lit(1))
    staged = update_by_keys(staged, users.where(F.col("user_type") == "staff"), "user_id", "id", "group_id", 5)
    staged = update_by_keys(staged, users.where(F.col("user_type") == "partner"), "user_id", "id", "group_id", 6)
    staged = update_by_keys(staged, users.where(F.col("blocked_at").isNotNull()), "user_id", "id", "status", 3)
    assert sorted(staged.collect()) == sorted(direct.collect())


def test_member_codes_by_hand(spark):
    from tableshift.sources.legacy import LEGACY_SCHEMAS

    names = LEGACY_SCHEMAS["legacy_users"].names
    base = dict.fromkeys(names)
    rows = [
        {**base, "id": 1, "user_type": "staff", "blocked_at": dt.datetime(2014, 1, 1)},
        {**base, "id": 2, "user_type": "partner"},
        {**base, "id": 3, "user_type": None},
        {**base, "id": 4, "user_type": "Staff"},
        {**base, "id": 5, "user_type": "partner "},
        {**base, "id": 0, "user_type": "staff"},
    ]
    users = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], LEGACY_SCHEMAS["legacy_users"])
    exact = {r.user_id: (r.group_id, r.status) for r in shop.shop_member_from(users).collect()}
    assert exact == {1: (5, 3), 2: (6, 1), 3: (4, 1), 4: (4, 1), 5: (4, 1)}
    ci = {r.user_id: r.group_id for r in shop.shop_member_from(users, True).collect()}
    assert ci == {1: 5, 2: 6, 3: 4, 4: 5, 5: 6}


def test_collation_key(spark):
    df = spark.createDataFrame([("TRADE_SUCCESS ",), (" Trade",), ("İSTANBUL",), ("ÀÉ",), (None,)], "s string")
    got = [r.k for r in df.select(ci_key("s").alias("k")).collect()]
    assert got == ["trade_success", " trade", "istanbul", "àé", None]


def test_dense_index_is_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    got = dense_index(df, [F.col("k").desc()], "n", partitions=7).collect()
    assert sorted((r.n, r.k) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]
    got = dense_index(df, [F.col("k").desc()], "n").collect()
    assert sorted((r.n, r.k) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


def test_schema_patches(spark):
    df = spark.createDataFrame([(1, "a")], "id long, username string")
    df = add_column(df, "password_salt", "string", after="id", max_length=255, required=True)
    df = change_type(df, "id", "int")
    df = set_attributes(df, "username", max_length=255, comment="user name")
    assert df.columns == ["id", "password_salt", "username"]
    assert df.schema["password_salt"].metadata == {"max_length": 255, "required": True}
    assert df.schema["username"].metadata == {"max_length": 255, "comment": "user name"}
    assert drop_column(df, "username").columns == ["id", "password_salt"]


def test_derived_patches_lead_from_the_old_schema_to_the_new(spark):
    from tableshift.operators.schema import apply_patches, derive_patches
    from tableshift.plans.targets import TARGETS

    for target in TARGETS.values():
        patches = derive_patches(target.old_schema, target.schema)
        assert {p.column: p.kind for p in patches if p.kind != "drop"} == {c.name: c.change for c in target.columns if c.change}
        patched = apply_patches(spark.createDataFrame([], target.old_schema), patches).schema
        plain = lambda schema: [(f.name, f.dataType, {k: v for k, v in f.metadata.items() if k != "change"}) for f in schema]
        assert plain(patched) == plain(target.schema), target.name
    old = spark.createDataFrame([(1, "x")], "id int, gone string")
    new = spark.createDataFrame([], "first string, id long").schema
    got = apply_patches(old, derive_patches(old.schema, new))
    assert got.dtypes == [("first", "string"), ("id", "bigint")] and tuple(got.first()) == (None, 1)


def test_attributes_are_stored_with_the_table(spark, sf_dir):
    from tableshift.plans import shop

    shop.migrate_members(spark, sf_dir)
    stored = spark.read.parquet(shop.job_dir(spark, sf_dir, "migrate_members") + "/shop_member").schema
    assert stored["sex"].metadata["default"] == 3 and stored["sex"].metadata["comment"].startswith("sex: 1 male")
    assert stored["qq"].metadata["max_length"] == 255


def test_a_range_opens_only_its_own_files(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tableshift.sources.key_ranges import batch_of, read_ranges, write_by_range

    df = spark.range(-5, 10000).withColumn("v", F.col("id") * 2)
    write_by_range(df, scratch_dir, width=100, span=10)
    everything = read_ranges(spark, scratch_dir, df.schema, span=10)
    assert everything.count() == 9999
    some = read_ranges(spark, scratch_dir, df.schema, 12, 15, span=10)
    assert [some.agg(f("id")).first()[0] for f in (F.min, F.max, F.count)] == [1201, 1600, 400]
    assert "PartitionFilters: [isnotnull(span" in some._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    files = some.select(F.input_file_name()).distinct().count()
    assert 0 < files < everything.select(F.input_file_name()).distinct().count() / 5
    big = spark.createDataFrame([(2**62,), (2**62 + 1,), (0,), (-1000,)], "id long").select(batch_of()).collect()
    assert [r[0] for r in big] == [(2**62 - 1) // 1000, 2**62 // 1000, -1, -2]


def test_catalog_lists_every_target_column(spark, sf_dir):
    rows = target_schema_catalog(spark, sf_dir).collect()
    from tableshift.plans.targets import TARGETS

    assert len(rows) == sum(len(t.columns) + len(t.dropped) for t in TARGETS.values())
    by = {(r.table_name, r.column_name): r for r in rows}
    assert by[("shop_order", "accept_time")].change == "drop"
    assert by[("shop_user", "password")].max_length == 128
    assert by[("shop_user", "password")].n_rows == by[("shop_user", "id")].n_rows


def test_key_ranges(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (1000,), (1001,), (5000,)], "id long")
    assert sorted((r.id, r.batch) for r in scan_key_ranges(df).collect()) == [
        (1, 0), (1000, 0), (1001, 1), (5000, 4)
    ]
    assert scan_key_ranges(df.where("id > 9999")).count() == 0
    preds = range_predicates(5000, 1000, tasks=2)
    assert preds == ["id > 0 AND id <= 3000", "id > 3000 AND id <= 5000"]
