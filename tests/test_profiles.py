"""Profiles without an exact SQL statement: estimates checked against exact values."""

import pytest
from pyspark.sql import functions as F

from tableshift.plans import profiles
from tableshift.sources.legacy import LEGACY_SCHEMAS, SchemaMismatch, read_legacy


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    est = profiles.approx_distinct_profile(spark, sf_dir).collect()
    assert len(est) == sum(len(s.fields) for s in LEGACY_SCHEMAS.values())
    by_table = {}
    for r in est:
        by_table.setdefault(r.table_name, []).append(r)
    for table, rows in by_table.items():
        df = read_legacy(spark, sf_dir, table)
        exact = df.agg(*[F.countDistinct(r.column_name).alias(r.column_name) for r in rows]).first()
        for r in rows:
            truth = exact[r.column_name]
            assert abs(r.approx_distinct - truth) <= 0.05 * truth, (table, r.column_name)
            assert r.approx_distinct == int(r.approx_distinct)


def test_quantile_bounds_are_balanced(spark, sf_dir):
    rows = profiles.key_quantile_bounds(spark, sf_dir).collect()
    for table in profiles.SPLIT_SOURCES:
        ids = sorted(r.id for r in read_legacy(spark, sf_dir, table).select("id").collect())
        qs = sorted((r.q, r.bound) for r in rows if r.table_name == table)
        assert [q for q, _ in qs] == list(range(101))
        assert qs[0][1] == ids[0] and qs[-1][1] == ids[-1]
        bounds = [b for _, b in qs]
        assert bounds == sorted(bounds)
        present = set(ids)
        for q, b in qs[1:-1]:
            assert b in present
            rank = sum(1 for i in ids if i <= b) / len(ids)
            assert abs(rank - q / 100) <= 0.01, (table, q)


def test_strict_read_rejects_changed_schema(spark, scratch_dir):
    import os

    bad = read_legacy(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "legacy_users")
    bad.withColumn("gender", F.col("gender").cast("int")).write.parquet(os.path.join(scratch_dir, "legacy_users.parquet"))
    with pytest.raises(SchemaMismatch):
        read_legacy(spark, scratch_dir, "legacy_users")


def test_extract_stages_every_row(spark, sf_dir):
    got = {r.table_name: r for r in profiles.extract_sources(spark, sf_dir).collect()}
    for t, r in got.items():
        df = read_legacy(spark, sf_dir, t)
        s = df.agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b")).first()
        assert (r.n_rows, r.min_id, r.max_id) == (s.n, s.a, s.b)
