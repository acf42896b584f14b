"""Exact copies: marks, collisions, NULLs, repeated rows and clashing names."""

import os

import pytest
from pyspark.sql import functions as F

from tableshift.llm.exact_dedup import EXACT_COPIES_SQL, drop_copies, exact_copies, mark_copies

SCHEMA = "doc_id long, text string, copy_hash int, sieve_bits string"
ROWS = [(1, "a", 1, "x"), (5, "a", 2, None), (3, "b", 3, "y"), (4, None, 4, "z"), (2, "", 5, "w"), (9, "a ", 6, "v"), (None, "b", 7, "u"), (3, "b", 3, "y")]


def weak_hash(text):
    return F.length(text).cast("string")


@pytest.mark.parametrize("content_hash", [F.md5, weak_hash])
def test_marks_and_drops(spark, content_hash):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(docs, content_hash=content_hash).collect()}
    assert got == {
        (1, 1, 2, True), (5, 1, 2, False), (3, 3, 3, True), (None, 3, 3, False), (4, 2, 2, False), (2, 2, 2, True), (9, 9, 1, True),
    }
    left = drop_copies(docs, keep="largest", content_hash=content_hash)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 9]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_copies(docs).collect() == [] and drop_copies(docs).collect() == []


def test_equals_sql(spark, sf_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf_dir, 'documents.parquet')}'")
    assert sorted(map(tuple, exact_copies(spark, sf_dir).collect())) == sorted(con.execute(EXACT_COPIES_SQL).fetchall())
