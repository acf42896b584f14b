import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tableshift.sources.legacy import ALL_TABLES, table_path


def data_dir(sf: str = "0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tableshift-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tableshift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A zone with daylight saving: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.tableshift.targetDir", os.path.join(scratch, "targets"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.tableshift.targetDir", os.path.join(scratch, "targets"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("0.01")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tableshift-case-")


def duck_rows(sql: str, source_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(source_dir, t)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, source_dir: str):
    got = canon(tuple(r) for r in df.collect())
    want = canon(duck_rows(sql, source_dir))
    assert len(got) == len(want), f"{len(got)} rows, oracle has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n spark  {g}\n oracle {w}"
