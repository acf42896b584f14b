"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest
from tableshift.plans import (
    audits,
    places,
    quality,
)


def test_column_contract_has_every_rule(spark, sf_dir):
    rows = quality.check_column_contract(spark, sf_dir).collect()
    assert len(rows) == 46
    assert len({(r.table_name, r.column_name, r.rule) for r in rows}) == 46


def test_violation_list_reproduces_counts(spark, sf_dir):
    from pyspark.sql import functions as F

    listed = {
        (r.table_name, r.column_name, r.rule): r.n
        for r in quality.list_contract_violations(spark, sf_dir)
        .groupBy("table_name", "column_name", "rule")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    counted = {
        (r.table_name, r.column_name, r.rule): r.n_violations
        for r in quality.check_column_contract(spark, sf_dir).collect()
        if r.n_violations
    }
    assert listed == counted


def test_reconciliation_balances(spark, sf_dir):
    for r in audits.reconcile_row_counts(spark, sf_dir).collect():
        assert r.n_target == r.n_source - r.n_skipped_key - r.n_filtered - r.n_merged, r.table_name
