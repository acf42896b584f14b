"""Loads that are stopped and started again, in the same application or a new one."""

import os
import shutil
import tempfile

import pytest

from tableshift.operators.profile import distinct_profile
from tableshift.plans import resume, shop
from tableshift.sources.legacy import read_legacy


@pytest.mark.parametrize("recorded", [0, 1, None])
def test_load_stopped_before_its_record(spark, scratch_dir, recorded):
    orders = read_legacy(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "legacy_orders")
    want, target = shop.shop_order_from(orders), os.path.join(scratch_dir, "shop_order")
    want.where("id <= 100").write.parquet(target)
    if recorded is not None:
        resume.record_progress(spark, target, recorded, 50)
    for _ in range(2):
        got = resume.resume_order_load(spark, orders, target, 50)
        assert got.count() == got.select("id").distinct().count() == want.count()
    os.makedirs(os.path.join(scratch_dir, "new_progress"))
    assert resume.finished_batches(spark, os.path.join(scratch_dir, "new")) == 0


def test_empty_text_is_a_value(spark):
    table = spark.createDataFrame([("", None), ("a", None), ("b", None), ("a", None)], "t string, n string")
    got = {r.column_name: round(r.approx_distinct) for r in distinct_profile(table, "x").collect()}
    assert got == {"t": 3, "n": 0}
