"""Publish the ten target tables together, and go back to an earlier set.

Each load writes its tables into a folder of its own, which nobody reads yet. A set
is published by one more, tiny folder that names it. Storage commits that folder as
a whole, so a reader finds either the old set or the new one, wherever a load stops.
Earlier sets stay in place until somebody removes them, so going back needs no load.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tableshift.plans.migration import read_targets
from tableshift.plans.targets import TARGET_ORDER
from tableshift.sources.sinks import finished_folders, replace_table


def set_dir(root: str, name: str) -> str:
    """Where the tables of the set ``name`` lie."""
    return posixpath.join(root, "sets", name)


def publish(spark: SparkSession, root: str, name: str) -> None:
    """Let readers find the set ``name`` from now on; refuses a set that lacks a finished table."""
    missing = set(TARGET_ORDER) - set(finished_folders(spark, set_dir(root, name)))
    if missing:
        raise ValueError(f"set {name!r} is not complete: {sorted(missing)}")
    published = posixpath.join(root, "published")
    turn = int((finished_folders(spark, published) or ["-1"])[-1]) + 1
    replace_table(spark.createDataFrame([(name,)], "name string").coalesce(1), posixpath.join(published, f"{turn:09d}"))


def published_set(spark: SparkSession, root: str) -> str | None:
    """The name of the set that readers find, if any."""
    turns = finished_folders(spark, posixpath.join(root, "published"))
    return spark.read.parquet(posixpath.join(root, "published", turns[-1])).first()[0] if turns else None


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All ten tables of the published set. A later publication does not change them."""
    name = published_set(spark, root)
    if name is None:
        raise FileNotFoundError(f"nothing is published below {root}")
    return read_targets(spark, set_dir(root, name))
