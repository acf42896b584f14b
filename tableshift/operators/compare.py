"""Compare two versions of a table, row by row, by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> Column:
    """128 bits that stand for all values of a row, NULLs and their places included."""
    values = [F.col(f"`{c}`") for c in df.columns]
    # The hash functions pass over a NULL, so where they stand is hashed as well.
    nulls = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return F.struct(F.xxhash64(nulls, *values), F.xxhash64(*reversed(values), nulls))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row ``(n_rows, n_added, n_changed, n_removed)``: ``new`` against ``old``.

    Rows are matched by ``key``, which no table repeats, and differ if any column
    does, NULL equal to NULL. Only keys and fingerprints are shuffled, so wide rows
    cost no more than narrow ones. Both tables need the same columns.
    """
    new = new.select(*old.columns)
    sides = [df.select(F.col(key).alias("key"), fingerprint(df).alias(side)) for df, side in ((old, "old"), (new, "new"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("key").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    gone, come = F.col("new").isNull(), F.col("old").isNull()
    return both.agg(
        F.count_if(~gone).alias("n_rows"),
        F.count_if(come).alias("n_added"),
        F.count_if(~gone & ~come & (F.col("old") != F.col("new"))).alias("n_changed"),
        F.count_if(gone).alias("n_removed"),
    )
