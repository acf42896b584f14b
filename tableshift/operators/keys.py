"""Keys: dense numbering, keyed updates and one-row-per-key representatives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.operators.joins import skew_join
from tableshift.session import reliable_checkpoint

_MID = "_ts_mid"
_PID = "_ts_pid"
_OFFSET = "_ts_offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def dense_index(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "index",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..N, consecutively, in the total order ``order``.

    ``order`` must be a total order (no two rows equal on it), as it is for a
    surrogate key; then the numbering is deterministic and reproducible.
    A window without ``partitionBy`` would sort all rows in a single task.
    Instead rows are range-partitioned on ``order`` and sorted inside each
    partition; each row's number is its position inside its partition plus the
    row count of all earlier partitions. Only one count per partition reaches
    the final (broadcast) join, so the broadcast side is bounded by the
    partition count. The partitioned rows are checkpointed before positions are
    read, so a recomputation after a lost executor sees the same layout.

    The result reads from the checkpointed rows, so later joins reuse them
    instead of recomputing the input.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    tagged = ranged.withColumn(_PID, F.shiftright(F.col(_MID), _LOCAL_BITS))
    counts = tagged.groupBy(_PID).count()
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("count").over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    local = F.col(_MID).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + local + F.lit(1))
        .drop(_MID, _PID, _OFFSET)
    )


def update_by_keys(
    target: DataFrame,
    keys: DataFrame,
    target_key: str,
    key_col: str,
    column: str,
    value,
) -> DataFrame:
    """Set ``column`` to ``value`` on target rows whose key is in ``keys``.

    Other rows keep their value. The key set is de-duplicated first, so the
    target keeps its row count; the join is a skew-safe left join.
    """
    marks = keys.select(F.col(key_col).alias(target_key)).distinct().withColumn("_ts_hit", F.lit(True))
    joined = skew_join(target, marks, [target_key], "left")
    return joined.withColumn(
        column, F.when(F.col("_ts_hit"), F.lit(value)).otherwise(F.col(column))
    ).drop("_ts_hit").select(*target.columns)


def first_by_key(order_col: str, cols: Sequence[str], prefix: str = "first") -> Column:
    """Aggregate taking ``cols`` all from the group's row with the lowest ``order_col``.

    It is one ``min`` over a struct, so the values come from the same row, NULLs
    there included, and it combines map-side like any other ``min``.
    """
    return F.min(F.struct(F.col(order_col).alias("_ord"), *[F.col(c) for c in cols])).alias(prefix)
