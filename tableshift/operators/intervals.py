"""Interval joins without nested loops.

``stabbing_join`` pairs every point with every interval ``[lo, hi]`` holding it.
Spark plans such a theta join as a broadcast nested loop, which compares every
point with every interval. Here each interval is cut into its canonical dyadic
blocks (at most two per level, like the nodes of a segment tree) and each point
is listed once per level with the block holding it. Because the blocks of one
interval are disjoint, an equi-join on ``(level, block)`` returns each
(point, interval) pair exactly once, and only pairs that truly overlap: the
work is proportional to the output, not to the product of the inputs.

The number of levels comes from the widest interval (one small aggregate).
The equi-join is skew-safe: at the top levels many points share a block, so
those keys are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators.joins import skew_join

_LVL = "_ts_level"
_BLK = "_ts_block"


def _shr(v, bits):
    return F.call_function("shiftright", v, bits)


def _shl(v, bits):
    return F.call_function("shiftleft", v, bits)


def _levels(intervals: DataFrame, lo: str, hi: str) -> int:
    """Highest level any interval's canonical blocks can reach (one small aggregate).

    An interval of ``w`` values has no canonical block larger than ``w``, so
    levels above ``log2(max w)`` hold nothing and points need not list them.
    """
    widest = (
        intervals.where(F.col(lo) <= F.col(hi))
        .agg(F.max(F.col(hi).cast("long") - F.col(lo).cast("long") + 1).alias("w"))
        .first()
        .w
    )
    return int(widest or 1).bit_length()


def stabbing_join(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    lo: str,
    hi: str,
) -> DataFrame:
    """All (point row, interval row) pairs with ``lo <= point <= hi``.

    Columns of both inputs are kept (names must not clash). Rows with a NULL
    point or bound, and empty intervals (``lo > hi``), give no pairs.

    Block ``j`` of level ``L`` holds the values ``j * 2^L .. (j + 1) * 2^L - 1``;
    arithmetic shifts make this hold for negative values too. At level ``L`` the
    blocks inside ``[lo, hi]`` are ``lo_L .. hi_L``; the canonical ones are those
    whose parent block is not inside, which can only be ``lo_L`` and ``hi_L``.
    """
    levels = _levels(intervals, lo, hi)
    lvl = F.col(_LVL)
    pts = (
        points.where(F.col(point_col).isNotNull())
        .withColumn(_LVL, F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn(_BLK, _shr(F.col(point_col).cast("long"), lvl))
    )

    def ceil_shift(v, s):
        return _shr(v + _shl(F.lit(1).cast("long"), s) - F.lit(1), s)

    def floor_end(v, s):
        return _shr(v + F.lit(1), s) - F.lit(1)

    v_lo, v_hi = F.col(lo).cast("long"), F.col(hi).cast("long")
    lo_l, hi_l = F.col("_ts_lo"), F.col("_ts_hi")
    blk = F.col(_BLK)
    ivs = (
        intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
        .withColumn(_LVL, F.explode(F.sequence(F.lit(0), F.lit(levels))))
        .withColumn("_ts_lo", ceil_shift(v_lo, lvl))
        .withColumn("_ts_hi", floor_end(v_hi, lvl))
        .where(lo_l <= hi_l)
        .withColumn("_ts_plo", ceil_shift(v_lo, lvl + 1))
        .withColumn("_ts_phi", floor_end(v_hi, lvl + 1))
        .withColumn(_BLK, F.explode(F.when(lo_l == hi_l, F.array(lo_l)).otherwise(F.array(lo_l, hi_l))))
        .where((blk < 2 * F.col("_ts_plo")) | (blk > 2 * F.col("_ts_phi") + 1))
        .drop("_ts_lo", "_ts_hi", "_ts_plo", "_ts_phi")
    )
    out = [c for c in points.columns] + [c for c in intervals.columns]
    return skew_join(pts, ivs, [_LVL, _BLK], "inner").select(*out)
