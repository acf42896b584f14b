"""Equi-joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task. When one order line,
campaign or parent holds a third of a table, that task does a third of the
work. ``skew_join`` finds such hot keys on the large side, spreads their rows
over several salts and copies the other side's matching rows to every salt.
Rows whose key is NULL never match, so they bypass the shuffle entirely instead
of piling up in the task that NULL hashes to.

When Spark's size estimate of the other side is within the session's broadcast
threshold (``spark.sql.autoBroadcastJoinThreshold``, in bytes), it is broadcast
instead: the large side is then never shuffled, so no key can be hot. Beyond the
threshold the join shuffles, and hot keys are found with one pre-aggregated count
per key (map-side combined, so the count itself is skew-proof). A key gets one salt
for every ``hot_rows`` rows it holds, so its tasks keep their size as it grows. The
set of hot keys is broadcast; it has at most ``rows / hot_rows`` entries. Nothing
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.session import hot_key_rows, reliable_checkpoint

_SALT = "__skew_salt"
_HOT = "__skew_hot"


def hot_keys(df: DataFrame, on: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys of ``df`` (all non-NULL) held by more than ``hot_rows`` rows, with their number of salts in ``__skew_hot``."""
    counts = df.where(_all_not_null(on)).groupBy(*on).agg(F.count(F.lit(1)).alias(_HOT))
    return counts.where(F.col(_HOT) > hot_rows).withColumn(_HOT, F.ceil(F.col(_HOT) / hot_rows))


def fits_broadcast(df: DataFrame, most_bytes: int | None = None) -> bool:
    """Whether Spark estimates ``df`` at no more than ``most_bytes`` (default: the session's broadcast threshold)."""
    if most_bytes is None:
        most_bytes = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return most_bytes > 0 and int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= most_bytes


def _all_not_null(on: Sequence[str]):
    cond = F.lit(True)
    for c in on:
        cond = cond & F.col(c).isNotNull()
    return cond


def skew_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    *,
    hot_rows: int | None = None,
    salt_by: Sequence[str] | None = None,
    max_broadcast_bytes: int | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on same-named key columns ``on``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (``big`` is
    the left side). The result has ``big``'s columns in their order, followed by
    ``small``'s non-key columns (none for semi and anti joins), exactly as the
    plain join would give. ``salt_by`` names the columns of ``big`` hashed to
    pick a salt (default: all of them); use a unique key when rows are wide.
    ``max_broadcast_bytes`` overrides the session's broadcast threshold (0 never
    broadcasts). Set ``materialize`` when ``big`` is itself the result of a
    join or aggregation: on the shuffle path it is then checkpointed once, so
    counting its keys and joining it do not compute it twice.
    """
    on = [on] if isinstance(on, str) else list(on)
    clash = {_SALT, _HOT} & (set(big.columns) | set(small.columns))
    if clash:
        raise ValueError(f"reserved column name(s) {sorted(clash)} in join input")
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    spark = big.sparkSession
    hot_rows = hot_key_rows(spark) if hot_rows is None else hot_rows
    small_extra = [c for c in small.columns if c not in on]
    out_cols = list(big.columns) + (small_extra if how in ("inner", "left") else [])

    if fits_broadcast(small, max_broadcast_bytes):
        return big.join(F.broadcast(small), on, how).select(*out_cols)

    if materialize:
        big = reliable_checkpoint(big)
    keyed = big.where(_all_not_null(on))
    hot = F.broadcast(hot_keys(big, on, hot_rows))

    salt_src = [F.col(c) for c in (salt_by or big.columns)]
    big_salted = (
        keyed.join(hot, on, "left")
        .withColumn(
            _SALT,
            F.coalesce(F.pmod(F.xxhash64(*salt_src), F.col(_HOT)), F.lit(0).cast("long")),
        )
        .drop(_HOT)
    )
    small_salted = (
        small.where(_all_not_null(on))
        .join(hot, on, "left")
        .withColumn(
            _SALT,
            F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(_HOT) - 1, F.lit(0).cast("long")))),
        )
        .drop(_HOT)
    )
    joined = big_salted.join(small_salted, on + [_SALT], how).select(*out_cols)

    if how in ("left", "left_anti"):
        nulls = big.where(~_all_not_null(on))
        if how == "left":
            types = dict(small.dtypes)
            nulls = nulls.select(
                *big.columns, *[F.lit(None).cast(types[c]).alias(c) for c in small_extra]
            )
        joined = joined.unionByName(nulls.select(*out_cols))
    return joined


def lookup(
    big: DataFrame,
    dim: DataFrame,
    big_key: str,
    dim_key: str,
    columns: dict[str, str],
    how: str = "left",
    **kwargs,
) -> DataFrame:
    """Add columns of a dimension keyed by ``dim_key`` to the rows of ``big``.

    ``columns`` maps a dimension column to the name it takes in the result.
    ``dim`` must hold at most one row per key, so ``big`` keeps its row count
    with ``how='left'``.
    """
    renamed = dim.select(
        F.col(dim_key).alias(big_key), *[F.col(src).alias(dst) for src, dst in columns.items()]
    )
    return skew_join(big, renamed, [big_key], how, **kwargs)
