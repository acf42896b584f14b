"""Column profiles for planning a migration: NULLs, blanks, lengths, distinct
counts, key quantiles and the most frequent keys.

Every profile is one aggregate pass per table whose per-column results are
turned into rows with ``inline`` (no per-column scans, no unions of scans).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
BLANK_PATTERN = f"^{WHITE_SPACE_CLASS}*$"


def _inline(agg: DataFrame, structs) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null, n_blank, max_length)`` per column.

    ``n_blank`` counts strings that are empty or only white space and
    ``max_length`` is in characters; both are NULL for non-string columns.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike(BLANK_PATTERN)).alias(f"_b{i}"))
            aggs.append(F.max(F.length(c)).alias(f"_l{i}"))
    agg = df.agg(*aggs)
    structs = []
    for i, f in enumerate(df.schema.fields):
        is_str = isinstance(f.dataType, T.StringType)
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").cast("long").alias("n_rows"),
                F.col(f"_n{i}").cast("long").alias("n_null"),
                (F.col(f"_b{i}") if is_str else F.lit(None)).cast("long").alias("n_blank"),
                (F.col(f"_l{i}") if is_str else F.lit(None)).cast("int").alias("max_length"),
            )
        )
    return _inline(agg, structs).select(F.lit(table).alias("table_name"), "*")


def _sketch_input(f: T.StructField):
    """Sketches take integers, longs and strings; other values are hashed by
    their exact text form, which keeps distinct values distinct. Strings get a
    first character, since a sketch passes over empty ones."""
    c = F.col(f.name)
    if isinstance(f.dataType, (T.IntegerType, T.LongType)):
        return c
    if isinstance(f.dataType, T.StringType):
        return F.concat(F.lit("="), c)
    if isinstance(f.dataType, (T.ByteType, T.ShortType)):
        return c.cast("int")
    return c.cast("string")


def distinct_profile(df: DataFrame, table: str, lg_k: int = 14) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null, approx_distinct)`` per column.

    Distinct counts come from HyperLogLog sketches with ``2^lg_k`` buckets
    (relative error about ``1.04 / sqrt(2^lg_k)``, 0.8% by default). Sketches
    are compact binary buffers that merge map-side, so one pass over a table
    costs the same at any scale and however many columns it has.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        aggs.append(F.hll_sketch_agg(_sketch_input(f), lg_k).alias(f"_d{i}"))
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("n_rows"),
            F.col(f"_n{i}").cast("long").alias("n_null"),
            F.hll_sketch_estimate(F.col(f"_d{i}")).cast("double").alias("approx_distinct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _inline(agg, structs).select(F.lit(table).alias("table_name"), "*")


def key_quantiles(df: DataFrame, table: str, key: str = "id", ranges: int = 100, accuracy: int = 10_000) -> DataFrame:
    """``(table_name, q, bound)`` for ``q = 0..ranges``: approximately balanced
    split points of ``key``; ``q = 0`` and ``q = ranges`` are the exact min and
    max. Rank error is about ``1 / accuracy``, far inside one range."""
    fractions = [q / ranges for q in range(1, ranges)]
    agg = df.agg(
        F.min(key).alias("_min"),
        F.max(key).alias("_max"),
        F.percentile_approx(F.col(key), fractions, accuracy).alias("_inner"),
    )
    bounds = F.concat(F.array(F.col("_min")), F.col("_inner"), F.array(F.col("_max")))
    return agg.select(F.posexplode(bounds).alias("q", "bound")).select(
        F.lit(table).alias("table_name"), F.col("q").cast("int"), F.col("bound").cast("long")
    ).where(F.col("bound").isNotNull())


def top_values(df: DataFrame, table: str, column: str, k: int = 10) -> DataFrame:
    """``(table_name, column_name, rank, value, n_rows, share)`` for the ``k``
    most frequent non-NULL values; ties go to the smaller value.

    Counting combines map-side, so a value holding a third of the rows is
    one partial count per task; the top ``k`` are picked per partition and
    merged (``TakeOrderedAndProject``), never sorted in one task.
    """
    counts = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    top = counts.where(F.col("_v").isNotNull()).orderBy(F.col("n_rows").desc(), F.col("_v").asc()).limit(k)
    ranked = top.select(
        "*",
        F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("_v").asc())).alias("rank"),
    )
    return (
        ranked.withColumn("_k", F.lit(1))
        .join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("rank").cast("int"),
            F.col("_v").cast("string").alias("value"),
            F.col("n_rows").cast("long"),
            (F.col("n_rows") / F.col("_total")).cast("double").alias("share"),
        )
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
