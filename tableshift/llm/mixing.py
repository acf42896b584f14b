"""Mix sources to target weights by repeating or thinning their documents.

Words are added up per source, each source gets a target from its weight, and
``target / size`` is the rate at which its documents repeat. A document is
taken ``floor(rate)`` times, and once more with the rate's fraction as
probability, drawn from a hash of its id. So a rerun takes the same documents,
no shuffle of documents is needed, and no source is ever gathered in one place.

A few long documents can decide how many words a source gives, and one draw for each
may miss the target widely. So each source is drawn under ``SEEDS`` seeds at once,
in one aggregate, and the seed whose words come nearest to the target is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.tables import column, free_name, read_table, stored, word_count
from tableshift.operators.keys import dense_index

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEEDS = 64


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` for the ``(source, size)`` rows of ``sizes``.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the total of all sizes by them. No target exceeds ``most_repeats`` times its
    source's size; what is above goes to the other sources by weight, until
    none is above. Sources of size 0 get target 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = dense_index(per_source, [F.col("source").asc_nulls_last()], "place")
    turn = ((F.col("place") - 1) % len(weights) + 1).cast("int")
    weighted = stored(
        numbered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn)).drop("place"),
        "source-weights",
    )
    # One word of weight 1 is worth `level`. Each round fixes the sources that reach their
    # limit and shares the rest anew, which can only raise the level, so it ends.
    limit = most_repeats * F.col("source_size")
    level = 0.0
    while True:
        full = limit <= level * F.col("weight")
        total, spent, free = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        raised = ((total or 0) - (spent or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return weighted.select(
        "source", "source_size", F.least(limit.cast("double"), level * F.col("weight")).alias("target")
    )


def _drawn(seed: Column, ident: Column, text: Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the row's id, or its text if it has none."""
    return F.shiftrightunsigned(F.xxhash64(seed, ident, F.when(ident.isNull(), text)), 11) / float(1 << 53)


def nearest_seeds(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with ``rate`` and the ``seed`` under which each source's words come nearest to its target.

    ``docs`` has the columns ``source``, ``id``, ``text`` and ``size``.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("rate", rate)
    rates = targets.select(F.col("source").alias("rated"), F.col("rate") - F.floor("rate"))
    rates = rates.toDF("rated", "fraction")
    joined = docs.join(rates, F.col("source").eqNullSafe(F.col("rated")))
    seeds = range(seed * SEEDS, (seed + 1) * SEEDS)
    extra = [
        F.sum(F.when(_drawn(F.lit(s), F.col("id"), F.col("text")) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{s}") for s in seeds
    ]
    found = joined.groupBy("rated").agg(*extra)
    sums = F.array(*[F.struct(F.col(f"s{s}").alias("words"), F.lit(s).alias("seed")) for s in seeds])
    both = targets.join(found.select("rated", sums.alias("sums")), F.col("source").eqNullSafe(F.col("rated")))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.transform("sums", lambda x: F.struct(F.abs(x["words"] - wanted).alias("miss"), x["seed"].alias("seed")))
    return both.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed"))


def repetitions(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with the columns ``size``, ``source_size``, ``target`` and ``copies`` added.

    ``size`` counts the words of the text, 0 for a NULL one. ``copies`` says how
    often the mix takes the row; 0 leaves it out. A name that ``docs`` already
    has gets an underscore appended. Rows that repeat an id are drawn alike;
    rows without an id are drawn by their text.
    """
    names = {c: free_name(docs, c) for c in ("size", "source_size", "target", "copies")}
    ident, text = column(docs, id_col), column(docs, text_col)
    sized = docs.select(column(docs, source_col).alias("source"), ident.alias("id"), text.alias("text"), word_count(text).alias("size"))
    targets = stored(source_targets(sized.select("source", "size"), weights, most_repeats), "source-targets")
    targets = stored(nearest_seeds(sized, targets, seed), "source-seeds")
    source, rate, own_seed = (free_name(docs, c) for c in ("mixed_source", "mixed_rate", "mixed_seed"))
    targets = targets.select(
        F.col("source").alias(source),
        F.col("source_size").alias(names["source_size"]),
        F.col("target").alias(names["target"]),
        F.col("rate").alias(rate),
        F.col("seed").alias(own_seed),
    )
    whole = F.floor(F.col(rate))
    copies = whole + (_drawn(F.col(own_seed), ident, text) < F.col(rate) - whole).cast("long")
    return (
        docs.join(targets, column(docs, source_col).eqNullSafe(F.col(source)))
        .drop(source)
        .withColumn(names["size"], word_count(text))
        .withColumn(names["copies"], copies)
        .select(*[f"`{c}`" for c in docs.columns], *names.values())
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as ``repetitions`` says, columns unchanged."""
    counted = repetitions(docs, **options)
    copies = counted.columns[-1]
    taken = counted.where(F.col(copies) > 0)
    return taken.select(
        *[f"`{c}`" for c in docs.columns], F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))).alias(copies)
    ).drop(copies)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each of the ``documents``, beside its source's size and target."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return repetitions(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
