"""Exact duplicates: group by a 128-bit content hash, then compare the bytes.

Only ``(hash, id)`` pairs are shuffled to find the groups, so the texts of
unique documents never leave their scan. The texts of hashes that occur more
than once are then grouped by their bytes, which tells real copies from
collisions. A broadcast bitmap of those hashes keeps the other texts back. Both groupings combine within each task first, so a group that
holds a third of all rows sends one row per task. The step that hands each
document its group is a plain equi-join of two stored or scanned tables, which
adaptive execution can broadcast or split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.tables import column, free_name, read_table, sieve, sifted, stored


def _copy_groups(
    rows: DataFrame, keep: str, content_hash: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """``(hash, text, keep_id, group_size)`` for each text of ``(id, text)`` held by several rows.

    ``text`` is NULL unless another text has the same hash, so matching a row to
    its group needs the text only for hashes that collide. Also returns a sieve of the hashes.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    repeated = stored(
        rows.groupBy(content_hash(F.col("text")).alias("hash"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("hash"),
        "repeated-hashes",
    )
    holes = sieve(repeated, "hash")
    hashed = rows.withColumn("hash", content_hash(F.col("text")))
    by_bytes = (
        sifted(hashed, F.col("hash"), holes, "repeated")
        .where("repeated")
        .join(repeated, "hash", "left_semi")
        .groupBy("text")
        .agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .withColumn("hash", content_hash(F.col("text")))
    )
    # Of each hash one text is enough unless its texts differ; min and max show whether they do.
    texts = by_bytes.groupBy("hash").agg(
        F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    single = stored(texts, "copy-groups")
    clean = single.where("texts = 1").select("hash", F.lit(None).cast("string").alias("text"), "keep_id", "group_size")
    collided = single.where("texts > 1").select("hash")
    if collided.isEmpty():
        return clean, holes
    return clean.unionByName(
        by_bytes.join(collided, "hash", "left_semi").select("hash", "text", "keep_id", "group_size")
    ), holes


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Say for each row of ``docs`` which row of its text stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row and no other column of ``docs``.
    ``keep`` is ``smallest`` or ``largest``: the id that stays among equal texts.
    A NULL text equals an empty one. A NULL id never stays beside a real one.
    Rows that repeat both id and text are marked alike. An empty table gives an
    empty result.
    """
    rows = docs.select(
        column(docs, id_col).alias("id"), F.coalesce(column(docs, text_col), F.lit("")).alias("text")
    )
    groups, _ = _copy_groups(rows, keep, content_hash)
    own = rows.select(
        "id", F.col("text").alias("own_text"), content_hash(F.col("text")).alias("own_hash"), F.sha2("text", 256).alias("text_sha256")
    )
    same = (F.col("own_hash") == F.col("hash")) & (F.col("text").isNull() | (F.col("text") == F.col("own_text")))
    marked = own.join(groups, same, "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marked.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """The rows of ``docs`` with one row left of each text, all columns unchanged.

    Ids, NULLs and ties count as in ``mark_copies``; where the row that stays is
    itself repeated, one of its rows is left.
    """
    text = F.coalesce(column(docs, text_col), F.lit(""))
    groups, holes = _copy_groups(docs.select(column(docs, id_col).alias("id"), text.alias("text")), keep, content_hash)
    names = {c: free_name(docs, f"copy_{c}") for c in (*groups.columns, "own", "repeated")}
    groups = groups.withColumnsRenamed(names)
    own, hashed, same, keep_id, repeated = (F.col(names[c]) for c in ("own", "hash", "text", "keep_id", "repeated"))
    marked = sifted(docs.withColumn(names["own"], content_hash(text)), own, holes, names["repeated"])
    match = (own == hashed) & (same.isNull() | (same == text))
    kept = (
        marked.where(repeated)
        .join(groups, match, "left")
        .where(hashed.isNull() | column(docs, id_col).eqNullSafe(keep_id))
        .dropDuplicates([names["own"], names["text"]])
    )
    columns = [f"`{c}`" for c in docs.columns]
    return marked.where(~repeated).select(*columns).unionByName(kept.select(*columns))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark the copies among all ``documents``; of equal texts the largest ``doc_id`` stays."""
    return mark_copies(read_table(spark, source_dir, "documents"), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
