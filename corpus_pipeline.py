"""From raw documents to training tokens.

Low-quality documents go, then exact copies, then near copies; the sources are
mixed to their target weights, and the rest is cut into SentencePiece tokens.
Each stage is written as Parquet before the next one reads it, so a lost
executor never sets the job back by more than a stage.

A document without a text counts as empty in every stage. Rows that repeat a text are
copies, and one of them stays. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.exact_dedup import drop_copies
from tableshift.llm.mixing import mix
from tableshift.llm.near_dedup import drop_near_duplicates
from tableshift.llm.pieces import encode_documents
from tableshift.llm.quality import drop_low_quality, held_out
from tableshift.llm.tables import read_table, short_batches, stored


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a model trained on the table ``labels`` scores below 0.3."""
    short_batches(spark)
    labels = read_table(spark, source_dir, "labels")
    return drop_low_quality(docs, labels.where(~held_out(F.col("doc_id"))))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave one document of each text."""
    return drop_copies(docs)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave one document of each group that shares at least 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to meet its target weight."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the piece ids of each text and their number."""
    short_batches(spark)
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_alike),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
