"""Helpers that the text operators share: stored intermediates and safe names."""

from __future__ import annotations

import posixpath
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.session import checkpoint_dir

# Words are runs of anything but space and the five ASCII line and tab controls.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(source_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later jobs then start from files that survive a lost executor, and Spark
    knows their real size when it chooses between a broadcast and a shuffle.
    """
    path = posixpath.join(checkpoint_dir(df.sparkSession), f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned and that no later step reads."""
    jvm = table.sparkSession._jvm
    path = jvm.org.apache.hadoop.fs.Path(table.stored_path)
    path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at a time to Python workers from now on, in the whole session.

    Whole texts are large, and a worker that keeps running keeps the memory of its largest batch.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def column(df: DataFrame, name: str) -> Column:
    """The top-level column ``name``, also when the name holds dots."""
    return df[f"`{name}`"]


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


LEAST_BITS, MOST_BITS = 1 << 22, 1 << 26  # half a megabyte and eight


class Sieve(NamedTuple):
    words: DataFrame
    bits: int


def sieve(keys: DataFrame, key: str) -> Sieve:
    """A bitmap of the hashed values in ``key``, as rows of 64 bits.

    It has about eight bits for each key, and never more than ``MOST_BITS``, a million
    rows, so it can always be broadcast. Beyond some ten millions of keys it lets more through.
    """
    bits = min(max(LEAST_BITS, 1 << (8 * keys.count()).bit_length()), MOST_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    bit = F.expr("shiftleft(1L, cast(place % 64 AS int))")
    words = keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("sieve_word")).agg(F.bit_or(bit).alias("sieve_bits"))
    return Sieve(words, bits)


def sifted(df: DataFrame, key: Column, holes: Sieve, name: str) -> DataFrame:
    """``df`` with the column ``name``: false only where ``key`` is surely not among the sieve's keys.

    Rows without a match then need not be shuffled to find that out.
    """
    place = F.pmod(F.xxhash64(key), F.lit(holes.bits))
    word, bits = free_name(df, "sieve_word"), free_name(df, "sieve_bits")
    words = F.broadcast(holes.words.select(F.col("sieve_word").alias(word), F.col("sieve_bits").alias(bits)))
    passes = F.coalesce(F.getbit(F.col(bits), (place % 64).cast("int")) == 1, F.lit(False))
    return df.join(words, F.floor(place / 64) == F.col(word), "left").withColumn(name, passes).drop(word, bits)
