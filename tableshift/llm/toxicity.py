"""Toxicity: a factorization machine over the hashed terms of whole texts.

Each distinct term of a text, and each beginning of a term of four to eight bytes,
is a feature; beginnings catch inflected forms. Besides a weight of its own, every
feature has a short vector, and each pair that stands in one text adds the product
of its vectors to the score. So an insult weighs more beside a word for a group of
people, even if either alone is harmless.

Spark picks the features that tell the labels apart best. The machine is fitted to
a bounded sample in which only these features are left, and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableshift.llm.shingles import mixed, text_pieces, word_hashes
from tableshift.llm.tables import column, free_name, read_table, stored
from tableshift.llm.terms import IN_TERM

BUCKET_BITS = 20
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
# Vectors learn slower, so that pairs explain only what single terms leave open.
PACE = {"bias": 1.0, "weights": 1.0, "vectors": 0.1}


def term_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(text, bucket, number of texts)`` for a few texts at a time, each bucket of a text once."""
    for data, starts in text_pieces(texts):
        hashes, bounds, begin = word_hashes(data, starts, IN_TERM)
        size = len(starts) - 1
        text = np.repeat(np.arange(size), np.diff(bounds))
        keys, owners = [hashes], [text]
        # Bytes outside terms end a beginning early, so it is left out.
        beginning, whole = np.zeros(len(begin), np.uint64), np.ones(len(begin), bool)
        ends = starts[1:][text]
        for place in range(max(BEGINNINGS)):
            at = np.minimum(begin + place, len(data) - 1)
            whole &= (begin + place < ends) & IN_TERM[data[at]]
            letter = data[at] | np.where((data[at] >= ord("A")) & (data[at] <= ord("Z")), 32, 0).astype(np.uint8)
            beginning = beginning * np.uint64(256) + letter
            if place + 1 in BEGINNINGS:
                keys.append(mixed(beginning[whole] ^ np.uint64(place)))
                owners.append(text[whole])
        buckets = (np.concatenate(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        pairs = np.unique((np.concatenate(owners) << BUCKET_BITS) + buckets)
        yield pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1), size


@dataclass
class Machine:
    """``buckets`` lists the features, sorted; the score's log-odds are
    ``bias`` + the sum of ``weights`` + the sum of products of all pairs of ``vectors``."""

    buckets: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = [np.empty(0)]
        for text, bucket, size in term_buckets(texts):
            odds = np.full(size, self.bias)
            if len(self.buckets):
                at = np.minimum(np.searchsorted(self.buckets, bucket), len(self.buckets) - 1)
                known = self.buckets[at] == bucket
                text, at = text[known], at[known]
                odds += np.bincount(text, self.weights[at], size)
                for part in self.vectors.T:
                    odds += (np.bincount(text, part[at], size) ** 2 - np.bincount(text, part[at] ** 2, size)) / 2
            found.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
        return np.concatenate(found)


def fit(
    present: np.ndarray, labels: np.ndarray, buckets: np.ndarray,
    rank: int = 8, steps: int = 3000, batch: int = 128, rate: float = 0.02, decay: float = 0.01, seed: int = 0,
) -> Machine:
    """Fit a machine to rows of 0/1 features by Adam on the cross-entropy, with decaying weights."""
    random = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    known = {
        "bias": np.array([np.log(share / (1 - share))]),
        "weights": np.zeros(len(buckets)),
        "vectors": random.normal(0, 0.01, (len(buckets), rank)),
    }
    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in known.items()}
    for step in range(steps if len(labels) and len(buckets) else 0):
        chosen = random.choice(len(labels), min(batch, len(labels)), replace=False)
        x = present[chosen].astype(float)
        sums = x @ known["vectors"]
        pairs = (sums**2 - x @ known["vectors"] ** 2).sum(axis=1) / 2
        odds = known["bias"] + x @ known["weights"] + pairs
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) / len(chosen)
        pull = x.T @ error
        slopes = {
            "bias": error.sum(keepdims=True),
            "weights": pull + decay * known["weights"] / len(chosen),
            "vectors": x.T @ (error[:, None] * sums) - pull[:, None] * known["vectors"] + decay * known["vectors"] / len(chosen),
        }
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            known[name] -= rate * PACE[name] * (1 - step / steps) * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.999 ** (step + 1))) + 1e-8)
    return Machine(buckets, float(known["bias"][0]), known["weights"], known["vectors"])


def _labelled_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(label, text)`` to ``(label, buckets)``."""
    for batch in batches:
        done = 0
        for text, bucket, size in term_buckets(batch.column("text")):
            ends = np.searchsorted(text, np.arange(size + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(done, size), lists], ["label", "buckets"])
            done += size


def _telling(held: Column, toxic: Column, rows: int, all_toxic: int) -> Column:
    """How well a feature tells the labels apart: the gain in log-likelihood over knowing nothing."""

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    found = F.lit(0.0)
    for label_rows, own in ((all_toxic, toxic), (rows - all_toxic, held - toxic)):
        found += part(own, held * label_rows / rows) + part(label_rows - own, (rows - held) * label_rows / rows)
    return found


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    per_label: int = 4000, features: int = 2048, least_docs: int = 3, least_gain: float = 6.0, seed: int = 0,
) -> Machine:
    """Fit a machine to whole documents that ``labels`` marks 1 (toxic) or 0.

    At most ``per_label`` documents of each label take part, picked by a hash of
    their id. The ``features`` terms that tell their labels apart best are kept,
    of those that at least ``least_docs`` of them hold and that gain at least
    ``least_gain`` in log-likelihood; only these reach the driver. Rows with another or no label take no part, nor do labels without a
    document. Without any labelled document every text scores 0.5.
    """
    marked = labels.select(column(labels, id_col).alias("id"), column(labels, label_col).cast("int").alias("label"))
    order = F.xxhash64("id", F.lit(seed))
    picked = [marked.where(F.col("label") == x).dropDuplicates(["id"]).orderBy(order, "id").limit(per_label) for x in (0, 1)]
    picked = stored(picked[0].unionByName(picked[1]), "labelled-sample")
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    rows = stored(
        texts.join(F.broadcast(picked), "id").select("label", "text").mapInArrow(_labelled_buckets, "label int, buckets array<int>"),
        "labelled-terms",
    )
    n, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not n:
        return Machine(np.empty(0, np.int64), 0.0, np.empty(0), np.empty((0, 1)))
    held = rows.select("label", F.explode("buckets").alias("bucket")).groupBy("bucket")
    held = held.agg(F.count(F.lit(1)).alias("held"), F.sum("label").alias("toxic")).where(F.col("held") >= least_docs)
    told = _telling(F.col("held"), F.col("toxic"), n, toxic)
    best = held.select("bucket", told.alias("told")).where(F.col("told") >= least_gain).orderBy(F.desc("told"), "bucket").limit(features)
    buckets = np.sort(np.array([r.bucket for r in best.select("bucket").collect()], np.int64))
    kept = F.array_intersect("buckets", F.lit(buckets.tolist()).cast("array<int>")) if len(buckets) else F.array().cast("array<int>")
    sample = rows.select("label", F.array_sort(kept).alias("buckets")).toArrow().to_pylist()
    sample.sort(key=lambda row: (row["label"], row["buckets"]))
    present = np.zeros((len(sample), len(buckets)), bool)
    for row, own in zip(present, sample):
        row[np.searchsorted(buckets, own["buckets"])] = True
    return fit(present, np.array([row["label"] for row in sample], float), buckets, seed=seed)


def score_toxicity(docs: DataFrame, machine: Machine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the machine's score of each whole text: from 0 to 1, higher for more toxic text.

    NULL counts as an empty text, which gets a score like any other. If ``docs``
    already has a column ``score_col``, an underscore is appended to the new name.
    """

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores(texts), pa.float64())

    return docs.withColumn(free_name(docs, score_col), score(column(docs, text_col)))


def held_out(id_col: Column) -> Column:
    """Whether a document belongs to the quarter that no machine is trained on."""
    return F.crc32(id_col.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents`` by a machine trained on three quarters of the labelled ones; 0.3 or more counts as toxic."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
