"""Text quality: attention-based multiple-instance learning over passages.

A document is a bag of passages of ``PASSAGE_WORDS`` words, and only the whole
document has a label. Every passage is encoded, gated attention learns which
passages decide the label, and the score comes from the weighted sum of the
encoded passages. So a document that turns to junk halfway is judged by that
half, however long the rest is.

The model is fitted to a bounded sample of labelled documents and is small
enough to be sent to every task, where whole texts are scored batch by batch.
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

PASSAGE_WORDS = 64
PAIR_BUCKETS = 64
# Byte classes: small and capital letters, digits, blanks, bytes beyond ASCII, and single signs; all others are one class.
CLASSES = 6 + len(SIGNS := ".,;:!?|*#$%&/<>{}=_-\"'()@\\")
_CLASS = np.full(256, 5)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[128:] = 4
_CLASS[list(SIGNS.encode())] = 6 + np.arange(len(SIGNS))
WIDTH = CLASSES + PAIR_BUCKETS + 4


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(features, passages per text)`` for a few texts at a time, in order.

    A passage is described by its shares of byte classes and of hashed letter
    pairs, by how many of its words are new or repeat the word before, by its
    mean word length and by its number of words. A text without words is one
    empty passage.
    """
    for data, starts in text_pieces(texts):
        hashes, bounds, begin = word_hashes(data, starts)
        words = np.diff(bounds)
        passages = np.maximum(1, -(-words // PASSAGE_WORDS))
        first = np.cumsum(passages) - passages
        total = int(passages.sum())
        text_of = np.repeat(np.arange(len(words)), words)
        passage = first[text_of] + (np.arange(len(hashes)) - bounds[text_of]) // PASSAGE_WORDS
        # Each byte belongs to the passage of the last word that began in its text, or of the first one.
        edges, owner = begin.copy(), passage
        some_words = np.flatnonzero(words)
        edges[bounds[some_words]] = starts[some_words]
        blank = np.flatnonzero((words == 0) & (np.diff(starts) > 0))
        edges, owner = np.append(edges, starts[blank]), np.append(owner, first[blank])
        order = np.argsort(edges)
        of_byte = np.repeat(owner[order], np.diff(np.append(edges[order], len(data))))
        chars = data
        out = np.zeros((total, WIDTH), np.float32)
        if len(chars):
            size = np.maximum(1, np.bincount(of_byte, minlength=total))[:, None]
            kinds = np.bincount(of_byte * CLASSES + _CLASS[chars], minlength=total * CLASSES)
            out[:, :CLASSES] = kinds.reshape(total, CLASSES) / size
            pairs = (chars[:-1].astype(np.int64) * 37 + chars[1:] * 11) % PAIR_BUCKETS
            within = np.ones(len(chars), bool)
            within[starts[:-1][np.diff(starts) > 0]] = False  # no pair reaches into the text before
            kinds = np.bincount((of_byte[1:] * PAIR_BUCKETS + pairs)[within[1:]], minlength=total * PAIR_BUCKETS)
            out[:, CLASSES:-4] = kinds.reshape(total, PAIR_BUCKETS) / size
            count = np.bincount(passage, minlength=total)
            new = np.unique(hashes + mixed(passage.astype(np.uint64)), return_index=True)[1]
            again = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
            some = np.maximum(1, count)
            out[:, -4] = np.bincount(passage[new], minlength=total) / some
            out[:, -3] = np.bincount(passage[1:][again], minlength=total) / some
            out[:, -2] = np.minimum(size[:, 0] / some, 50) / 10
            out[:, -1] = count / PASSAGE_WORDS
        yield out, passages


@dataclass
class Model:
    """Weights of the encoder, the two attention gates, the attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        encoded = np.tanh(x @ w["encode"] + w["encode_0"])
        gate, view = 1 / (1 + np.exp(-(encoded @ w["gate"]))), np.tanh(encoded @ w["view"])
        first = np.cumsum(passages) - passages
        logits = (gate * view) @ w["attend"]
        logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, first), passages))
        attention = logits / np.repeat(np.add.reduceat(logits, first), passages)
        whole = np.add.reduceat(attention[:, None] * encoded, first)
        score = 1 / (1 + np.exp(-(whole @ w["score"] + w["score_0"])))
        return {"x": x, "encoded": encoded, "gate": gate, "view": view, "attention": attention, "whole": whole, "score": score}

    def gradients(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        w, s = self.weights, self.forward(features, passages)
        error = (s["score"] - labels) / len(labels)
        to_whole = np.repeat(error[:, None] * w["score"], passages, axis=0)
        attention, gate, view, encoded = s["attention"], s["gate"], s["view"], s["encoded"]
        pull = (to_whole * encoded).sum(axis=1)
        first = np.cumsum(passages) - passages
        to_logits = attention * (pull - np.repeat(np.add.reduceat(attention * pull, first), passages))
        to_gate = to_logits[:, None] * w["attend"] * view * gate * (1 - gate)
        to_view = to_logits[:, None] * w["attend"] * gate * (1 - view**2)
        to_encoded = attention[:, None] * to_whole + to_gate @ w["gate"].T + to_view @ w["view"].T
        to_encoded *= 1 - encoded**2
        return {
            "encode": s["x"].T @ to_encoded, "encode_0": to_encoded.sum(axis=0),
            "gate": encoded.T @ to_gate, "view": encoded.T @ to_view, "attend": (gate * view).T @ to_logits,
            "score": s["whole"].T @ error, "score_0": error.sum(keepdims=True),
        }


def fit(
    features: np.ndarray, passages: np.ndarray, labels: np.ndarray,
    hidden: int = 32, gates: int = 16, epochs: int = 30, batch: int = 128, rate: float = 3e-3, decay: float = 1e-3, seed: int = 0,
) -> Model:
    """Fit a model to documents of ``passages`` rows of ``features`` each, by Adam with weight decay."""
    random = np.random.default_rng(seed)
    start = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    weights = {
        "encode": start(WIDTH, hidden), "encode_0": np.zeros(hidden, np.float32), "gate": start(hidden, gates),
        "view": start(hidden, gates), "attend": start(gates), "score": start(hidden), "score_0": np.zeros(1, np.float32),
    }
    model = Model(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in weights.items()}
    ends = np.cumsum(passages)
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            rows = np.concatenate([np.arange(ends[i] - passages[i], ends[i]) for i in chosen])
            step += 1
            slower = rate * (1 - epoch / epochs)
            for name, gradient in model.gradients(features[rows], passages[chosen], labels[chosen]).items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                weights[name] -= (slower * (change + decay * weights[name])).astype(np.float32)
    return model


def _training_rows(most_passages: int):
    """Arrow batches of ``(label, text)`` to the passages of the texts that are not too long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = iter(batch.column("label").to_pylist())
            for features, passages in passage_features(batch.column("text")):
                rows = [
                    (next(labels), len(own), own.tobytes())
                    for own in np.split(features, np.cumsum(passages)[:-1])
                ]
                kept = [r for r in rows if r[1] <= most_passages]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("label", "passages", "features"), r)) for r in kept],
                    pa.schema([("label", pa.int32()), ("passages", pa.int32()), ("features", pa.binary())]),
                )

    return run


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    per_label: int = 2000, most_passages: int = 400, seed: int = 0,
) -> Model:
    """Fit a model to documents that ``labels`` marks 1 (good) or 0.

    At most ``per_label`` documents of each label are read, picked by a hash of
    their id, and of these only the ones of up to ``most_passages`` passages; so
    what reaches the driver is bounded whatever the size of the tables. Rows
    with another or no label take no part, nor do labels without a document.
    Without any labelled document every text scores 0.5.
    """
    marked = labels.select(column(labels, id_col).alias("id"), column(labels, label_col).cast("int").alias("label"))
    order = F.xxhash64("id", F.lit(seed))
    picked = [marked.where(F.col("label") == x).dropDuplicates(["id"]).orderBy(order, "id").limit(per_label) for x in (0, 1)]
    picked = stored(picked[0].unionByName(picked[1]), "labelled-sample")
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text"))
    rows = (
        texts.join(F.broadcast(picked), "id").select("label", "text")
        .mapInArrow(_training_rows(most_passages), "label int, passages int, features binary")
        .toArrow()
        .sort_by([("label", "ascending"), ("features", "ascending")])
    )
    if not len(rows):
        zeros = {"encode": (WIDTH, 1), "encode_0": 1, "gate": (1, 1), "view": (1, 1), "attend": 1, "score": 1, "score_0": 1}
        return Model(np.zeros(WIDTH), np.ones(WIDTH), {k: np.zeros(v) for k, v in zeros.items()})
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, WIDTH)
    return fit(features, rows.column("passages").to_numpy(), rows.column("label").to_numpy().astype(np.float32), seed=seed)


def score_quality(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the model's score of each whole text: from 0 to 1, higher for better text.

    NULL counts as an empty text, which gets a score like any other. If ``docs``
    already has a column ``score_col``, an underscore is appended to the new name.
    """

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        found = [model.forward(*piece)["score"] for piece in passage_features(texts)]
        return pa.array(np.concatenate([np.empty(0), *found]), pa.float64())

    return docs.withColumn(free_name(docs, score_col), score(column(docs, text_col)))


def drop_low_quality(docs: DataFrame, labels: DataFrame, least_score: float = 0.3, **options) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` scores ``least_score`` or more, columns unchanged."""
    model = train(docs, labels, **options)
    scored = score_quality(docs, model, options.get("text_col", "text"))
    return scored.where(F.col(f"`{scored.columns[-1]}`") >= least_score).select(*[f"`{c}`" for c in docs.columns])


def held_out(id_col: Column) -> Column:
    """Whether a document belongs to the fifth that no model is trained on."""
    return F.crc32(id_col.cast("string")) % 5 == 0


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents`` by a model trained on four fifths of the labelled ones; 0.3 or more counts as good."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
