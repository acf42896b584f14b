"""Ranked lexical search: term at a time, with accumulators only for documents that can still win.

Two passes read the documents. The first counts, for the terms of the queries
alone, how many documents hold each. In the second, every task indexes its
documents in blocks and answers all queries on each block:

* A query's terms are taken rarest first. Each adds its share to the scores, the
  accumulators, of the documents that hold it.
* Once all terms left could not lift a new document to the k-th best score so far,
  no accumulator is created any more. The existing ones are still updated by every
  term, so their scores are exact.

A task passes on its k best documents for each query, and the best of those are the
answer. Documents that tie with the k-th are never shut out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.llm.shingles import text_pieces, word_hashes
from tableshift.llm.tables import column, read_table, stored
from tableshift.llm.terms import IN_TERM

BLOCK_POSTINGS = 1 << 20
BLOCK_DOCS = 1 << 16
QUERY_BYTES = 16_000_000  # texts of queries that are answered in one go
DOCS, TERMS = -1, -2


@dataclass
class Queries:
    """``vocabulary`` holds the sorted hashes of all terms; ``terms`` and ``repeats`` are by query, as indexes into it."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        hashes = [h[low:high] for h, bounds, _ in _texts_terms(texts) for low, high in zip(bounds[:-1], bounds[1:])]
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
        counted = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
        return cls(vocabulary, [c[0] for c in counted], [c[1] for c in counted])

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the hashes in the vocabulary: which ones they are, and where they stand in it."""
        at = np.searchsorted(self.vocabulary, hashes)
        known = np.flatnonzero(at < len(self.vocabulary))
        known = known[self.vocabulary[at[known]] == hashes[known]]
        return known, at[known]


def _texts_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for data, starts in text_pieces(texts):
        yield word_hashes(data, starts, IN_TERM)


def _postings(queries: Queries, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few texts at a time: ``(term, text, occurrences)`` of the queries' terms, and the lengths of the texts."""
    for hashes, bounds, _ in _texts_terms(texts):
        lengths = np.diff(bounds)
        known, term = queries.places(hashes)
        text = np.repeat(np.arange(len(lengths)), lengths)[known]
        pairs, times = np.unique(term * len(lengths) + text, return_counts=True)
        yield pairs // len(lengths), pairs % len(lengths), times, lengths


def _document_counts(queries: Queries):
    """Arrow batches of ``text`` to ``(term, n)``: documents by term, all documents with terms, and all terms in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(queries.vocabulary), np.int64)
        docs = terms = 0
        for batch in batches:
            for term, _, _, lengths in _postings(queries, batch.column("text")):
                found += np.bincount(term, minlength=len(found))
                docs += int((lengths > 0).sum())
                terms += int(lengths.sum())
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, [DOCS, TERMS])), pa.array(np.append(found[some], [docs, terms]))], ["term", "n"]
        )

    return run


@dataclass
class Weights:
    """What scores need to know of the whole table."""

    docs: int
    terms: int
    holding: np.ndarray  # documents that hold a term
    weight: np.ndarray  # floor(1000 ln((2 docs + 2) / (2 holding + 1)))

    @classmethod
    def of(cls, counts: dict[int, int], vocabulary: int) -> Weights:
        docs, terms = counts.get(DOCS, 0), counts.get(TERMS, 0)
        holding = np.array([counts.get(t, 0) for t in range(vocabulary)], np.int64)
        weight = [math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in holding]
        return cls(docs, terms, holding, np.array(weight, np.int64))

    def shares(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``times`` occurrences of ``term`` add to the score of a document of ``length`` terms."""
        slack = 75 + (25 * length * self.docs) // max(1, self.terms)
        return self.weight[term] * ((1_000_000_000 * times) // (1000 * times + 12 * slack))


@dataclass
class Block:
    """An index of some documents: the postings of ``term`` are at ``starts[term]:starts[term + 1]``."""

    size: int
    starts: np.ndarray
    docs: np.ndarray
    shares: np.ndarray
    most: np.ndarray  # the largest share of each term

    @classmethod
    def of(cls, size: int, term: np.ndarray, docs: np.ndarray, shares: np.ndarray, vocabulary: int) -> Block:
        order = np.argsort(term, kind="stable")
        starts = np.searchsorted(term[order], np.arange(vocabulary + 1))
        most = np.zeros(vocabulary, np.int64)
        np.maximum.at(most, term, shares)
        return cls(size, starts, docs[order], shares[order], most)


def best_in_block(block: Block, terms: np.ndarray, repeats: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``(documents, scores)`` of the block that may be among the ``k`` best of a query; ``terms`` come rarest first.

    Documents that score less than ``least`` may be missing. All scores are exact.
    """
    scores = np.zeros(block.size, np.int64)
    left = np.append(np.cumsum((block.most[terms] * repeats)[::-1])[::-1], 0)  # the most that terms from here on can add
    known = None  # the documents with accumulators, once no more are created
    for at, (term, times) in enumerate(zip(terms, repeats)):
        part = slice(block.starts[term], block.starts[term + 1])
        docs, shares = block.docs[part], block.shares[part]
        if known is None and left[at] < least:
            known = scores > 0
        if known is not None:
            have = known[docs]
            docs, shares = docs[have], shares[have]
        scores[docs] += times * shares
        if known is None and block.size > k and left[at + 1] < scores.max():
            least = max(least, int(np.partition(scores, -k)[-k]))
    found = np.flatnonzero(scores >= max(1, least))
    return found, scores[found]


def _best(queries: Queries, weights: Weights, k: int):
    """Arrow batches of ``(id, text)`` to ``(query, id, score)``, the ``k`` best of the task for each query."""
    orders = [np.argsort(weights.holding[t], kind="stable") for t in queries.terms]
    plans = [(t[o], r[o]) for t, r, o in zip(queries.terms, queries.repeats, orders)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list = [None] * len(plans)  # by query: ids and scores, best first
        ids, postings, docs, held = [], [], 0, 0

        def answer() -> None:
            nonlocal ids, postings, docs, held
            names = pa.concat_arrays(ids)
            term, text, shares = (np.concatenate(p) for p in zip(*postings))
            block = Block.of(docs, term, text, shares, len(queries.vocabulary))
            for query, plan in enumerate(plans):
                earlier = best[query]
                least = int(earlier[1][k - 1]) if earlier and len(earlier[1]) == k else 0
                found, scores = best_in_block(block, *plan, k, least)
                if not len(found):
                    continue
                own = names.take(pa.array(found))
                if earlier:
                    own, scores = pa.concat_arrays([earlier[0], own]), np.concatenate([earlier[1], scores])
                table = pa.table({"score": scores, "id": own, "at": np.arange(len(own))})
                first = table.sort_by([("score", "descending"), ("id", "ascending")]).column("at")[:k].to_numpy()
                best[query] = own.take(pa.array(first)), scores[first]
            ids, postings, docs, held = [], [], 0, 0

        for batch in batches:
            texts, names = batch.column("text"), batch.column("id")
            done = 0
            for term, text, times, lengths in _postings(queries, texts):
                ids.append(names.slice(done, len(lengths)))
                postings.append((term, text + docs, weights.shares(term, times, lengths[text])))
                done, docs, held = done + len(lengths), docs + len(lengths), held + len(term)
                if held >= BLOCK_POSTINGS or docs >= BLOCK_DOCS:
                    answer()
        if docs:
            answer()
        for query, found in enumerate(best):
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found[0]), query)), found[0], pa.array(found[1])], ["query", "id", "score"]
                )

    return run


def _answers(texts: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """``(item, rank, id, score)`` for the items ``(item, text)``, which fit into the driver."""
    spark = texts.sparkSession
    queries = Queries.of(items.column("text").combine_chunks())
    counts = texts.select("text").mapInArrow(_document_counts(queries), "term long, n long").groupBy("term").agg(F.sum("n"))
    weights = Weights.of(dict(counts.collect()), len(queries.vocabulary))
    id_type = texts.schema["id"].dataType.simpleString()
    best = texts.mapInArrow(_best(queries, weights, k), f"query long, id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(pa.table({"query": np.arange(len(items)), "item": items.column("item")}))
    return ranked.join(F.broadcast(names), "query").select("item", "rank", "id", "score")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring documents of all ``docs`` for each query text.

    Returns ``item``, ``rank`` (from 1), ``id`` and ``score`` (above 0), best first,
    ties by ascending id. Terms are runs of ASCII letters, A-Z counting as a-z, of
    digits and of characters beyond ASCII; a query's repeated terms count each time.

    NULL texts have no terms: as documents they match nothing and count nowhere, as
    queries they get no rows, like all queries without a match. Rows without an id
    are left out of ``docs``. Documents that repeat an id are ranked one by one.
    Queries equal in id and text count once; different texts under one id are each
    answered under it.

    Queries are answered in portions of about 16 MB of text, each of which reads the
    documents twice.
    """
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text")).where("id IS NOT NULL")
    items = queries.select(column(queries, query_id_col).alias("item"), column(queries, query_text_col).alias("text"))
    items = stored(items.where("text IS NOT NULL").distinct(), "queries")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = max(1, math.ceil(size / QUERY_BYTES))
    portion = F.pmod(F.xxhash64("item", "text"), F.lit(portions))
    answers = [_answers(texts, items.where(portion == p).toArrow().sort_by([("item", "ascending"), ("text", "ascending")]), k) for p in range(portions)]
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best of all ``documents`` for each ``benchmark`` item, to find passages that leaked into the corpus."""
    found = search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
