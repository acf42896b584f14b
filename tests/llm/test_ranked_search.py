import math
import random
import re
from collections import Counter

import numpy as np

from tableshift.llm.ranked_search import Block, best_in_block, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, queries, k):
    """Score every document for every query, term by term, in plain integers."""
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    found = []
    for item, text in queries:
        scored = []
        for i, bag in bags:
            m, score = 75 + 25 * sum(bag.values()) * n_docs // n_terms, 0
            for term in terms(text):
                held = sum(term in b for _, b in bags)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
                score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * m)) if bag[term] else 0
            if score:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def test_equals_brute_force(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "Ünder", "ünder", "x1", "日本", "rare", *[f"w{i}" for i in range(40)]]
    weights = [30, 10, 20, 3, 3, 2, 2, 1, *[1] * 40]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randrange(1, 40)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "?! ..."), (403, "rare " * 3000), (404, docs[0][1]), (405, docs[0][1])]
    queries = [(q, ", ".join(draw.choices(words, weights, k=draw.randrange(1, 12)))) for q in range(20)]
    queries += [(20, None), (21, "--"), (22, "unknown"), (23, "rare RARE rare the")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = search(frame, spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in got.select("item", "rank", "id", "score").collect()) == brute_force(docs, queries, 7)


def test_closing_the_accumulators_keeps_scores_exact_and_ties_in():
    # Two rare terms decide; the common term alone can at most add 5.
    term = np.array([0, 0, 1, 1, 1, 2, 2, 2, 2, 2, 2])
    docs = np.array([0, 1, 1, 2, 3, 0, 1, 2, 3, 4, 5])
    shares = np.array([90, 90, 50, 50, 50, 5, 5, 5, 5, 5, 5])
    block = Block.of(6, term, docs, shares, 3)
    found, scores = best_in_block(block, np.arange(3), np.ones(3, int), k=3)
    assert dict(zip(found.tolist(), scores.tolist())) == {0: 95, 1: 145, 2: 55, 3: 55}
    found, _ = best_in_block(block, np.arange(3), np.ones(3, int), k=3, least=5)
    assert {0, 1, 2, 3} <= set(found.tolist())


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 7), (1, "a b", 8), (None, "a", 9)], "doc_id long, text string, score long")
    queries = spark.createDataFrame([(5, "a", 1), (5, "a", 1), (5, "b", 2), (None, "a", 3)], "item_id long, text string, rank int")
    got = sorted(((r["item"] or 0), r["rank"], r["id"]) for r in search(docs, queries).collect())
    assert got == [(0, 1, 1), (0, 2, 1), (5, 1, 1), (5, 1, 1), (5, 2, 1), (5, 2, 1)]
    assert search(docs.where("false"), queries).count() == 0
    assert search(docs, queries.where("false")).count() == 0
