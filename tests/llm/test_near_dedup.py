"""Near copies and components against brute force, on made-up words."""

import random
import re

import numpy as np
import pyarrow as pa

from tableshift.llm import near_dedup
from tableshift.llm.near_dedup import _first_shingles, drop_near_duplicates, least_agreements, near_duplicates


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                alike = sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if alike and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_equals_brute_force(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdeÉ", k=4))
    rows, text = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one TWO"), (6, "one two three")], [word() for _ in range(90)]
    for i in range(10, 50):  # a chain of edits: neighbours are alike, the ends are not
        text = list(text)
        text[draw.randrange(90)] = word()
        rows.append((i, " ".join(text).title() if i % 3 else " ".join(text)))
    rows += [(i, " ".join(word() for _ in range(30))) for i in range(60, 80)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, gone int")
    want = brute_force(rows, 5, 80)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, _, _, kept in want if kept}


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    repeated = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")], schema)
    assert sorted((r.component_id, r.kept) for r in near_duplicates(repeated).collect()) == [(3, True)] * 3


def test_candidates_too_different_in_size(spark):
    words = [f"w{i}" for i in range(200)]
    # The first two share a bucket, but neither can be the other's partner.
    rows = [(1, " ".join(words)), (2, " ".join(words[:140])), (3, "nothing of the kind")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows, 5, 80)


def test_pruning_keeps_likely_pairs():
    assert least_agreements(48, 0.8, 1e-6) < 0.8 * 48
    assert least_agreements(48, 0.8, 1e-6) > least_agreements(48, 0.8, 1e-12)


def test_large_group_and_a_common_passage(spark):
    draw = random.Random(11)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    passage, base = [word() for _ in range(60)], [word() for _ in range(100)]
    rows = []
    for i in range(150):  # near copies of one text, each with an edit of its own
        text = list(base)
        text[draw.randrange(100)] = word()
        rows.append((i, " ".join(text)))
    # Texts around one passage; the more words of their own, the less alike.
    rows += [(i, " ".join([word() for _ in range(4 + i % 12)] + passage)) for i in range(200, 320)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows, 5, 80)


def test_first_shingles_of_alike_sets_meet():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 60, draw.integers(1, 40))) for _ in range(120)]
    batch = pa.RecordBatch.from_pydict(
        {"node": [b"%03d" % i for i in range(120)], "label": [b""] * 120, "shingles": pa.array(sets, pa.list_(pa.int64()))}
    )
    for common in (np.empty(0, np.int64), np.array([5, 17, 3, 40])):
        firsts = {}
        for part in _first_shingles(common, 60)(iter([batch])):
            for row in part.to_pylist():
                firsts.setdefault(int(row["node"]), set()).add(row["shingle"])
        for a in range(120):
            for b in range(a):
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 60 * (len(sets[a]) + len(sets[b]) - both):
                    assert firsts[a] & firsts[b]


def test_many_edits_in_a_large_group_make_few_pairs(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    base, rows = [word() for _ in range(150)], []
    for i in range(160):  # most are alike enough to the base, but not to most others
        text = list(base)
        for _ in range(1 + i % 9):
            text[draw.randrange(150)] = word()
        rows.append((i, " ".join(text)))
    counts, store = {}, near_dedup.stored

    def counted(df, label):
        table = store(df, label)
        counts[label] = max(counts.get(label, 0), table.count())
        return table

    monkeypatch.setattr(near_dedup, "stored", counted)
    monkeypatch.setattr(near_dedup, "WORTHWHILE", 1)  # leave the group to the last step
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == brute_force(rows, 5, 80)
    assert 0 < counts["undecided"] and counts.get("open-pairs", 0) < 4 * len(rows)
