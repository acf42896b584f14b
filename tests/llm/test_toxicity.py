import random

import numpy as np
import pyarrow as pa

from tableshift.llm.toxicity import fit, score_toxicity, term_buckets, train

# Made-up filler words; "snark" and its forms stand in for insults, "folk" for a group that is addressed.
FILLER = [f"word{i}" for i in range(60)]


def labelled_rows(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = draw.choices(FILLER, k=draw.randrange(5, 80)), int(i % 4 == 0)
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(["SNARKLING,", "snarkled!", "snark"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_in_any_order(spark):
    rows = labelled_rows(600, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9999, 1), (3, None)], "doc_id long, toxic int")
    machine = train(docs, labels)
    fresh = labelled_rows(200, 2)
    fresh += [(1000, None, 0), (1001, "", 0), (1002, "word1 " * 200_000, 0), (1003, "word1 " * 200_000 + "snark", 1)]
    frame = spark.createDataFrame([(*r, "x") for r in fresh], "doc_id long, text string, toxic int, score string")
    got = {r.doc_id: (r.score_, r.toxic) for r in score_toxicity(frame.coalesce(1), machine).collect()}
    assert all((score >= 0.3) == bool(toxic) for score, toxic in got.values())
    turned = score_toxicity(frame.orderBy("doc_id", ascending=False).coalesce(1), machine).collect()
    assert {r.doc_id: r.score_ for r in turned} == {i: s for i, (s, _) in got.items()}


def test_pairs_count_where_neither_term_does():
    # Toxic only where both features meet; weights alone cannot say that.
    draw = np.random.default_rng(4)
    present = draw.random((2000, 6)) < 0.5
    machine = fit(present, (present[:, 0] & present[:, 1]).astype(float), np.arange(6))
    pair = machine.vectors[0] @ machine.vectors[1]
    odds = lambda *on: machine.bias + machine.weights[list(on)].sum() + (pair if len(on) == 2 else 0)
    assert odds(0, 1) > 0 > max(odds(), odds(0), odds(1))
    assert pair > 1


def test_without_labels_every_text_scores_one_half(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1)], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(docs, train(docs, labels)).collect()} == {0.5}
    assert score_toxicity(docs.where("false"), train(docs, labels)).count() == 0


def test_terms_are_hashed_alike_wherever_they_stand():
    texts = ["Idling, here", "x idling", "iDLING", "", "é"]
    whole = [set() for _ in texts]
    for text, bucket, _ in term_buckets(pa.array(texts)):
        for t, b in zip(text, bucket):
            whole[t].add(b)
    assert whole[2] <= whole[0] and whole[2] < whole[1]
    assert len(whole[2]) == 4 and not whole[3] and len(whole[4]) == 1  # the term and beginnings of 4, 5 and 6 bytes
