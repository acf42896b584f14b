"""Small tables with odd rows for the operators that work row by row, and brute force for the searches."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableshift.llm.html_text import extract_text, visible_text
from tableshift.llm.licenses import find_licenses, license_notices
from tableshift.llm.mixing import mix, repetitions, source_targets
from tableshift.llm.neighbours import nearest_neighbours
from tableshift.llm.pieces import decode_column, encode_documents, load_vocabulary, tokenizer_file
from tableshift.llm.pii import KINDS, _luhn, find_personal_data, personal_spans
from tableshift.llm.quality import drop_low_quality, score_quality, train

TEXTS = "doc_id long, text string, spans int, notices int, pieces int, score int, copies int, source string"


def odd_docs(spark, *texts):
    rows = [(i, text, 1, None, 2, 3, 4, "b") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (100, None, *[None] * 6), (101, "", *[None] * 6), (101, "", *[None] * 6)], TEXTS)


def test_pieces_decode_to_the_text(spark):
    texts = ["Hello  there\n\n", " ", "▁ 中文 \x00\t𝔘 <s> <0x0A>", "a" * 5000, "the same words " * 40]
    docs = odd_docs(spark, *texts)
    encoded = encode_documents(docs)
    assert encoded.columns == [*docs.columns, "pieces_", "n_pieces"]
    back = encoded.withColumn("back", decode_column(F.col("pieces_"), load_vocabulary(tokenizer_file())))
    assert all(r.back == r.text for r in back.collect())
    again = encode_documents(docs.repartition(5))
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))
    assert encode_documents(docs.limit(0)).collect() == []


def test_mix_meets_targets(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 50), (None, 10), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights a 5, b 2, c 1, d 5, NULL 2: b stops at 3, NULL at 30, d at 0; a and c share 128 as 5 to 1.
    assert got == pytest.approx({"a": 128 * 5 / 6, "b": 3, "c": 128 / 6, "d": 0, None: 30})
    docs = odd_docs(spark, *["one two three"] * 30)
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    counts = repetitions(docs)
    assert mixed.count() == counts.agg(F.sum("copies_")).first()[0]
    assert mix(docs.limit(0)).collect() == []


def test_taken_words_come_near_the_targets(spark):
    # A few long texts hold most words of each source.
    rows = [(None if i % 50 == 0 else i, "w " * (1000 + 97 * (i % 23) if i % 40 < 4 else 20 + i % 7), "abc"[i % 3]) for i in range(600)]
    counts = repetitions(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = counts.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) < 0.03 * r.target for r in got.collect())


def test_copies_in_a_row_are_cut_differently(spark):
    text = "unbelievable internationalization of considerations " * 5
    docs = spark.createDataFrame([(1, text)] * 3 + [(2, text)], "doc_id long, text string").coalesce(1)
    pieces = [tuple(r.pieces) for r in encode_documents(docs).collect()]
    assert len(set(pieces)) == 4
    assert encode_documents(docs.limit(1)).first().pieces == list(pieces[0])


def test_a_quality_score_depends_on_its_own_text_only(spark):
    texts = ["  leading blanks", "word " * 300, "", "   ", None, "a", "Z|Z|Z " * 100, "end\n\n", "é" * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 3)], "doc_id long, text string")
    model = train(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    score = lambda df: {r.doc_id: r.score for r in score_quality(df.coalesce(1), model).collect()}
    assert score(docs.orderBy(F.desc("doc_id"))) == pytest.approx(score(docs), abs=1e-6)
    assert score(docs.where("doc_id = 6"))[6] == pytest.approx(score(docs)[6], abs=1e-6)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_patterns(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": kind != "ip" or all(int(x) < 256 for x in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15,
            }
            if valid[kind]:
                yield kind, m.start(), m.end()


def test_personal_data_equals_patterns(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=2000, deadline=None)
    @given(st.text(alphabet="ab@..@+ -()12345679.0é%\n", max_size=60))
    def same(text):
        assert [s for s in personal_spans(text) if s[0] in KINDS] == list(by_patterns(text))

    same()
    # Made up for the test: an address, a card number and a login that belong to nobody.
    docs = odd_docs(spark, "é to a.b@c.example, 4111 1111 1111 1111", "https://me:pw@host.example/x")
    got = [[tuple(s) for s in r.spans_] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert got == [[("email", 5, 18), ("card", 20, 39)], [("email", 11, 26), ("address", 0, 28)], [], [], []]


def test_account_before_other_codes():
    # A published sample account and a made-up bank code.
    text = "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX"
    assert personal_spans(text) == [("account", 5, 32)]
    assert personal_spans("IBAN: DE89370400440532013000 12") == [("account", 6, 28)]


def test_account_behind_linking_words():
    # The same published sample account.
    for cue in ("IBAN is ", "Iban-Nr. ", "Account ", "account number: ", "Account no. IBAN "):
        assert personal_spans(f"{cue}DE89370400440532013000.") == [("account", len(cue), len(cue) + 22)]
    assert personal_spans("Account DE88370400440532013000") == []


def test_licenses(spark):
    docs = odd_docs(spark, "Words.\nReleased under the MIT license!\nLicensed under CC BY-NC 4.0.", "No license here.")
    rows = find_licenses(docs).orderBy("doc_id").collect()
    assert [[n.license for n in r.notices_] for r in rows] == [["MIT", "CC-BY-NC-4.0"], [], [], [], []]
    changed = license_notices("This work is licensed under the GNU General Public License, release 3.")[0]
    assert (changed["license"], changed["missing"], changed["added"]) == ("GPL-3.0", ["version"], ["release"])


def test_licenses_tell_neighbours_apart():
    names = lambda text: [n["license"] for n in license_notices(text)]
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    assert names(gnu.format("", "3")) == names(gnu.format("", "v3.0")) == ["GPL-3.0"]
    for other in (gnu.format("", "2"), gnu.format("Lesser ", "3"), gnu.format("Affero ", "3")):
        assert "GPL-3.0" not in names(other)
    assert "Apache-2.0" not in names("Licensed under the Apache License, Version 1.1.")
    assert not {"CC-BY-4.0", "CC-BY-NC-4.0"} & set(names("Licensed under CC BY-SA 4.0."))


def test_page_text(spark):
    page = "<title>x</title><h1>A <b>b</b></h1><p>One<p>Two<br>three<i hidden>no</i><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>N<th>Age<tr><td>Long<td>5</table>"
    assert visible_text(page) == "A b\n\nOne\n\nTwo\nthree\n\n- a\n- b\n  1. c\n\nN     Age\nLong  5"
    assert visible_text("<div>" * 20000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, page, 5), (2, None, 6), (3, "", 7)], "page_id long, html string, text int")
    assert extract_text(pages).columns == ["page_id", "text", "text_"]
    assert [r.text_ for r in extract_text(pages).orderBy("page_id").collect()][1:] == [None, ""]


def test_page_without_optional_tags():
    assert visible_text("<html><head><meta charset=utf-8><title>x</title>\n<style>p{}</style><p>One<p>Two") == "One\n\nTwo"
    assert visible_text("<head><title>x</title> Only text") == "Only text"
    assert visible_text("<div>a <svg/>b <svg><path/><text>no</text></svg>c</div>") == "a b c"


def test_quality_separates_held_out_texts(spark):
    random = np.random.default_rng(3)
    word = lambda: "".join(random.choice(list("abcdefgh"), 5))
    good = [" ".join(word() for _ in range(150)) + "." for _ in range(120)]
    bad = [" ".join(word() for _ in range(90)) + " BUY!! NOW!!" * 60 for _ in range(120)]
    docs = odd_docs(spark, *good, *bad).where("doc_id < 240 OR text IS NULL OR text = ''")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3], "doc_id long, quality int")
    scored = score_quality(docs, train(docs, labels)).where("doc_id % 3 = 0 AND length(text) > 0").collect()
    right = [(r.score_ >= 0.5) == (r.text in good) for r in scored]
    assert np.mean(right) > 0.95
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()


def test_neighbours(spark):
    random = np.random.default_rng(5)
    data = random.normal(size=(1200, 8)) * random.uniform(0.5, 2, (1200, 1))
    data[::7] = data[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    rows += [(2000, None, 0), (2020, [0.0] * 8, 0), (2040, [None] + [1.0] * 7, 0), (2060, [float("nan")] * 8, 0), (2080, [1.0], 0), (None, [1.0] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest_neighbours(table, "vec_id % 20 = 0", k=10, leaf_rows=100).collect()
    assert len(found) == 60 * 10
    hits = 0
    for query in range(0, 1200, 20):
        scores = (data * data[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1200), -scores)) if i != query][:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.score for r in own] == [scores[r.vec_id] for r in own]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 600
    assert nearest_neighbours(table.limit(0), "true").collect() == []
