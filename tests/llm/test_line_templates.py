"""Recurring lines by template, on a few made-up log and letter lines."""

from tableshift.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, lines_dropped string, cut_id int"
NAMES = ["Ann", "Bob", "Cid", "Dee"]
TALES = ["has a tale that nobody else tells", "went home early and slept until noon", "likes old maps of distant rivers", "never saw snow fall before that night"]


def test_drops_templates_only(spark):
    rows = [
        (i, f"{name} {TALES[i]}\nDear dear reader {name} your order 12{i} is on its way today\n\n  End of page {i}  ", None, i)
        for i, name in enumerate(NAMES)
    ]
    rows += [(10, None, None, 1), (11, "", None, None), (None, "End of page 7", "x", 2), (12, "one\none\none\none", None, 3), (12, "one\none\none\none", None, 3)]
    left = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA), min_docs=4)
    assert left.columns == ["doc_id", "text", "lines_dropped", "cut_id", "lines_dropped_"]
    got = sorted(((str(r.doc_id), r.text, r.lines_dropped_) for r in left.collect()), key=lambda row: (row[0], row[1] or ""))
    want = [(str(i), f"{name} {TALES[i]}\n", 2) for i, name in enumerate(NAMES)]
    want += [("10", None, 0), ("11", "", 0), ("None", "", 1), ("12", "one\none\none\none", 0), ("12", "one\none\none\none", 0)]
    assert got == sorted(want, key=lambda row: (row[0], row[1] or ""))


def test_fields_stay_variable_at_any_size(spark):
    for n_docs, n_names in ((300, 100), (3000, 200)):
        rows = [(i, f"This page was written by N{chr(65 + i % n_names)} for S{chr(65 + i // n_names % 15)}", None, 0) for i in range(n_docs)]
        left = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA))
        assert left.where("lines_dropped_ = 1").count() == n_docs


def test_long_lines_recur_from_two_texts_on(spark):
    passage, copied = (" ".join(f"{start}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(50)) for start in "pc")
    short = passage.rsplit(" ", 1)[0]
    texts = [f"one\n{passage}", f"two\n{passage}", f"three\n{short}", f"four\n{short}", copied, copied]
    left = drop_recurring_lines(spark.createDataFrame([(i, text, None, 0) for i, text in enumerate(texts)], SCHEMA))
    assert [r.text for r in left.orderBy("doc_id").collect()] == ["one", "two", *texts[2:]]


def test_empty_table(spark):
    assert drop_recurring_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_prose_that_opens_alike_stays(spark):
    for size in (12, 400):
        rows = [(i, f"I do not w{chr(97 + i % 26)}x{'abc'[i % 3] * (1 + i // 26)} v{'xyz'[i % 3] * (1 + i // 3)}\nshared footer line of all") for i in range(size)]
        left = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert all(r.text.startswith("I do not") and r.lines_dropped == 1 for r in left)


def test_names_among_the_leading_words_are_variable(spark):
    names = [f"{a}{b}" for a in "ABCDEFGH" for b in ("nna", "ob", "arl", "ora", "eth")]
    rows = [(i, f"Dear {name}, your order\n{name} sent you a message", None, 0) for i, name in enumerate(names)]
    left = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.lines_dropped_ for r in left] == [2] * 40


def test_very_long_texts(spark):
    word, many = "x" * 300_000, " ".join("abc"[i % 3] * (1 + i % 50) for i in range(100_000))
    rows = [(1, f"{word}\n{many}", None, 0), (2, f"{many}\nown words", None, 0)]
    left = drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in left] == [word, "own words"]


def test_texts_are_cut_into_lines_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    footer = "shared footer line of all"
    rows = [(i, f"{footer}\n{letter * 5}\n{footer}") for i, letter in enumerate("abcdefghijkl")]
    schema = "doc_id long, text string"
    left = drop_recurring_lines(spark.createDataFrame(rows, schema).mapInArrow(counted, schema))
    assert read.value == 12
    assert sorted((r.text, r.lines_dropped) for r in left.collect()) == [(letter * 5, 2) for letter in "abcdefghijkl"]
