"""The five stages of the corpus pipeline over a small, made-up corpus."""

import random

import pytest

import corpus_pipeline


def corpus():
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("aeinorst", k=draw.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    junk = lambda n: "".join(draw.choices("|#$%&*=<>{}0123456789 ", k=6 * n))
    rows = [(i, prose(60) if i % 4 else junk(60), int(i % 4 > 0)) for i in range(400)]
    first = rows[1][1]
    rows += [(1000 + i, first, 1) for i in range(5)]  # exact copies
    rows += [(2000 + i, f"{first} {word()}", 1) for i in range(5)]  # near copies
    rows += [(3000, None, None), (3001, "", None), (3002, "word " * 50_000, None)]
    return rows


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows after each stage, by its name."""
    source_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "en", "abc"[i % 3], len(text or "")) for i, text, _ in corpus()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(source_dir + "/documents.parquet")
    labels = [(i, quality, 0) for i, _, quality in corpus() if quality is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(source_dir + "/labels.parquet")
    found = {"": docs}
    for name, stage in corpus_pipeline.STAGES:
        found[name] = stage(spark, found[list(found)[-1]], source_dir)
        found[name].write.parquet(f"{source_dir}/{name}")
        found[name] = spark.read.parquet(f"{source_dir}/{name}")
    return found


def test_each_stage_decides_on_what_the_one_before_left(spark, stages):
    ids = {name: [r.doc_id for r in df.select("doc_id").collect()] for name, df in stages.items()}
    labels = {i: quality for i, _, quality in corpus()}
    good = [i for i, q in labels.items() if q == 1]
    assert set(good) <= set(ids["quality"]) and not any(labels[i] == 0 for i in ids["quality"])
    assert len({1, *range(1000, 1005)} & set(ids["exact copies"])) == 1
    alike = {1, *range(1000, 1005), *range(2000, 2005)}
    assert len(alike & set(ids["near copies"])) == 1
    assert set(good) - alike <= set(ids["near copies"])
    assert set(ids["mix"]) <= set(ids["near copies"]) and len(ids["encode"]) == len(ids["mix"])
    assert all(df.columns == stages[""].columns for name, df in stages.items() if name != "encode")


def test_an_empty_corpus_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
