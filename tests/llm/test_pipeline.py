"""The corpus pipeline over a small corpus made up for the test, with junk, copies and a benchmark passage."""

import random

import pytest

pytest.importorskip("marketlens.llm")
corpus_pipeline = pytest.importorskip("corpus_pipeline")

from marketlens.llm.mixing import take_mixture
from marketlens.llm.tables import written


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(["the", "of", "and", "river", "stone", "walk", "light", "paper", "window", "garden", "letter", "music"])
                    + pick.choice(["", "", "s", "ing", "ed"]) for _ in range(n)).capitalize() + "."


def junk(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(["$$$", "###", "CLICK", "!!!", "000", "%%%"]) + str(pick.randrange(100)) for _ in range(n))


PASSAGE = prose(999, 40)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = {i: prose(i, 3000 if i == 7 else 80 + i % 50) for i in range(150)}
    bad = {i: junk(i, 60) for i in range(200, 260)}
    words = good[7].split()
    planted = {
        300: good[3],                                        # a copy
        301: " ".join([*words[:40], "changed", *words[41:]]),  # a near copy of a long text
        302: f"{prose(302, 100)} {PASSAGE} {prose(303, 100)}",  # holds a benchmark item
    }
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in {**good, **bad, **planted}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(0, 150, 2), *range(200, 260, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_does_its_part(spark, corpus):
    docs, texts = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, corpus), "stage")
        texts[name] = {r.doc_id: r.text for r in docs.collect()}
        assert name == "mixing" or docs.columns == columns
    clean = {*range(150), 302}
    assert set(texts["quality classifier"]) == clean | {300, 301}
    assert set(texts["line dedup"]) == clean | {301}
    assert set(texts["near-duplicates"]) == clean
    assert set(texts["decontamination"]) == clean
    assert " ".join(PASSAGE.split()[5:15]) in texts["near-duplicates"][302]
    assert " ".join(PASSAGE.split()[5:15]) not in texts["decontamination"][302]
    assert len(texts["decontamination"][302].split()) >= 190
    assert set(texts["mixing"]) <= clean and docs.agg({"mix_copies": "min"}).first()[0] >= 1


def test_the_whole_run_gives_the_same_rows_again(spark, corpus):
    first, second = (sorted((r.doc_id, r.mix_copies) for r in corpus_pipeline.run(spark, corpus).collect()) for _ in range(2))
    assert first == second and len(first) > 50


def test_a_mix_keeps_a_column_that_has_its_name(spark):
    docs = spark.createDataFrame([(i, "some words here", "a", f"own{i}") for i in range(4)], "doc_id long, text string, source string, mix_copies string")
    taken = take_mixture(docs)
    assert {r.mix_copies for r in taken.collect()} <= {f"own{i}" for i in range(4)} and taken.columns[-1] == "mix_copies_1"
