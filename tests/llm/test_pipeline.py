"""The five stages of the corpus pipeline on a small folder made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

pytest.importorskip("marketlens.llm")

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return str(tmp_path)


def write(spark, folder, docs, labels):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in docs], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_what_they_should(spark, folder):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(3000)]
    draw = lambda: " ".join(rng.choices(words, k=60))
    near = lambda text: text + " more"
    docs = [[i, draw(), "ab"[i % 2]] for i in range(240)]
    for row in docs[::6]:  # insults are made up
        row[1] = f"{row[1]} blork {draw()}"
    labels = [(i, 1, int(i % 6 == 0)) for i in range(200)]
    clean = [row for row in docs if row[0] % 6]
    first = clean[0]
    docs += [[1000, clean[3][1], "a"], [1001, near(clean[4][1]), "b"], [1001, draw(), "a"],  # an exact copy, a near one and its clean namesake
             [None, draw(), "a"], [None, near(first[1]), "a"], [None, None, None], [1002, "", None]]
    write(spark, folder, docs, labels)
    seen, rows = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        rows = corpus_pipeline.stored(stage(spark, rows, folder), "test-stage")
        seen[name] = {(r.doc_id, r.text) for r in rows.collect()}
        assert set(rows.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
    kept = {(i, t) for i, t, _ in clean} | {(1001, docs[242][1]), (None, docs[243][1])}
    assert not any("blork" in (t or "") for _, t in seen["toxicity"])
    assert seen["near duplicates"] - {(None, None), (1002, ""), (None, ""), (1002, None)} == kept
    result = corpus_pipeline.run(spark, folder).collect()
    assert {(r.doc_id, r.text) for r in result} <= seen["near duplicates"] and all(len(r.token_ids) > 0 for r in result if r.text)


def test_empty_tables(spark, folder):
    write(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
