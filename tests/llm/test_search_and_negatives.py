"""Ranked search and hard-negative mining against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("marketlens.llm")

from marketlens.llm import hard_negatives, ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, total, holding = sum(n > 0 for n in lengths), sum(lengths), Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for (doc_id, count), n in zip(counts, lengths):
            m = 10 + 90 * n * n_docs // total
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                                for t in set(terms(text))), float("inf") if doc_id is None else doc_id))
        rows += [(item_id, i + 1, None if d == float("inf") else d, -s) for i, (s, d) in enumerate(sorted(x for x in scored if x[0] < 0)[:k])]
    return rows


@pytest.mark.parametrize("entries", [4_000_000, 3000])
def test_search_equals_full_ranking(spark, monkeypatch, entries):
    monkeypatch.setattr(ranked_search, "LIST_ENTRIES", entries)  # few entries: many small sets of lists
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.7)) % 200}" for _ in range(2000)] + ["Äpfel", "äpfel", "A1", "a1", "x_y", " "]
    docs = [(i * 3, " ".join(rng.choices(words, k=rng.choice([1, 3, 40, 200]))), 1, "r") for i in range(300)]
    docs += docs[:20] + [(9000 + i, docs[5][1], 1, "r") for i in range(15)]  # ties and repeated rows
    docs += [(None, docs[7][1], 0, ""), (9100, None, 0, ""), (9101, "", 0, ""), (9102, "- _ -", 0, ""), (9103, "w1 " * 30_000, 0, "")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30])))) for i in range(40)] + [(50, docs[5][1]), (51, "nowhere"), (52, None), (53, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score int, rank string").repartition(4)
    found = ranked_search.search_documents(table, spark.createDataFrame(items + [(None, "w1")], "item_id long, text string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(docs, items)))


def test_search_stops_early():
    rng = np.random.RandomState(2)
    impacts = (rng.pareto(1.0, (4, 5000)) * 100).astype(np.int64)
    best = ranked_search.Best(10)
    looked_up = ranked_search.search_lists(impacts, np.argsort(-impacts, axis=1), np.arange(5000), best)
    total = impacts.sum(axis=0)
    assert best.ids.tolist() == sorted(range(5000), key=lambda i: (-total[i], i))[:10] and looked_up < 1000


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_documents(docs, items).count() == 0
    assert ranked_search.search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def mined(rows, is_anchor, positives=5, negatives=10):
    vectors = {}
    for vec_id, label, vector in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            vectors[vec_id] = min(row, vectors.get(vec_id, row))
    result = []
    for anchor, (label, vector) in vectors.items():
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own == label) for i, (own, other) in vectors.items() if i != anchor)
            for p, positive, _ in [x for x in scored if x[2]][:positives]:
                fitting = [(i, -s) for s, i, same in scored if not same and 30 * -p <= 100 * -s <= 90 * -p]
                result += [(anchor, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fitting[:negatives])]
    return result


@pytest.mark.parametrize("at_once", [8192, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rng = random.Random(5)
    draw = lambda: [np.float32(rng.gauss(0.2, 0.5)).item() for _ in range(6)]
    rows = [(i, rng.randrange(3), draw()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[10][2]) for i in range(60)]  # one common vector
    rows += rows[:10] + [(10, 0, draw()), (500, 1, [0.0] * 6), (520, 1, [1.0, 2.0]), (540, 2, []), (560, 1, [3e7] * 6)]
    rows += [(580, None, draw()), (None, 1, draw()), (600, 1, None), (620, 1, [None] * 6), (640, 2, [float("nan")] * 6), (660, 2, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("anchor_id", F.lit("x")).repartition(4)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(mined(rows, lambda i: i % 20 == 0))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
