"""Both near-duplicate operators against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("marketlens.llm")

from marketlens.llm import minhash, ngram_join

SCHEMA = "doc_id long, text string, size string, place string, component string"


def near_copies() -> list[str]:
    """Some hundred copies of a few texts with edits that leave many pairs just above or below the threshold."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for length, copies in ((60, 120), (150, 120), (9, 30), (3, 8), (700, 12)):
        base = rng.choices(words, k=length)
        for i in range(copies):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + max(1, length // 30))):
                at = rng.randrange(len(text))
                text[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(1, 3))
            texts.append(" ".join(text))
    return texts


def rows() -> list[tuple]:
    odd = [None, "", " \n", "one", "ONE", "one two", "same " * 50, "same " * 70, "w1 w2 " * 8000]
    texts = odd + near_copies()
    random.Random(3).shuffle(texts)
    rows = [(7 * i, text, "x", "y", "z") for i, text in enumerate(texts)]
    return rows + rows[20:25] + [(None, texts[30], None, None, None), (None, None, None, None, None), (None, "alone", "", "", "")]


def expected(rows, n: int, percent: int) -> list[str]:
    grams = []
    for _, text, *_ in rows:
        words = [w.lower() for w in (text or "").encode().split()]
        grams.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(grams):
        for j, b in enumerate(grams[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for (doc_id, *_), g in zip(rows, group):
        if doc_id is not None:
            lowest[g] = min(doc_id, lowest.get(g, doc_id))
    return sorted(str((r[0], len(s), lowest.get(g))) for r, s, g in zip(rows, grams, group))


@pytest.mark.parametrize("operator, n, percent", [
    (minhash.near_duplicates, 5, 85), (minhash.near_duplicates, 5, 80),
    (ngram_join.near_duplicate_groups, 4, 85)])
def test_groups_equal_brute_force(spark, operator, n, percent):
    table = rows()
    found = operator(spark.createDataFrame(table, SCHEMA).repartition(5), n, percent).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == expected(table, n, percent)
    if operator is minhash.near_duplicates:
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert minhash.near_duplicates(nothing).count() == ngram_join.near_duplicate_groups(nothing).count() == 0


def test_sketch_agreement_follows_overlap():
    import numpy as np

    rng = np.random.RandomState(1)
    shares = []
    for _ in range(200):
        common, own = rng.randint(0, 2**63, 80).astype(np.uint64), rng.randint(0, 2**63, 20).astype(np.uint64)
        pair = [np.unique(minhash.mix(np.concatenate([common, part]))) for part in (own[:10], own[10:])]
        a, b = map(minhash.one_permutation_sketch, pair)
        shares.append((a == b).mean())
    assert np.mean(shares) == pytest.approx(0.8, abs=0.02)
