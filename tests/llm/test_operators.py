"""Operators on training text against brute force, on small rows made up for the tests.

The rows include null and empty texts, repeated rows, ties, a row without an
id, a very long text and extra columns whose names clash with results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

pytest.importorskip("marketlens.llm")

from marketlens.llm import (components, exact_dedup, fingerprints, language_id, mixing, ngram_join,
                            sentencepiece_codec, substring_dedup, toxicity, url_filter)

SCHEMA = "doc_id long, text string, source string, score double, kept string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=25))
    base = rng.choices(words, k=60)
    near = [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in (0, 20, 59, 59)]
    mixed = [" ".join(rng.choices(words, k=rng.randrange(1, 50)) + [passage] * (i % 3 == 0)) for i in range(30)]
    return ["", None, " ", "one", "A b\n c", "a B C", "A  b c", "same same " * 20, "same " * 33, " ".join(base), *near, *mixed,
            "ä ß x \U0001f600 " * 4, " ".join(rng.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, [None, "a", "b", "c"][i % 4], 1.0, "x") for i, t in enumerate(texts())]
    rows += [rows[9], (None, "one", "a", None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups(docs, nothing):
    norm = lambda t: re.sub("[\x20\x09-\x0d]+", " ", t or "")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[norm(r.text)].append(r.doc_id)
    expected = sorted(str((i, min((x for x in ids if x is not None), default=None), len(ids), sha(t)))
                      for t, ids in groups.items() for i in ids)
    found = exact_dedup.exact_groups(docs).collect()
    assert sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_groups(nothing).count() == exact_dedup.drop_exact_copies(nothing).count() == 0


def test_next_rows_and_fingerprints(spark, docs, nothing):
    rows = [(i * i, f"text {i}") for i in range(500)]
    found = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.next.doc_id) for r in found} == {(i * i, ((i - 1) % 500) ** 2) for i in range(500)} and len(found) == 500
    assert fingerprints.with_next(docs).count() == docs.count() and fingerprints.with_next(nothing).count() == 0
    prints = {r.text: r.p for r in fingerprints.add_fingerprints(docs.select("text", F.col("text").alias("t")), {"t": "p"}).collect()}
    assert prints[None] == prints[""] == 0
    assert prints["A  b c"] == prints["a B C"]


def test_near_fingerprints_find_every_pair(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values[:10] for k in (1, 3, 4)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values] * 2
    found = {(r.a, r.b) for r in fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_apportionment_equals_highest_quotients(spark, docs, nothing):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sum(r.size for r in rows) == sum(len(split(r.text)) for r in docs.collect())
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values()) and all(0 <= r.taken <= 2 * r.size for r in rows)
    for source, (target, _) in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=300)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(str, rows))
    times = defaultdict(int)
    for r in rows:
        times[r.doc_id] += r.copies + (r.extra > 0 and 2 * r.extra >= r.size)
    whole = {(r.doc_id, r.text) for r in docs.collect()}
    mixed = mixing.mixed_documents(docs).collect()
    assert all((r.doc_id, r.text) in whole for r in mixed) and mixing.mixed_documents(docs).columns == docs.columns
    unique = {r.doc_id for r in rows if r.doc_id is not None and sum(x.doc_id == r.doc_id for x in rows) == 1}
    assert all(sum(r.doc_id == i for r in mixed) == times[i] for i in unique)
    assert mixing.mix_sources(nothing).count() == 0
    # rounding claims to whole seats is what taking the highest quotients gives
    claims = [7.3, 2.6, 0.4, 11.5001]
    seats = [int(c + 0.5) for c in claims]
    highest = sorted(((c / (2 * k + 1), i) for i, c in enumerate(claims) for k in range(20)), reverse=True)[:sum(seats)]
    assert [sum(i == j for _, j in highest) for i in range(4)] == seats


def test_suffix_automaton_phrases():
    sample = "abracadabra banana"
    moves = language_id.suffix_automaton(sample)

    def greedy(word):
        count = at = 0
        while at < len(word):
            size = max((n for n in range(1, len(word) - at + 1) if word[at:at + n] in sample), default=1)
            at, count = at + size, count + 1
        return count

    rng = random.Random(2)
    for word in ["", "x", "xx", "ax", "xa"] + ["".join(rng.choices("abrcdnx ", k=12)) for _ in range(200)]:
        assert language_id.phrases(moves, word) == greedy(word), word


def test_languages(spark, nothing):
    known = {"en": "the cat and the dog are in the house with that thing", "de": "der hund und die katze sind nicht auf dem haus"}
    model = language_id.learn_languages(spark.createDataFrame([(t, x) for x, t in known.items()] + [(None, "fr"), ("x", None)], "text string, lang string"))
    rows = [(1, "the dog and that house"), (2, "die katze und der hund"), (3, None), (4, "12 !"), (5, "")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"] and all(0 <= s <= 1 for _, s in found.values())
    empty = language_id.learn_languages(nothing.withColumn("lang", F.lit("en")))
    assert empty.predict("a text") == ("und", 0.0)


def test_near_duplicate_groups(docs, nothing):
    rows = docs.collect()
    grams = []
    for r in rows:
        words = [w.lower() for w in split(r.text)]
        grams.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(grams):
        for j, b in enumerate(grams[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = lambda i: min((rows[j].doc_id for j, g in enumerate(group) if g == group[i] and rows[j].doc_id is not None), default=None)
    expected = sorted(str((r.doc_id, len(grams[i]), first(i))) for i, r in enumerate(rows))
    found = ngram_join.near_duplicate_groups(docs, 4, 85)
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found.collect()) == expected
    assert ngram_join.near_duplicate_groups(nothing).count() == 0
    assert ngram_join.drop_near_duplicates(docs).columns == docs.columns


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(40, 30), (50, 30)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30, 50: 30}


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "bad.com", "/x/"), url_filter.Rule("block", "net")]
    urls = ["http://A.com/", "http://www.Bad.com/x/1?a=b", "http://notbad.com/x/", "http://c.com", None, "no address", "http://d.org/1#x"]
    urls += [f"http://s{i}.net/{i}" for i in range(20)] + [f"http://t{i}.com/{i}" for i in range(20)]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    assert [found[i].rule for i in range(7)] == ["com/", "bad.com/x/", "com/", None, None, None, None]
    assert (found[1].host, found[1].path) == ("www.bad.com", "/x/1") and (found[5].host, found[5].path) == ("", "")
    empty = url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), rules)
    assert empty.count() == 0


def test_sentencepiece_round_trip(docs, nothing):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = sentencepiece_codec.read_model(os.path.join(folder, "piece_bpe_32k.model"))
    codec = sentencepiece_codec.ChunkCodec(model)
    library = codec.load()
    odd = ["", " ", "  a", "a  ", "a  b ", "▁", "a▁▁b", "\n\na b\n c", "\0 x", "<s> </s> <unk>", "é \U0001f600"]
    for text in odd + [t or "" for t in texts()]:
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == library.encode(text), text
    coded = sentencepiece_codec.decode_documents(sentencepiece_codec.encode_documents(docs, model), model).collect()
    assert len(coded) == docs.count() and all(r.decoded == (r.text or "") for r in coded)
    assert sentencepiece_codec.encode_documents(nothing, model).count() == 0


def test_toxicity(spark, nothing):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(400):  # insults are made up
        text = rng.choices(words, k=30)
        for insult in rng.sample(["blork", "snarg", "fizzle"], 2) * (i % 4 == 0):
            text.insert(rng.randrange(30), insult)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows + [(900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table.where("doc_id % 5 != 0").select("doc_id", "toxic"))
    wrong = toxicity.score_toxicity(table, model, ("doc_id", "toxic")).where("(score >= 0.5) != (coalesce(toxic, 0) = 1)").count()
    assert wrong <= 8
    assert toxicity.drop_toxic(table, model).columns == table.columns
    assert toxicity.learn_toxicity(nothing, table.where("toxic = 0")).score(b"any text") < 0.5


def test_length_alone_is_not_toxic(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(20_000)]
    rows = []
    for i in range(600):  # insults are made up
        text = rng.choices(words, k=100)
        if i % 6 == 0:
            text.insert(40, rng.choice(["blork", "snarg", "fizzle"]))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table, table.select("doc_id", "toxic"))
    clean = [" ".join(rng.choices(words, k=40_000)) for _ in range(5)]
    assert all(model.score(text.encode()) < 0.5 for text in clean)
    assert all(model.score(f"{text} snarg and blork {text}".encode()) >= 0.5 for text in clean)


def test_repeated_passages(docs, nothing):
    rows = docs.collect()
    order = lambda r: float("inf") if r.doc_id is None else r.doc_id
    first = {}
    for r in rows:
        words = split(r.text)
        for p in range(len(words) - 12):
            key = tuple(words[p:p + 13])
            first[key] = min(first.get(key, float("inf")), order(r))
    expected = []
    for r in rows:
        words = split(r.text)
        gone = {p + k for p in range(len(words) - 12) if first[tuple(words[p:p + 13])] < order(r) for k in range(13)}
        expected.append(str((r.doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())))
    found = substring_dedup.remove_repeats(docs).collect()
    assert sorted(str((r.doc_id, r.n_words, r.n_removed, r.kept_text)) for r in found) == sorted(expected)
    assert substring_dedup.remove_repeats(nothing).count() == 0
