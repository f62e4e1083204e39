"""Repeated passages across documents, found by recompression.

Rounds of recompression turn a text's words into ever longer symbols: in each
round two neighbouring symbols become one when the first name falls to the
left half of all names and the second to the right half.  Names are hashes, so
every task gives equal pairs the same name, and inside a repeated passage the
symbols are the same wherever it stands (a run of one word never merges and
keeps its words).  Two rounds leave a symbol start at least every four words,
and of two neighbouring symbols the one with the smaller phrase is looked up:

1. Spark counts which phrases occur in several documents.
2. Only windows whose phrases are all shared are compared, whole, with the
   windows of other documents.  A task sends each distinct window once, from
   its smallest document; other documents of the task are settled there.
3. The words of windows that a smaller document also has are cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .id_filter import build_filter
from .sharing import held
from .words import WordHashes, in_chunks, mix, ngram_hashes

WINDOW_WORDS = 13
PHRASE_WORDS = 4
CONTEXT_WORDS = 2  # words before a symbol start that decide whether it is one
LEAST_WINDOW = PHRASE_WORDS + CONTEXT_WORDS + 7
SENT_ROWS = 100_000
NO_ID = np.iinfo(np.int64).max


def symbol_starts(words: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Positions at which symbols start after ``rounds`` rounds of pair naming."""
    names, starts = mix(words), np.arange(len(words))
    for _ in range(rounds):
        if len(names) < 2:
            break
        right = names & np.uint64(1) == 1
        joined = np.concatenate([[False], ~right[:-1] & right[1:]])  # with the symbol before
        first = np.flatnonzero(joined) - 1
        names = names.copy()
        names[first] = mix(names[first] * np.uint64(0x9E3779B97F4A7C15) + names[first + 1])
        names, starts = mix(names[~joined]), starts[~joined]
    return starts


def looked_up(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, phrases at them, and for each but the last whether its pair with the next looks this one up."""
    phrases = ngram_hashes(words, PHRASE_WORDS)
    starts = symbol_starts(words)
    starts = starts[starts < len(phrases)]
    found = phrases[starts]
    return starts, found, found[:-1] <= found[1:]


def window_candidates(words: np.ndarray, length: int, shared) -> np.ndarray:
    """Starts of the windows that may occur elsewhere.

    A pair of neighbouring starts counts for the windows that hold both
    phrases and the words that decide on the starts.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.int64)
    starts, found, first = looked_up(words)
    if len(starts) < 2:
        return np.arange(count)
    missing = ~shared.may_hold(np.where(first, found[:-1], found[1:]).view(np.int64))
    low = np.maximum(0, starts[1:][missing] + PHRASE_WORDS - length)
    high = np.minimum(count - 1, starts[:-1][missing] - CONTEXT_WORDS)
    fits = low <= high
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, low[fits], 1)
    np.add.at(change, high[fits] + 1, -1)
    return np.flatnonzero(np.cumsum(change[:-1]) == 0)


def body_number(text: bytes) -> int:
    """Tells rows apart that share an id."""
    return xxhash.xxh32_intdigest(text) - (1 << 31)


def shared_phrases(texts: DataFrame) -> DataFrame:
    """Phrases that rows of different ids hold."""

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for part in in_chunks(batch["text"]):
                found, ids = [], []
                for doc_id, text in zip(batch["doc_id"][part], batch["text"][part]):
                    _, names, first = looked_up(hashes.of((text or b"").split()))
                    found.append(np.unique(np.where(first, names[:-1], names[1:])))
                    ids.append(np.full(len(found[-1]), doc_id))
                rows = pd.DataFrame({"phrase": np.concatenate(found).view(np.int64), "low": np.concatenate(ids)})
                yield rows.groupby("phrase", sort=False)["low"].agg(low="min", high="max").reset_index()

    return (texts.mapInPandas(phrases, "phrase long, low long, high long")
            .groupBy("phrase").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .where("low < high").select("phrase"))


def repeated_windows(texts: DataFrame, length: int, shared) -> DataFrame:
    """``doc_id, body, start`` of each window that a smaller id also has."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in (rows[part] for rows in batches for part in in_chunks(rows["text"])):
            parts = []
            for row, text in enumerate(batch["text"]):
                words = hashes.of((text or b"").split())
                starts = window_candidates(words, length, held(shared))
                if len(starts):
                    parts.append((np.full(len(starts), row, np.int32), starts.astype(np.int32),
                                  ngram_hashes(words, length)[starts], ngram_hashes(mix(words), length)[starts]))
            if not parts:
                continue
            rows, starts, names, checks = map(np.concatenate, zip(*parts))
            parts.clear()
            ids = batch["doc_id"].to_numpy()[rows]
            bodies = np.array([body_number(text or b"") for text in batch["text"]], np.int32)[rows]
            _, group = np.unique(names, return_inverse=True)
            low = np.full(group.max() + 1, NO_ID)
            np.minimum.at(low, group, ids)
            settled = ids > low[group]
            # Settled windows take part under a name of their own, so that they spread over the tasks.
            names = np.where(settled, mix(ids.view(np.uint64) * np.uint64(1 << 20) + starts.astype(np.uint64)), names)
            for at in range(0, len(ids), SENT_ROWS):
                cut = slice(at, at + SENT_ROWS)
                yield pd.DataFrame({"name": names[cut].view(np.int64), "check": checks[cut].view(np.int64), "doc_id": ids[cut],
                                    "body": bodies[cut], "start": starts[cut], "settled": settled[cut]})

    found = texts.mapInPandas(windows, "name long, check long, doc_id long, body int, start int, settled boolean")
    lowest = F.min("doc_id").over(Window.partitionBy("name", "check"))
    return (found.withColumn("lowest", lowest).where("settled or doc_id > lowest").select("doc_id", "body", "start"))


def covered_words(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Marks the words of a text that lie in windows at ``starts``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, count), -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept_text``.

    A word goes if it lies in ``length`` consecutive words (13 or more) that a
    row with a smaller id also has in this order; the kept words are joined by
    one space.  Null and empty texts have no words.  Repeated rows don't count
    against each other.  A row without an id comes after all others.
    """
    if length < LEAST_WINDOW:
        raise ValueError(f"windows need {LEAST_WINDOW} words or more")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col(text_col).cast("binary").alias("text"))
    shared = build_filter(shared_phrases(texts))
    cuts = stored(repeated_windows(texts, length, shared).groupBy("doc_id", "body")
                  .agg(F.collect_list("start").alias("starts")), "passage-cuts")
    touched = build_filter(cuts.select("doc_id"))

    def tagged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if (rows := batch[held(touched).may_hold(batch["doc_id"].to_numpy())]).shape[0]:
                yield rows.assign(body=[body_number(text or b"") for text in rows["text"]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_chunks(batch["text"]):
                rows = []
                for doc_id, text, starts in zip(batch["doc_id"][part], batch["text"][part], batch["starts"][part]):
                    words = (text or b"").split()
                    kept = words
                    if starts is not None and len(starts):
                        gone = covered_words(np.asarray(starts), length, len(words))
                        kept = [w for w, out in zip(words, gone) if not out]
                    rows.append((None if doc_id == NO_ID else doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype({"doc_id": "Int64"})

    def untouched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if (rows := batch[~held(touched).may_hold(batch["doc_id"].to_numpy())]).shape[0]:
                yield rows.assign(starts=None)

    result = "doc_id long, n_words long, n_removed long, kept_text string"
    whole = texts.mapInPandas(untouched, "doc_id long, text binary, starts array<int>")
    some = (texts.mapInPandas(tagged, "doc_id long, text binary, body int")
            .join(cuts, ["doc_id", "body"], "left").select("doc_id", "text", "starts"))
    return whole.mapInPandas(cut, result).unionByName(some.mapInPandas(cut, result))
