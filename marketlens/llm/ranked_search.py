"""Ranked lexical search with the Best Position Algorithm.

Each task turns its documents into impact lists: for every query term, the
documents ordered by what the term adds to their score.  A query reads the
first entries of its terms' lists and looks up the full score of each document
it meets there.  Since a document met in one list is also known in all others,
the best position of a list is the first entry not yet met, and no document
left can score more than the sum of the impacts at these positions.  A query
stops once that sum is strictly below its last kept score, so equal scores are
still found.  The tasks' best documents are ranked together at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .sharing import held, share

ITEMS_AT_ONCE = 512
LIST_ENTRIES = 4_000_000  # entries of all impact lists that a task holds at once
NO_ID = np.iinfo(np.int64).max
# ASCII letters in lower case and digits stay, other ASCII characters end a term
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


class Impacts:
    """What each query term adds to a document's score, from the counts of the whole collection."""

    def __init__(self, weights: np.ndarray, documents: int, total: int):
        self.weights, self.documents, self.total = weights, documents, total

    def of(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Impacts of ``terms`` that occur ``times`` in documents of ``lengths`` terms."""
        length_part = 10 + 90 * lengths * self.documents // self.total
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length_part))


class Best:
    """The ``k`` best documents a query has met, higher scores first and then smaller ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        hits = (scores > 0) & (scores >= self.least())
        if hits.any():
            scores, ids = np.concatenate([self.scores, scores[hits]]), np.concatenate([self.ids, ids[hits]])
            order = np.lexsort([ids, -scores])[:self.k]
            self.scores, self.ids = scores[order], ids[order]

    def least(self) -> int:
        """The score that a further document must reach."""
        return self.scores[-1] if len(self.scores) == self.k else 1


def search_lists(impacts: np.ndarray, order: np.ndarray, ids: np.ndarray, best: Best) -> int:
    """Add to ``best`` what a query finds in its terms' lists; returns how many documents it looked up.

    ``impacts`` has a row for each term and a column for each document, and
    ``order`` holds each row's columns from the highest impact down.
    """
    met = np.zeros(len(ids), bool)
    lists, depth = np.arange(len(order)), best.k
    while True:
        new = np.unique(order[:, :depth])
        new = new[~met[new]]
        met[new] = True
        best.add(impacts[:, new].sum(axis=0), ids[new])
        position = (~met[order]).argmax(axis=1)
        if met.all() or impacts[lists, order[lists, position]].sum() < best.least():
            return int(met.sum())
        depth *= 2


def query_terms(items: list) -> tuple[dict[bytes, int], dict[int, np.ndarray]]:
    """Numbers of all terms in ``items`` (``item_id, text``), and each item's distinct term numbers."""
    numbers: dict[bytes, int] = {}
    asked: dict[int, set[int]] = {}
    for item in items:
        asked.setdefault(item.item_id, set()).update(numbers.setdefault(t, len(numbers)) for t in terms_of(item.text))
    return numbers, {item: np.array(sorted(terms)) for item, terms in asked.items() if terms}


def term_counts(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, times``: each text's number of terms, and how often it has which query terms."""
    shared = share(texts, numbers)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = held(shared)
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                words = terms_of(text)
                found = {number[w]: n for w, n in Counter(words).items() if w in number}
                lengths.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": lengths, "terms": terms, "times": times})

    return texts.mapInPandas(count, "doc_id long, length long, terms array<int>, times array<int>")


def best_of_tasks(counts: DataFrame, impacts: Impacts, asked: dict[int, np.ndarray], k: int) -> DataFrame:
    """``item_id, doc_id, score`` of the ``k`` best documents that each task has for each item."""
    shared = share(counts, (impacts, asked))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        impacts, asked = held(shared)
        best = {item: Best(k) for item in asked}
        size = max(1, LIST_ENTRIES // len(impacts.weights))
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                column = np.repeat(np.arange(len(part)), part["terms"].map(len))
                terms = np.concatenate([*part["terms"], np.empty(0, np.int32)]).astype(np.int64)
                times = np.concatenate([*part["times"], np.empty(0, np.int32)]).astype(np.int64)
                table = np.zeros((len(impacts.weights), len(part)), np.int64)
                table[terms, column] = impacts.of(terms, times, part["length"].to_numpy()[column])
                order = np.argsort(-table, axis=1).astype(np.int32)
                for item, own in asked.items():
                    search_lists(table[own], order[own], part["doc_id"].to_numpy(), best[item])
        yield pd.DataFrame([(item, doc_id, score) for item, b in best.items() for doc_id, score in zip(b.ids, b.scores)],
                           columns=["item_id", "doc_id", "score"])

    return counts.mapInPandas(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each of ``items`` (``item_id, text``): ``item_id, rank, doc_id, score``.

    Rank 1 has the highest score; equal scores go by the smaller id, and
    documents without an id come last.  Only scores above 0 are listed.  Null
    and empty texts are never found, and items without a term or an id find
    nothing.  Rows that share an item_id are one query with the terms of all;
    repeated documents are ranked each.  Items are answered in groups of bounded size.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    groups = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for group in range(groups):
        numbers, asked = query_terms(items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect())
        if not asked:
            continue
        counts = stored(term_counts(texts, numbers), "term-counts")
        documents, total = counts.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
        holding = np.zeros(len(numbers), np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        found.append(best_of_tasks(counts, Impacts(weights, documents, total or 1), asked, k))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return together.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
