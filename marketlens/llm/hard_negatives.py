"""Hard negatives for training embeddings, mined with a secondary sort.

For a group of anchors at a time, tasks score their vectors against all
anchors.  The first pass finds each anchor's nearest vectors of its own label,
its positives.  The second sends on the vectors of other labels that one of the
positives' score windows may need.  Rows are shuffled by anchor and sorted by
descending score and id, and one pass over a sorted stream opens a window at
each positive and fills it with the negatives that follow.  No anchor's rows
are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .sharing import held, share

ANCHORS_AT_ONCE = 8192
SCORES_AT_ONCE = 4_000_000
LONG = np.iinfo(np.int64)


def whole_components(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def as_matrix(vectors, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with 0."""
    sizes = np.fromiter(map(len, vectors), np.int64, len(vectors))
    matrix = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.concatenate([*vectors, np.empty(0, np.int64)])
    return matrix


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` and ``b``; beyond 64 bits they stay at the limit."""
    width = max(a.shape[1], b.shape[1], 1)
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    exact = (2.0 ** 53 / width) ** 0.5  # doubles hold sums of products of smaller numbers exactly
    far_a, far_b = ((np.abs(m.astype(float)) > exact).any(axis=1) for m in (a, b))
    scores = (np.where(far_a[:, None], 0, a).astype(float) @ np.where(far_b[:, None], 0, b).astype(float).T).astype(np.int64)
    for rows, columns in ((far_a, np.ones(len(b), bool)), (~far_a, far_b)):
        if rows.any() and columns.any():
            whole = a[rows].astype(object) @ b[columns].astype(object).T
            scores[np.ix_(rows, columns)] = np.clip(whole, int(LONG.min), int(LONG.max)).astype(np.int64)
    return scores


class Anchors:
    """A group of anchors, with the score windows of their positives in the second pass."""

    def __init__(self, rows: pd.DataFrame):
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = as_matrix(rows["vector"])
        self.windows: list[list[tuple[int, int]]] = [[] for _ in self.ids]

    def scored(self, rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each anchor's number, its scores with ``rows``, which of them have its label, and their ids."""
        ids, labels, vectors = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), as_matrix(rows["vector"])
        size = max(1, SCORES_AT_ONCE // max(1, len(ids)))
        for at in range(0, len(self.ids), size):
            scores = inner_products(self.vectors[at:at + size], vectors)
            for i, own in enumerate(scores, at):
                yield i, own, labels == self.labels[i], ids


def first_by_score(chosen: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers of ``chosen`` with the highest scores, then the smallest ids."""
    if len(chosen) > count:
        least = np.partition(scores[chosen], len(chosen) - count)[len(chosen) - count]
        chosen = chosen[scores[chosen] >= least]
    return chosen[np.lexsort([ids[chosen], -scores[chosen]])[:count]]


def window_of(score: int, low: int, high: int) -> tuple[int, int]:
    """The scores whose hundredfold lies between ``low`` and ``high`` times ``score``."""
    return -(-low * score // 100), high * score // 100


def nearest_of_label(rows: DataFrame, anchors: Anchors, count: int) -> DataFrame:
    """``anchor_id, vec_id, score`` of the first ``count`` other rows with each anchor's label."""
    shared = share(rows, anchors)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = held(shared)
        for batch in batches:
            found = []
            for i, scores, same, ids in group.scored(batch):
                best = first_by_score(np.flatnonzero(same & (ids != group.ids[i])), scores, ids, count)
                found.append(pd.DataFrame({"anchor_id": group.ids[i], "vec_id": ids[best], "score": scores[best]}))
            yield pd.concat(found)

    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    return (rows.mapInPandas(nearest, "anchor_id long, vec_id long, score long")
            .withColumn("place", place).where(F.col("place") <= count).drop("place"))


def needed_negatives(rows: DataFrame, anchors: Anchors, count: int) -> DataFrame:
    """``anchor_id, vec_id, score`` of rows with another label that may be among the first ``count`` of a window."""
    shared = share(rows, anchors)

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = held(shared)
        for batch in batches:
            found = []
            for i, scores, same, ids in group.scored(batch):
                best = [first_by_score(np.flatnonzero(~same & (scores >= low) & (scores <= high)), scores, ids, count)
                        for low, high in set(group.windows[i])]
                if best:
                    best = np.unique(np.concatenate(best))
                    found.append(pd.DataFrame({"anchor_id": group.ids[i], "vec_id": ids[best], "score": scores[best]}))
            if found:
                yield pd.concat(found)

    return rows.mapInPandas(needed, "anchor_id long, vec_id long, score long")


def fill_windows(pairs: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """Negatives for each positive, from ``pairs`` (``anchor_id, negative, score, vec_id``).

    The shuffle brings an anchor's rows to one task in the order of its key, and
    the stream holds nothing but the anchor's open windows.
    """

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for anchor_id, negative, score, vec_id in zip(*(batch[c].tolist() for c in ("anchor_id", "negative", "score", "vec_id"))):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not negative:
                    windows.append([vec_id, score, *window_of(score, low, high), 0])
                    continue
                for window in windows:
                    positive_id, positive_score, least, most, filled = window
                    if least <= score <= most and filled < count:
                        window[4] += 1
                        found.append((anchor_id, positive_id, filled + 1, vec_id, positive_score, score))
            yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    key = ["anchor_id", F.desc("score"), "negative", "vec_id"]
    return pairs.repartition("anchor_id").sortWithinPartitions(*key).mapInPandas(
        stream, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``rows`` (``vec_id, label, embedding``).

    Scores are inner products of the vectors' components, each times ``scale``
    and rounded down.  An anchor's positives are the first ``positives`` other
    rows of its label by descending score, then by id.  Each positive gets the
    first ``negatives`` rows of other labels that score between ``low`` and
    ``high`` percent of it.  Rows without an id or a label take no part, nor do
    vectors that are null or hold a component that is null or not finite.
    Missing components of shorter vectors count as 0.  Rows that share an id
    count once, with the least label and vector.
    """
    if not 0 <= low <= high <= 100:
        raise ValueError("negatives must score between 0 and 100 percent of their positive")
    usable = (rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole_components(F.col("embedding"), scale).alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
              .where("vec_id is not null and label is not null and vector is not null")
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    usable = stored(usable, "whole-vectors")
    vectors, groups = usable.drop("is_anchor"), max(1, -(-usable.where("is_anchor").count() // ANCHORS_AT_ONCE))
    found = None
    for group in range(groups):
        chosen = usable.where("is_anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toPandas()
        if chosen.empty:
            continue
        anchors = Anchors(chosen)
        nearest = stored(nearest_of_label(vectors, anchors, positives), "positives")
        number = {vec_id: i for i, vec_id in enumerate(anchors.ids.tolist())}
        for row in nearest.collect():  # at most a few rows for each anchor of the group
            anchors.windows[number[row.anchor_id]].append(window_of(row.score, low, high))
        pairs = nearest.withColumn("negative", F.lit(False)).unionByName(
            needed_negatives(vectors, anchors, negatives).withColumn("negative", F.lit(True)))
        mined = fill_windows(pairs, negatives, low, high)
        found = mined if found is None else found.unionByName(mined)
    if found is None:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return found
