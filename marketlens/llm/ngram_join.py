"""Near duplicates by the Jaccard similarity of word n-grams, found by a blocked sparse product.

Think of a matrix with a row for each distinct n-gram set and a column for
each n-gram.  Its product with itself holds every pair's overlap, but two sets
can only reach the threshold if nearly all columns of either are shared, so
most rows and pairs are discarded by bounds that follow from the set sizes:

1. One block of columns is counted for all rows.  A row with more unshared
   columns there than its size allows has no partner and leaves.
2. For the rest, all columns are counted.  Columns are ordered from rare to
   frequent, and partners must meet in the first few of each row.
3. Pairs that meet there get their full overlap.  In each column the rows are
   first compared with one of them; later rounds only compare rows that are
   not yet known to belong together, so large groups of near copies cost a few
   comparisons a row.  No column, group or pair is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .id_filter import build_filter
from .set_links import linked_sets
from .sharing import held
from .words import WordHashes, in_chunks, ngram_hashes

BLOCKS = 4


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text counts as one n-gram, an empty one has none."""
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words


def ngram_rows(docs: DataFrame, n: int) -> DataFrame:
    """Sets by document, and the first block of their columns.

    ``doc_id, mark, size, digest, head, row, alone, common``: ``mark`` tells rows
    with the same id apart; ``head`` is the first
    half of the digest; ``row`` numbers a set where a batch first has it;
    ``alone`` holds its columns that no other set of the batch has, and the
    batch's first row lists the others in ``common``.  So a frequent column
    leaves each batch once, however many rows have it.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes, digests, firsts, columns, seen = [], [], [], [], set()
            for text in batch["text"]:
                grams = ngram_set(hashes.of((text or b"").lower().split()), n)
                digest = xxhash.xxh128_digest(grams.tobytes())
                new = digest not in seen and len(grams) > 0
                seen.add(digest)
                sizes.append(len(grams))
                digests.append(digest)
                firsts.append(new)
                columns.append(grams[grams % np.uint64(BLOCKS) == 0].view(np.int64) if new else np.empty(0, np.int64))
            found, where, times = np.unique(np.concatenate(columns), return_inverse=True, return_counts=True)
            once = times[where] == 1
            alone, at = [], 0
            for own in columns:
                alone.append(own[once[at:at + len(own)]])
                at += len(own)
            ids = np.arange(number, number + len(batch))
            number += len(batch)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "mark": batch["mark"], "size": sizes, "digest": digests,
                "head": [int.from_bytes(d[:8], "little", signed=True) for d in digests],
                "row": pd.array(np.where(firsts, ids, -1)), "alone": alone,
                "common": [found[times > 1] if i == 0 else np.empty(0, np.int64) for i in range(len(batch))]})

    return docs.mapInPandas(rows, "doc_id long, mark long, size long, digest binary, head long, row long, "
                                  "alone array<long>, common array<long>")


def full_rows(docs: DataFrame, n: int, heads) -> DataFrame:
    """``digest, size, grams`` of the sets whose ``head`` may be in the filter, at least once each."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            for part in in_chunks(batch["text"]):
                found = []
                for text in batch["text"][part]:
                    grams = ngram_set(hashes.of((text or b"").lower().split()), n)
                    digest = xxhash.xxh128_digest(grams.tobytes())
                    if len(grams) and digest not in seen:
                        seen.add(digest)
                        found.append((digest, len(grams), grams.view(np.int64)))
                if found:
                    partnered = held(heads).may_hold(np.array([int.from_bytes(d[:8], "little", signed=True) for d, _, _ in found]))
                    yield pd.DataFrame([x for x, keep in zip(found, partnered) if keep], columns=["digest", "size", "grams"])

    return docs.mapInPandas(rows, "digest binary, size long, grams array<long>")


def grouped_rows(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, mark, size, component_id, kept`` for each row; one text of each group is kept."""
    body = F.col(text_col).cast("binary")
    texts = docs.select(F.col(id_col).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("mark"))
    rows = stored(ngram_rows(texts, n), "ngram-rows")
    unshared = (rows.where("row >= 0").select("row", F.explode("alone").alias("gram"), F.lit(1).alias("rows"))
                .unionByName(rows.select(F.lit(-1).cast("long").alias("row"), F.explode("common").alias("gram"), F.lit(2).alias("rows")))
                .groupBy("gram").agg(F.sum("rows").alias("rows"), F.max("row").alias("row")).where("rows = 1")
                .groupBy("row").agg(F.count(F.lit(1)).alias("unshared")))
    partnered = (rows.where("row >= 0").select("row", "size", "head").join(unshared, "row", "left")
                 .where(F.coalesce("unshared", F.lit(0)) <= F.floor(F.col("size") * (100 - percent) / 100)).select("head"))
    sets = stored(full_rows(texts, n, build_filter(partnered)).dropDuplicates(["digest"])
                  .withColumn("set", F.monotonically_increasing_id()), "ngram-sets")
    linked = linked_sets(sets, percent).join(sets.select(F.col("set").alias("node"), "digest"), "node").select("digest", "component")
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "mark")
    names = rows.where("size > 0").groupBy("digest").agg(F.min(own).alias("first")).join(linked, "digest", "left")
    lowest = names.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    named = names.join(lowest, "component", "left").select("digest", F.coalesce("lowest", "first").alias("lead"))
    return (rows.select("doc_id", "mark", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "mark", "size", F.coalesce("lead.doc_id", "doc_id").alias("component_id"),
                    (F.col("lead").isNull() | F.col("lead").eqNullSafe(own)).alias("kept")))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of lower-case word n-grams overlap
    by ``percent`` of their union or more; ``component_id`` is the smallest id
    that links lead to, the row's own included.  Null and empty texts have no
    n-grams and no links.  Rows without an id have links but lend no name.
    """
    return grouped_rows(docs, n, percent, id_col, text_col).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one text of each group, all columns as they are.

    The smallest id stays, and a row without an id only if its group has none.
    Rows are told apart by id and text, so rows that share an id are judged
    each; exact copies of a row share its fate.
    """
    groups = grouped_rows(docs, n, percent, id_col, text_col)
    later = stored(groups.where("not kept").select(F.col("doc_id").alias("_later"), F.col("mark").alias("_mark")).distinct(), "later-copies")
    mark = F.xxhash64(docs[text_col].cast("binary"))
    return docs.join(later, docs[id_col].eqNullSafe(later["_later"]) & (mark == later["_mark"]), "left_anti")
