"""Near duplicates by MinHash: one-permutation hashing, banded buckets and star-shaped candidates.

One hash function deals a text's word n-grams into bins, and each bin keeps its
smallest hash.  An empty bin borrows from a bin that a fixed random order of
all bins names first (optimal densification), so two texts agree in a bin about
as often as their n-gram sets overlap.  Bins are joined to bands; texts that
agree in a whole band share a bucket.

In each bucket the texts are compared with one central text, so a bucket gives
as many pairs as it has texts.  Rounds with other centres follow, and what
still meets in a bucket without belonging together is compared where it shares
a rare n-gram.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import stored
from .id_filter import build_filter
from .ngram_join import full_rows, ngram_set
from .set_links import linked_sets
from .words import WordHashes, in_chunks, mix

BANDS = 24
BAND_BINS = 5  # two texts with 80% of their n-grams in common miss all bands once in 14,000 pairs, with 85% once in a million
BINS = BANDS * BAND_BINS
BORROW_ORDER = np.array([np.random.RandomState(i).permutation(BINS) for i in range(BINS)])
BAND_NAMES = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def one_permutation_sketch(grams: np.ndarray) -> np.ndarray:
    """The least hash of each bin of a non-empty, sorted array of distinct hashes."""
    bins = ((grams >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    found = np.zeros(BINS, np.uint64)
    filled = np.zeros(BINS, bool)
    found[bins[first]] = grams[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    order = BORROW_ORDER[empty]
    found[empty] = found[order[np.arange(len(empty)), filled[order].argmax(axis=1)]] if len(empty) else 0
    return found


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One bucket name for each band of a sketch."""
    keys = BAND_NAMES.copy()
    for values in sketch.reshape(BANDS, BAND_BINS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values)
    return keys


def sketched(texts: DataFrame, n: int) -> DataFrame:
    """``doc_id, size, digest, head, bands`` for each row of ``texts`` (``doc_id``, ``text`` in UTF-8); ``head`` is half the digest."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for part in in_chunks(batch["text"]):
                found = []
                for text in batch["text"][part]:
                    grams = ngram_set(hashes.of((text or b"").lower().split()), n)
                    bands = band_keys(one_permutation_sketch(grams)) if len(grams) else grams
                    digest = xxhash.xxh128_digest(grams.tobytes())
                    found.append((len(grams), digest, int.from_bytes(digest[:8], "little", signed=True), bands.view(np.int64)))
                sizes, digests, heads, bands = zip(*found)
                yield pd.DataFrame({"doc_id": batch["doc_id"][part], "size": sizes, "digest": digests, "head": heads, "bands": bands})

    return texts.mapInPandas(rows, "doc_id long, size long, digest binary, head long, bands array<long>")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of lower-case word n-grams overlap
    by ``percent`` of their union or more; ``component_id`` is the smallest id
    that links lead to, the row's own included, and only that row is kept.  A
    text with fewer than ``n`` words counts as one n-gram.  Null and empty texts
    have none and no links.  Rows without an id have links but lend no name; they
    are kept if no row with an id is linked to them.  Repeated rows give their row again.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows = stored(sketched(texts, n).withColumn("row", F.monotonically_increasing_id()), "sketches")
    # equal sets count once: the row that stands for them, and their smallest id
    distinct = stored(rows.where("size > 0").groupBy("digest", "head").agg(F.min("row").alias("set"), F.min("doc_id").alias("first")), "distinct-sets")
    entries = (rows.select(F.col("row").alias("set"), "bands").join(distinct.select("set"), "set")
               .select("set", F.explode("bands").alias("place")))
    crowded = entries.groupBy("place").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("place")
    buckets = stored(entries.join(crowded, "place"), "buckets")
    # only texts that share a bucket are read again for their full sets
    candidates = distinct.join(buckets.select("set").distinct(), "set").select("digest", "head", "set")
    sets = stored(full_rows(texts, n, build_filter(candidates.select("head"))).dropDuplicates(["digest"])
                  .join(candidates, "digest").select("set", "size", "grams"), "candidate-sets")
    named = distinct.join(linked_sets(sets, percent, buckets).withColumnRenamed("node", "set"), "set", "left")
    lowest = named.where("component is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    named = named.join(lowest, "component", "left").select("digest", F.coalesce("lowest", "first").alias("named"))
    component = F.coalesce("named", "doc_id")
    return (rows.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
            .join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))
