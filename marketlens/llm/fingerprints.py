"""SimHash fingerprints and the search for fingerprints within a Hamming radius.

Every distinct term of a text hashes to 64 bits and votes on each bit with its
weight, 1 + ln(occurrences); the sign of each sum is a bit of the fingerprint.
The search cuts fingerprints into blocks: two within the radius agree on all
blocks but ``radius``, so tables keyed by every choice of the other blocks
bring each such pair together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import WordHashes, mix

BITS = 64
EXTRA_BLOCKS = 3
LAST = -(1 << 63)


def simhash(terms: np.ndarray) -> int:
    """The fingerprint of a text's term hashes, as a signed 64-bit integer; 0 without terms."""
    if not len(terms):
        return 0
    distinct, times = np.unique(terms, return_counts=True)
    bits = np.unpackbits(mix(distinct).view(np.uint8).reshape(-1, 8), axis=1)
    weights = (1 + np.log(times)).astype(np.float32)
    votes = weights @ bits.astype(np.float32)
    return int(np.packbits(2 * votes > weights.sum()).view(np.int64)[0])


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprints (bigint) of text columns in place of the texts: {text column: new name}.

    Null and empty texts have the fingerprint 0.
    """
    texts = list(columns)
    kept = [c for c in docs.columns if c not in columns]

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            out = batch[kept].copy()
            for text, name in columns.items():
                out[name] = [simhash(hashes.of((x or b"").lower().split())) for x in batch[text]]
            yield out

    schema = docs.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "long")
    return docs.select(*kept, *[F.col(c).cast("binary").alias(c) for c in texts]).mapInPandas(fingerprint, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def fingerprint_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``fingerprint``) that differ in ``radius`` bits at most.

    Rows of equal fingerprint are one class and give no pairs among each
    other; join the table's rows to the pairs by fingerprint for members.
    """
    blocks = radius + EXTRA_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in kept)
             for kept in combinations(range(blocks), EXTRA_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    tables = (prints.select("fingerprint").where("fingerprint is not null").distinct()
              .select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("t", "key")))
    a, b = tables.alias("a"), tables.alias("b")
    return (a.join(b, (F.col("a.t") == F.col("b.t")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= radius))
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def with_next(docs: DataFrame, id_col: str = "doc_id", ids: DataFrame | None = None) -> DataFrame:
    """``docs`` with a struct column ``next``: the row of the next lower id; the lowest is followed by the highest.

    Ids are cut into ranges by their quantiles, and the highest row of each
    range also stands at the end of the range above, so neighbours always meet
    in one range.  The number of ranges grows as the square root of the rows.
    Rows of equal id follow each other in any fixed order of their content;
    rows without an id come last.  ``ids`` may give a table with the same ids
    that is cheaper to read than ``docs``.
    """
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), place.alias("place"))
    places = (docs if ids is None else ids).select(place.alias("place"))
    ranges = max(1, math.isqrt(places.count()) // 2)
    cuts = np.unique(np.array(places.agg(F.percentile_approx(
        "place", F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)]), F.lit(10 * ranges))).first()[0] or [], np.int64))[:-1]

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy()).astype(np.int32))

    tops = dict(places.groupBy(range_of("place").alias("range")).agg(F.max("place").alias("top")).collect())
    held = sorted(tops)
    above = {tops[r]: held[(i + 1) % len(held)] for i, r in enumerate(held)}  # the range that each highest row visits

    @F.pandas_udf("array<int>")
    def seats(ids: pd.Series) -> pd.Series:
        return pd.Series([[r, above[i]] if i in above else [r] for r, i in zip(np.searchsorted(cuts, ids.to_numpy()).tolist(), ids)])

    order = Window.partitionBy("range").orderBy("guest", F.col("place").desc(), F.xxhash64("row"))
    return (rows.select("row", "place", F.posexplode(seats("place")).alias("guest", "range"))
            .withColumn("next", F.lead("row").over(order)).where("guest = 0").select("row.*", "next"))
