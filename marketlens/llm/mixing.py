"""Mixing sources to target weights.

Every source gets a target number of words from its weight.  Its documents
are spread over shards by a seeded hash and laid end to end there, and each
shard is cut into blocks of equally many words.  Sainte-Lague apportionment
gives each shard its whole number of blocks: a shard with a claim of ``v``
blocks takes a seat for each quotient ``v/1, v/3, v/5, ...`` that is at least
1, which is rounding ``v`` to the nearest whole number.  The first blocks of
the seeded order are the ones taken, so at most one document of a shard is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import WORD

BLOCK_WORDS = 128
SHARD_FACTOR = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from one row per source (``source, source_size``).

    Weights repeat over the sources in code point order, null last.  The
    targets add up to ``share`` of all words; none exceeds ``most_repeats``
    times its source, and what a full source can't take goes to the others by
    weight.  The windows here hold one row per source.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, 0)
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               ((place - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * most_repeats)
            .withColumn("level", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(every) * min(share, most_repeats))
            .withColumn("filled", F.sum("most").over(before))
            .withColumn("open_weight", F.sum("weight").over(every) - F.sum("weight").over(before))
            .withColumn("full", F.col("filled") + F.col("level") * F.col("open_weight") <= F.col("total"))
            .withColumn("rest", F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0.0)))
            .withColumn("rest_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(every))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most"))
                    .otherwise(F.least("most", F.col("rest") * F.col("weight") / F.col("rest_weight"))).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, extra, taken``.

    The mix takes the whole document ``copies`` times and its first ``extra``
    words once more; ``taken`` counts these words.  Null and empty texts have
    size 0 and take nothing.  Equal input gives equal results; repeated rows
    are documents of their own and may be taken differently.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most_repeats)
    # Shards of about sqrt(64 * all words) words: their number and their length both grow as a square root.
    targets = (targets.withColumn("shards", F.ceil(F.col("source_size") / F.greatest(
        F.lit(1.0), F.sqrt(SHARD_FACTOR * F.sum("source_size").over(Window.partitionBy()))))))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    shard = Window.partitionBy("source", "shard")
    placed = (sized.withColumn("place", place)
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("shard", F.pmod(F.xxhash64("place"), F.greatest(F.lit(1), F.col("shards"))))
              .withColumn("start", F.coalesce(F.sum("size").over(
                  shard.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("shard_size", F.sum("size").over(shard)))
    blocks = F.greatest(F.lit(1), F.round(F.col("shard_size") / BLOCK_WORDS))
    claim = F.col("target") / F.greatest(F.lit(1), F.col("source_size")) * F.col("blocks")
    quota = F.least(F.floor(claim + 0.5), F.floor(F.col("blocks") * most_repeats))
    once_more = F.floor((F.col("quota") % F.col("blocks")) * F.col("shard_size") / F.col("blocks"))
    return (placed.withColumn("blocks", blocks).withColumn("quota", quota)
            .withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("quota") / F.col("blocks"))).otherwise(0).cast("int"))
            .withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), once_more - F.col("start"))).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "extra",
                    (F.col("copies") * F.col("size") + F.col("extra")).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out as :func:`mix_sources` says.

    Texts stay whole: one that the mix takes in part is taken if that is at
    least half of it.  Repeated ids are told apart by their row's content.
    """
    row = F.xxhash64(*[docs[c] for c in (id_col, source_col, text_col)])
    shares = (mix_sources(docs.select(F.struct(docs[id_col], row.alias("row")).alias("doc"),
                                      docs[text_col].alias("text"), docs[source_col].alias("source")),
                          id_col="doc", **options)
              .groupBy("doc_id").agg(F.max(F.struct("copies", "extra", "size")).alias("share")))
    tagged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                         F.struct(docs[id_col], row.alias("row")).alias("key"))
    once_more = (F.col("share.extra") > 0) & (2 * F.col("share.extra") >= F.col("share.size"))
    return (tagged.join(shares, F.col("key").eqNullSafe(F.col("doc_id")))
            .select("doc", F.explode(F.sequence(F.lit(0), F.col("share.copies") + once_more.cast("int"))).alias("copy")).where("copy > 0")
            .select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns]))
