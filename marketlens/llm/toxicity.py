"""Toxicity from class-conditional Kneser-Ney word models.

Both classes count in how many different contexts (preceding words) a word
occurs, one for each text, so neither copied texts nor a text's favourite words
add much.  Counts are discounted and what is taken off goes to a distribution
that the classes share.  A word's log-likelihood ratio shrinks by the chance
that both classes use the word alike, so rare words say little.
Insults are few among many ordinary words; a text is therefore judged by its
most toxic stretch: the ratios of all words in a fixed number of neighbouring
ones.  Evidence from distant places does not add up, so length alone makes no
text toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sharing import held, share
from .words import WordHashes, in_chunks, mix

SAMPLE_ROWS = 24_000
DISCOUNT = 0.75
STRETCH = 50
# Contexts that every word is given at the classes' common rate.
PRIOR = 1.0
# One word in so many is presumed to differ between the classes.
PRESUMED_ALIKE = 1000
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def spoken_words(text: bytes | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or b"").lower().translate(None, PUNCTUATION).split()


class ToxicityModel:
    """Log-likelihood ratios of words, and the line that turns a text's ratio into a probability."""

    def __init__(self, ratios: dict[bytes, float], slope: float = 1.0, middle: float = 1.0):
        self.ratios, self.slope, self.middle = ratios, slope, middle

    def ratio(self, text: bytes | None) -> float:
        """The highest sum of ratios in ``STRETCH`` neighbouring words; 0 without words.

        A word counts once within a stretch.  Shorter texts are judged whole,
        as if filled up with words that say nothing.
        """
        words = spoken_words(text)
        sums, last = np.zeros(len(words) + 1), {}
        for i, word in enumerate(words):
            if word in self.ratios:
                if i - last.get(word, -STRETCH) >= STRETCH:
                    sums[i + 1] = self.ratios[word]
                last[word] = i
        if not last:
            return 0.0
        sums = sums.cumsum()
        size = min(STRETCH, len(words))
        return float((sums[size:] - sums[:-size]).max())

    def score(self, text: bytes | None) -> float:
        return 1 / (1 + math.exp(min(700.0, self.slope * (self.middle - self.ratio(text)))))


def count_contexts(rows: DataFrame) -> DataFrame:
    """``word, ordinary, toxic``: in how many different contexts texts of each class first use the word."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for part in in_chunks(batch["text"]):
                found = set()
                for text, toxic in zip(batch["text"][part], batch["toxic"][part]):
                    words = spoken_words(text)
                    before = np.concatenate([np.zeros(1, np.uint64), mix(hashes.of(words))[:-1]]).view(np.int64)
                    first = dict(zip(reversed(words), reversed(before.tolist())))
                    found.update((word, context, int(toxic)) for word, context in first.items())
                yield pd.DataFrame(list(found), columns=["word", "context", "toxic"])

    return (rows.mapInPandas(pairs, "word binary, context long, toxic int").distinct()
            .groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (``id_col``, ``toxic`` 0 or 1) on the texts of ``docs``.

    About ``sample_rows`` labelled ids are used at most, chosen by a hash of
    the id; the larger part trains the word models and the rest sets the
    threshold.  Ids labelled both ways count as toxic.  Without labels of both
    classes every text scores below 0.5.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("key"), "toxic")
    parts = max(1, math.ceil(known.count() / sample_rows))
    place = F.xxhash64(F.lit("sample"), "key")
    known = (known.where(F.pmod(place, F.lit(parts)) == 0).groupBy("key").agg(F.max("toxic").alias("toxic"))
             .withColumn("tuning", F.pmod(F.xxhash64(F.lit("tuning"), "key"), F.lit(4)) == 0))
    texts = (docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
             .join(F.broadcast(known), "key").select("text", "toxic", "tuning"))
    counted = count_contexts(texts.where("not tuning").select("text", "toxic"))
    ordinary, toxic, kinds, toxic_kinds = (x or 0 for x in counted.agg(
        F.sum("ordinary"), F.sum("toxic"), F.sum((F.col("ordinary") > 0).cast("long")),
        F.sum((F.col("toxic") > 0).cast("long"))).first())
    if not ordinary or not toxic:
        return ToxicityModel({})
    seen = F.col("ordinary") + F.col("toxic")
    rate = {"ordinary": ordinary / (ordinary + toxic), "toxic": toxic / (ordinary + toxic)}
    likelihood = lambda count, total, types: (
        F.greatest(F.lit(0.0), F.col(count) - DISCOUNT) + DISCOUNT * types * seen / (ordinary + toxic) + PRIOR * rate[count]) / total
    ratio = F.log(likelihood("toxic", toxic, toxic_kinds) / likelihood("ordinary", ordinary, kinds))
    # How much better two rates explain a word's counts than the common one does.
    gain = sum(F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / seen / rate[c])).otherwise(0.0) for c in rate)
    differs = 1 / (1 + PRESUMED_ALIKE * F.exp(-gain))
    telling = counted.where(differs > 0.5).select("word", (ratio * differs).alias("ratio")).collect()
    model = ToxicityModel({bytes(r.word): r.ratio for r in telling})
    judged = score_toxicity(texts.where("tuning"), model, ("toxic",), detail=True).select("toxic", "ratio").toPandas()
    model.middle, model.slope = threshold(judged["ratio"].to_numpy(float), judged["toxic"].to_numpy(int))
    return model


def threshold(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The cut with the fewest errors, in the middle of the widest such gap, and a slope that fits the gap's width."""
    if not len(ratios) or toxic.min() == toxic.max():
        return (ratios.max() if len(ratios) else 0.0) + 1.0, 4.0
    order = np.argsort(ratios, kind="stable")
    ratios, toxic = ratios[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + (len(toxic) - toxic.sum()) - np.concatenate([[0], np.cumsum(1 - toxic)])
    values = np.concatenate([[ratios[0] - 1], ratios, [ratios[-1] + 1]])
    gaps = np.diff(values)
    errors = np.where(gaps > 0, errors, len(toxic) + 1)
    cut = int(np.where(errors == errors.min(), gaps, -1.0).argmax())
    low, high = values[cut], values[cut + 1]
    return float((low + high) / 2), float(min(50.0, max(1.0, 4 / (high - low))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_cols: tuple[str, ...] = ("doc_id",),
                   text_col: str = "text", detail: bool = False) -> DataFrame:
    """``id_cols`` with ``score`` (0 to 1) for every row, and with ``detail`` also the ``ratio`` behind it.

    Null and empty texts have a ratio of 0.
    """
    shared = share(docs, model)
    columns = [F.col(c) for c in id_cols]
    schema = docs.select(*columns).schema.add("score", "double")
    schema = schema.add("ratio", "double") if detail else schema

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.pop("_text")
            batch["score"] = [held(shared).score(text) for text in texts]
            if detail:
                batch["ratio"] = [held(shared).ratio(text) for text in texts]
            yield batch

    return docs.select(*columns, F.col(text_col).cast("binary").alias("_text")).mapInPandas(judge, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, all columns as they are."""
    shared = share(docs, model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = pa.array([held(shared).score(text) < limit for text in batch.column(batch.num_columns - 1).to_pylist()],
                             pa.bool_())
            rows = pa.RecordBatch.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
            yield rows.filter(clean)

    return docs.select("*", docs[text_col].cast("binary").alias("_text")).mapInArrow(keep, docs.schema)
