"""Language identification by cross-parsing.

For each language a suffix automaton holds labelled words.  A text is parsed
against it into phrases, each the longest match that the automaton knows; the
fewer phrases a text needs, the closer it is to the language.  Phrases end at
white space, so each distinct word is parsed once and its counts are reused.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .sharing import held, share

SAMPLE_TEXTS = 64
SAMPLE_WORDS = 12_000
CACHED_WORDS = 500_000
UNKNOWN = "und"


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts every substring of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = link[state]
        if state >= 0:
            target = moves[state][char]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(char) == target:
                    moves[state][char] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


def phrases(moves: list[dict[str, int]], word: str) -> int:
    """How many longest matches ``word`` falls into; an unknown character is a phrase of its own."""
    count = state = 0
    for char in word:
        following = moves[state].get(char) if state else None
        if following is None:
            count += 1
            following = moves[0].get(char, 0)
        state = following
    return count


class LanguageModel:
    """Automata by language, built from sample words when a worker first uses them."""

    def __init__(self, samples: dict[str, str]):
        self.samples, self.languages, self.automata, self.seen = samples, sorted(samples), None, {}

    def __getstate__(self):
        return {**self.__dict__, "automata": None, "seen": {}}

    def counts(self, text: str) -> list[int]:
        """Phrases that the text needs in each language."""
        if self.automata is None:
            self.automata = [suffix_automaton(self.samples[x]) for x in self.languages]
        seen, total = self.seen, 0
        if len(seen) > CACHED_WORDS:
            seen.clear()
        for word in text.lower().split():
            packed = seen.get(word)
            if packed is None:
                packed = 0
                for moves in reversed(self.automata):  # one 32-bit field for each language, so that sums stay apart
                    packed = packed << 32 | phrases(moves, f" {word} ")
                seen[word] = packed
            total += packed
        return [total >> 32 * i & 0xFFFFFFFF for i in range(len(self.languages))]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of likelihood: a phrase costs about log(sample length)."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = self.counts(text)
        best = min(counts)
        cost = math.log(2 + max(map(len, self.samples.values())))
        return self.languages[counts.index(best)], 1 / sum(math.exp(max(-700.0, (best - x) * cost)) for x in counts)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_texts: int = SAMPLE_TEXTS, sample_words: int = SAMPLE_WORDS) -> LanguageModel:
    """Learn from ``sample_texts`` different labelled texts of each language, chosen by their hash.

    The automaton holds their ``sample_words`` most frequent words.  Rows
    without text or language are passed over; without any row the model
    answers ``und``.
    """
    rows = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where("lang is not null and text is not null").withColumn("place", F.xxhash64("text")))
    first = Window.partitionBy("lang").orderBy("place")
    chosen = (rows.select("lang", "place").distinct().withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= sample_texts).select("lang", "place").collect())
    texts = (rows.where(F.col("place").isin([r.place for r in chosen])).groupBy("lang", "place")
             .agg(F.first("text").alias("text")).collect())
    samples = {}
    for lang in sorted({r.lang for r in texts}):
        words = Counter(w for r in sorted(texts, key=lambda r: r.place) if r.lang == lang for w in r.text.lower().split())
        samples[lang] = " " + " ".join(w for w, _ in words.most_common(sample_words)) + " "
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, id_cols: tuple[str, ...] = ("doc_id",),
                       text_col: str = "text") -> DataFrame:
    """``id_cols`` with ``lang_pred`` and ``score`` (0 to 1) for every row.

    A null text and one without a letter get ``und`` and 0.  Equal counts go to
    the language that comes first by name.
    """
    shared = share(docs, model)
    columns = [F.col(c) for c in id_cols]
    schema = docs.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [held(shared).predict(text) for text in batch.pop("_text")]
            yield batch.assign(lang_pred=[x[0] for x in found], score=[x[1] for x in found])

    return docs.select(*columns, F.col(text_col).alias("_text")).mapInPandas(predict, schema)
