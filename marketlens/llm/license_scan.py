"""Licence notices in texts: a word n-gram classifier, confirmed against templates.

A notice is looked for around telling word pairs, of which every text that
holds most of a template has at least one.  Each such pair and each template
with it give one passage: as many words from there as the template has, and a
few more.  Line breaks and comment signs are no words, so notices wrapped over
several lines read like one-line ones.  Logistic regression on hashed words and
word pairs gives the probability of each family and of none; it is trained on
the notices below and on damaged copies of them, against sentences that speak
of licences without granting one.  A notice counts if it grants a licence with
a probability above a cut calibrated on held-back copies, if the passage holds
most of the template's word pairs, and if it has the words that tell the family
from its neighbours.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Usual notices by licence family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Released under the BSD License."],
    "BSD-2-Clause": ["Released under the 2-clause BSD License."],
    "BSD-3-Clause": ["Released under the 3-clause BSD License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-3.0": ["Licensed under CC BY 3.0.", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
# The long notice of the GNU licences names them in the same words.
GNU_NOTICE = ("{subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
              "as published by the Free Software Foundation, either version {version} of the License")
for _family, _subject, _name, _version in (
        ("GPL-2.0", "This program", "General", "2"), ("GPL-3.0", "This program", "General", "3"), ("LGPL-2.1", "This library", "Lesser General", "2.1"),
        ("LGPL-3.0", "This library", "Lesser General", "3"), ("AGPL-3.0", "This program", "Affero General", "3")):
    NOTICES[_family].append(GNU_NOTICE.format(subject=_subject, name=_name, version=_version))
# What a notice's words must and must not hold for its family, where neighbours share most of their words.
TELLING_APART = {
    "BSD": (r"\bbsd\b|redistribution", r"[23]-clause|neither the name|following disclaimer"),
    "BSD-2-Clause": (r"2-clause|following disclaimer", r"3-clause|neither the name"),
    "BSD-3-Clause": (r"3-clause|neither the name", r"2-clause"),
    "GPL-2.0": (r"general public.*\b(version|v\.?) ?2(\.0)?( |$)", r"lesser|affero|library general"),
    "GPL-3.0": (r"general public.*\b(version|v\.?) ?3(\.0)?( |$)", r"lesser|affero|library general"),
    "LGPL-2.1": (r"lesser.*\b(version|v\.?) ?2\.1", "affero"), "LGPL-3.0": (r"lesser.*\b(version|v\.?) ?3(\.0)?( |$)", "affero"),
    "AGPL-3.0": (r"affero.*\b(version|v\.?) ?3(\.0)?( |$)", "lesser"),
    "Apache-2.0": (r"apache.*2\.0", "^$"), "MPL-2.0": (r"mozilla.*2\.0", "^$"), "MIT": (r"\bmit\b|obtaining a copy", r"\bisc\b"), "ISC": (r"\bisc\b|without fee", r"\bmit\b"),
    "CC-BY-3.0": (r"(cc by|attribution) 3\.0", "^$"), "CC-BY-4.0": (r"(cc by|attribution) 4\.0", "^$"),
    "CC-BY-SA-3.0": (r"(by-sa|sharealike) 3\.0", r"\bnc\b|noncommercial"), "CC-BY-SA-4.0": (r"(by-sa|sharealike) 4\.0", r"\bnc\b|noncommercial"),
    "CC-BY-NC-4.0": (r"(by-nc|noncommercial) 4\.0", "^$"),
}
# A BSD header is the same for all versions; its clauses follow within so many words.
CLAUSE_WORDS = 250
# Sentences that name licences or rights but grant none.
OTHER = ["A driver's license is required to rent a car.", "The license of the restaurant was renewed last year.",
         "All rights reserved.", "Copyright by the authors.", "Permission was denied by the city council.",
         "He redistributed the work among his colleagues.", "The software is free of charge for students.",
         "The general public was admitted free of charge.", "She took her license and left the office.",
         "Released last year under a new name.", "Version 3 of the report was released in May."]
# A text without any of these words grants no licence.
GRANTING = r"licen[sc]|permission|redistribut|creative commons|cc[ -]by"
UNKNOWN = "unknown"
FEATURES = 1 << 11
TEMPLATE_SHARE = 0.6


def words_of(text: Column) -> Column:
    """Lower-case words; signs inside a word such as ``by-nc`` or ``2.0`` stay."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?=[^\p{L}\p{N}]|$)"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def pairs_of(words: Column) -> Column:
    return F.array_distinct(F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.lit(0), F.size(words) - 1)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def with_features(rows: DataFrame) -> DataFrame:
    """Add the classifier's ``features`` to rows with ``words``."""
    rows = rows.withColumn("pairs", pairs_of(F.col("words"))).withColumn("terms", F.concat("words", "pairs"))
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)


class LicenseModel:
    """Classifier, its families by class number, the least probability that counts, and the templates."""

    def __init__(self, classifier, families: list[str], cut: float, templates: list):
        self.classifier, self.families, self.cut, self.templates = classifier, families, cut, templates


def learn_licenses(spark: SparkSession, notices: dict[str, list[str]] = NOTICES) -> LicenseModel:
    """Train on ``notices`` (a bounded list) with every single word left out in turn."""
    families = [UNKNOWN, *sorted(notices)]
    rows = [(float(families.index(f)), f, text) for f, texts in {UNKNOWN: OTHER, **notices}.items() for text in texts]
    whole = spark.createDataFrame(rows, "label double, family string, text string").withColumn("all", words_of(F.col("text")))
    templates = whole.where("label > 0").select("family", "all", pairs_of(F.col("all")).alias("pairs")).collect()
    damaged = whole.select("label", "all", F.explode(F.sequence(F.lit(-1), F.size("all") - 1)).alias("n")).select(
        "label", "n", F.filter("all", lambda w, i: i != F.col("n")).alias("words"))
    examples = with_features(damaged).withColumn("held", F.col("n") % 4 == 3).coalesce(1)  # a few hundred short rows
    fit = LogisticRegression(regParam=0.0003, maxIter=40, family="multinomial").fit(examples.where("not held"))
    cut = fit.transform(examples.where("held and label > 0")).agg(F.percentile(1 - vector_to_array("probability")[0], F.lit(0.02))).first()[0]
    return LicenseModel(fit, families, min(0.5, cut), templates)


def telling_pairs(templates: list) -> dict[str, list[tuple[int, int]]]:
    """Word pairs, with their places (template, word), of which every text that holds ``TEMPLATE_SHARE`` of a template has one.

    Such a text lacks fewer pairs of the template than are chosen here.
    """
    chosen: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        every = [" ".join(pair) for pair in zip(template.all, template.all[1:])]
        for pair in sorted(template.pairs, key=len, reverse=True)[:int((1 - TEMPLATE_SHARE) * len(template.pairs) + 1e-9) + 1]:
            chosen.setdefault(pair, []).append((number, every.index(pair)))
    return chosen


def passages(texts: DataFrame, templates: list) -> DataFrame:
    """``template, start, end, words, after`` for each place in ``text`` where a template may lie, beside the other columns.

    Only the words from ``start`` on are carried along, not the text.
    """
    telling = telling_pairs(templates)
    place = "array<struct<template: int, word: int>>"
    places = F.create_map(*[x for pair, found in telling.items() for x in (
        F.lit(pair), F.array(*[F.struct(F.lit(t).alias("template"), F.lit(w).alias("word")) for t, w in found]).cast(place))])
    sizes = F.array(*[F.lit(len(t.all)) for t in templates])
    here = F.transform("all", lambda w, i: F.struct(i.alias("at"), F.concat_ws(" ", w, F.get("all", i + 1)).alias("pair")))

    def passage(hit: Column, place: Column) -> Column:
        start, size = F.greatest(F.lit(0), hit["at"] - place["word"]), F.get(sizes, place["template"])
        return F.struct(place["template"].alias("template"), start.alias("start"), (start + size).alias("end"),
                        F.slice("all", start + 1, F.ceil(size * 1.2).cast("int") + 1).alias("words"),
                        F.slice("all", start + 1, F.lit(CLAUSE_WORDS)).alias("after"))

    found = F.flatten(F.transform(F.filter(here, lambda x: x["pair"].isin(*telling)),
                                  lambda hit: F.transform(F.element_at(places, hit["pair"]), lambda place: passage(hit, place))))
    return (texts.withColumn("all", words_of(F.col("text"))).drop("text").withColumn("found", F.explode(found)).drop("all")
            .select("*", "found.*").drop("found"))


def scan_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice found: ``doc_id, word_no, family, probability, template_share, notice``.

    Texts must speak of a licence, permission or redistribution.
    ``word_no`` is the notice's first word, counted from 1; notices do not
    overlap, and of two places for one notice the one that holds more of its
    template counts, then the likelier and the earlier.  A BSD header without
    its clauses is ``BSD``.  Texts without a licence notice, null and empty ones
    give no row; repeated rows give their notices again.
    """
    texts = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
             .where(F.lower("text").rlike(GRANTING)).withColumn("row", F.monotonically_increasing_id()))
    templates = docs.sparkSession.createDataFrame(
        [(i, t.family, t.pairs, *TELLING_APART.get(t.family, ("", "^$"))) for i, t in enumerate(model.templates)],
        "template int, family string, own_pairs array<string>, needs string, lacks string")
    found = with_features(passages(texts, model.templates).dropDuplicates(["row", "template", "start"])).join(F.broadcast(templates), "template")
    found = found.withColumn("template_share", F.size(F.array_intersect("pairs", "own_pairs")) / F.size("own_pairs")).where(
        F.col("template_share") >= TEMPLATE_SHARE)
    # the clauses of a BSD header name its version, so it takes part as each of them
    bsd = F.array(*map(F.lit, ("BSD", "BSD-2-Clause", "BSD-3-Clause")))
    header = (F.col("family") == "BSD") & F.array_contains("own_pairs", "redistribution and")
    telling_words = F.array_join(F.when(header, F.col("after")).otherwise(F.col("words")), " ")
    granted = 1 - vector_to_array("probability")[0]
    judged = model.classifier.transform(found).where(granted >= model.cut).withColumn("told", telling_words)
    number = F.create_map(*[x for i, f in enumerate(model.families) for x in (F.lit(f), F.lit(i + 1))])
    judged = judged.withColumn("probability", F.element_at(vector_to_array("probability"), F.element_at(number, F.col("family"))))
    version = F.when(F.col("told").contains("neither the name"), bsd[2]).when(F.col("told").contains("following disclaimer"), bsd[1]).otherwise(bsd[0])
    judged = judged.where(header | (F.regexp_like("told", F.col("needs")) & ~F.regexp_like("told", F.col("lacks"))))
    judged = judged.withColumn("family", F.when(header, version).otherwise(F.col("family")))
    # places that overlap form an island, in which the best come first and what overlaps a better one goes
    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    notice = F.struct((-F.col("template_share")).alias("rank"), (-F.col("probability")).alias("unlikely"), "start", "end", "family", "probability",
                      "template_share", F.array_join(F.slice("words", F.lit(1), F.col("end") - F.col("start")), " ").alias("notice"))
    islands = (judged.withColumn("opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
               .withColumn("island", F.sum("opens").over(in_order)).groupBy("row", "doc_id", "island").agg(F.sort_array(F.collect_list(notice)).alias("all")))
    apart = lambda a, b: (a["end"] <= b["start"]) | (b["end"] <= a["start"])
    best = F.aggregate("all", F.slice("all", 1, 0), lambda kept, new: F.when(
        F.forall(kept, lambda old: apart(old, new)), F.concat(kept, F.array(new))).otherwise(kept))
    return islands.select("doc_id", F.explode(best).alias("n")).select(
        "doc_id", (F.col("n.start") + 1).alias("word_no"), "n.family", "n.probability", "n.template_share", "n.notice")
