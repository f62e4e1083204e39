"""URL filtering: explicit rules first, gradient-boosted trees on lexical features for the rest.

The trees learn from URLs that carry a label, by default those that a rule
decides.  Features are plain column expressions and Spark ML trains and
applies the trees inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_URLS = 200_000
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_rate", "section_rate")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path that starts with ``/``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null; rules are few and live in the plan."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # later, longer rules overrule
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url, host, path``) with numbers that describe the address."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.lit(1), F.length(url))
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    return (urls
            .withColumn("length", F.length(url).cast("double"))
            .withColumn("depth", F.size(F.split("path", "/")).cast("double"))
            .withColumn("digits", F.length(F.regexp_replace(url, r"[^0-9]", "")) / size)
            .withColumn("entropy", F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0),
                                               lambda sum_, c: sum_ - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)))
            .withColumn("parameters", F.length(F.regexp_replace(url, r"[^=]", "")).cast("double"))
            .withColumn("labels", F.size(F.split("host", r"\.")).cast("double"))
            .withColumn("hyphens", F.length(F.regexp_replace("host", r"[^-]", "")).cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumn("section", F.coalesce(F.get(F.split("path", "/"), F.lit(1)), F.lit(""))))


def judge_urls(pages: DataFrame, rules: list[Rule], labels: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url", sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict, block_probability``.

    ``labels`` (``url``, ``verdict`` allow or block) trains the trees; without
    it, the URLs that rules decide do.  About ``sample_urls`` of them are used
    at most, chosen by a hash of the URL.  If they know one verdict only, every
    other URL gets it; without any, ``allow``.  Null and malformed URLs have an
    empty host and path and are judged by the trees like others.
    """
    urls = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
            .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    known = (urls.where("found is not null").select("url", "host", "path", F.col("found.verdict").alias("verdict"))
             if labels is None else
             labels.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "verdict"))
    known = known.withColumn("label", (F.col("verdict") == "block").cast("double"))
    parts = max(1, -(-known.count() // sample_urls))
    sample = lexical_features(known.where(F.pmod(F.xxhash64("url"), F.lit(parts)) == 0))
    blocked, total = sample.agg(F.sum("label"), F.count("label")).first()
    if not total or blocked in (0, total):
        verdict = F.lit("block" if total and blocked else "allow")
        return urls.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", verdict).alias("verdict"),
                           F.lit(blocked / total if total else 0.0).alias("block_probability"))
    # How often a host suffix or a first path part is blocked, drawn towards the overall rate while it is rare.
    rates = {part: sample.groupBy(part).agg(((F.sum("label") + 5 * blocked / total) / (F.count("label") + 5)).alias(f"{part}_rate"))
             for part in ("suffix", "section")}

    def vectors(rows: DataFrame) -> DataFrame:
        for part, table in rates.items():
            rows = rows.join(table, part, "left").fillna(blocked / total, [f"{part}_rate"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=7, checkpointInterval=-1).fit(vectors(sample).select("features", "label"))
    judged = trees.transform(vectors(lexical_features(urls)))
    return judged.select("page_id", "host", "path", "found.rule",
                         F.coalesce("found.verdict", F.when(F.col("prediction") > 0, "block").otherwise("allow")).alias("verdict"),
                         F.element_at(vector_to_array("probability"), 2).alias("block_probability"))
