"""Jobs over the tables of a folder, each ``job(spark, tables_dir)``.

They apply the operators of this package to whole tables and reduce texts to
digests where a result names them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

from . import (exact_dedup, fingerprints, language_id, license_scan, minhash, mixing, ngram_join, ranked_search,
               sentencepiece_codec, substring_dedup, toxicity, url_filter)

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
             url_filter.Rule("block", "net", "/fr/")]


def part_of_id(parts: int, id_col: str = "doc_id"):
    """A stable split of rows by id, for keeping some out of training; rows without an id are in part 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts, F.lit(0))


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model of ``folder``, by default the one that TOKENIZER_DIR names."""
    return sentencepiece_codec.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near a document's fingerprint stays when its last third is overwritten with the next document's start."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.add_fingerprints(docs.withColumn("body", F.col("text")), {"body": "own"})
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    edited = fingerprints.with_next(own, ids=docs).select(
        "doc_id", length.cast("long").alias("n_chars"), "own", F.col("next.own").alias("following"),
        F.concat(F.substring(F.col("text"), F.lit(1), length - third), F.substring(F.col("next.text"), F.lit(1), third)).alias("edited"))
    edited = edited.withColumn("edited_sha256", F.sha2("edited", 256))
    return fingerprints.add_fingerprints(edited, {"edited": "changed"}).select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint_hex(F.col("own")).alias("fingerprint"),
        fingerprints.fingerprint_hex(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "extra")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (part_of_id(3) == 1).alias("held_out"))
    return language_id.identify_languages(docs, language_id.learn_languages(docs.where("not held_out")), ("doc_id", "held_out"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return ngram_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"), license_scan.learn_licenses(spark))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages a crawl may keep by their address."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they give back."""
    model = tokenizer_model()
    encoded = sentencepiece_codec.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    listed = F.to_json("token_ids")
    digests = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                             F.sha2(F.substring(listed, F.lit(2), F.length(listed) - 2), 256).alias("ids_sha256"), "token_ids")
    return sentencepiece_codec.decode_documents(digests, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (part_of_id(5) == 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(part_of_id(5) != 0)
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model, ("doc_id", "held_out")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of 13 words that an earlier document has."""
    return substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find where its text has leaked to."""
    return ranked_search.search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def sketched_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of five words, found by MinHash."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), n=5, percent=85)
