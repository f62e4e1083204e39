"""Exact duplicates: equal texts, white space aside, found by content hash and confirmed byte by byte.

Texts are grouped by a 128-bit hash together with the text itself, so two
texts that merely share the hash stay apart.  Copies are combined before the
shuffle: however many rows hold a text, each task sends it once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import WHITE_SPACE


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the rows of equal text and ``kept``
    marks the row that bears it.  A null text equals an empty one.  A null id
    never stays while a row with an id has the same text.  Repeated rows (same
    id, same text) each count in ``group_size`` and get the same answer.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
            .select("doc_id", "body", F.unhex(F.md5("body")).alias("hash"),
                    F.sha2("body", 256).alias("text_sha256")))
    copies = (rows.groupBy("hash", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                   F.max("text_sha256").alias("text_sha256"))
              .where("group_size > 1")
              .select("hash", "text_sha256", "keep_id", "group_size"))
    return (rows.select("doc_id", "hash", "text_sha256")
            .join(copies, ["hash", "text_sha256"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row for each text: that of the smallest id, all columns as they are.

    Of repeated rows (same id, same text) one stays.
    """
    body = normalised(docs[text_col])
    order = F.struct(docs[id_col].isNull(), docs[id_col])
    first = F.min_by(F.struct(*[docs[c] for c in docs.columns]), order)
    return docs.groupBy(F.md5(body), body).agg(first.alias("row")).select("row.*")
