"""Landed vendor files on storage as a table of text lines.

A landing folder holds one ``<SYMBOL>.csv`` per vendor response.  Reading
it yields the same shape as the ``vendor_lines`` table, so every ingest
operator runs on either:

    download_id  bigint     stable id of the file (a hash of its path)
    file_name    string     ``<SYMBOL>.csv``
    line_no      int        1-based position of the line in its file
    line         string     the line without its newline
    landed_at    timestamp  the file's modification time

Each file is read whole and split, so line numbers follow file order; one
vendor file holds at most one symbol's full history, which bounds a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vendor import normalize_symbol


def read_vendor_files(spark: SparkSession, path: str, symbols=None) -> DataFrame:
    """Lines of every ``*.csv`` below ``path``; only ``symbols`` when given.

    ``symbols`` is a list, or a table with the symbols in its first column.
    They compare case-insensitively after trimming, as requested names are
    sometimes lower case.
    """
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .text(path, wholetext=True)
             .select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("landed_at")))
    symbol = normalize_symbol(F.regexp_replace("file_name", r"\.csv$", ""))
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(normalize_symbol(symbols.columns[0]).alias("wanted"))
        files = files.join(wanted, symbol == F.col("wanted"), "left_semi")
    elif symbols is not None:
        files = files.where(symbol.isin([s.strip().upper() for s in symbols]))
    # split on newlines; a final newline does not start another line
    body = F.regexp_replace("value", "\n$", "")
    return (files.select(F.xxhash64("file_path").alias("download_id"), "file_name", "landed_at",
                         F.posexplode(F.split(body, "\n")).alias("pos", "line"))
            .where(~((F.col("pos") == 0) & (F.col("line") == "") & (F.length(body) == 0)))
            .select("download_id", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line",
                    "landed_at"))
