"""The per-symbol price store: headed CSV text, one folder per symbol.

Each stored line keeps the vendor's nine fields as their original text,
then ``stock`` and the 32-bit ``change``, then the ``download_id`` and
``line_no`` it came from.  Folders are ``symbol=<SYMBOL>/``; writing with
dynamic partition overwrite replaces only the symbols being written and
leaves every other symbol's files untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vendor as V

STORE_COLUMNS = (*V.VENDOR_FIELDS, "stock", "change", "download_id", "line_no")
STORE_SCHEMA = ", ".join(
    [f"{c} string" for c in V.VENDOR_FIELDS]
    + ["stock string", "change float", "download_id bigint", "line_no int", "symbol string"])

# Columns of stored rows as the store is read back.
STORED_ROW_SCHEMA = ", ".join(
    ["download_id bigint", "line_no int", "trade_date date"]
    + [f"{c} string" for c in V.VENDOR_FIELDS] + ["stock string", "change float"])

_CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "", "nullValue": ""}


def write_store(enriched: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write enriched rows under ``path/symbol=<stock>/``.

    Rows of one symbol are routed together and ordered by line number, so
    each symbol gets a compact set of files in file order.
    """
    out = (enriched.select(*STORE_COLUMNS).withColumn("symbol", F.col("stock"))
           .repartition("symbol").sortWithinPartitions("symbol", "download_id", "line_no"))
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic").options(**_CSV)
     .partitionBy("symbol").csv(path))


def read_store_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with the enriched columns (typed trade_date added);
    no rows when nothing was ever stored at ``path``."""
    from .panel_store import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_ROW_SCHEMA)
    df = spark.read.schema(STORE_SCHEMA).options(**_CSV).csv(path)
    return df.select("download_id", "line_no", V.parse_date("timestamp").alias("trade_date"),
                     # a stored line has all nine fields, so what reads as null was an empty text
                     *[F.coalesce(c, F.lit("")).alias(c) for c in V.VENDOR_FIELDS], "stock", "change")


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Typed daily bars ``(trade_date, symbol, open, adj_close)`` from a store.

    Reads every ``*.csv`` file below ``path`` as text, whether laid out flat
    (``<SYMBOL>.csv``) or one folder per symbol, drops header lines wherever
    they occur and takes fields 0, 9, 1 and 5.  Repeated lines stay repeated.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
             .text(path).select(V.strip_cr("value").alias("line")))
    f = V.fields("line")
    return (lines.where(~F.col("line").contains("timestamp") & ~V.is_blank("line"))
            .select(V.parse_date(V.field(f, 0)).alias("trade_date"),
                    V.field(f, 9).alias("symbol"),
                    V.parse_double(V.field(f, 1)).alias("open"),
                    V.parse_double(V.field(f, 5)).alias("adj_close")))
