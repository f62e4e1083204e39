"""Alerts for tracked tickers that have gone without a good download for too long.

The download log arrives as a stream in the order of its requests.  Each
ticker has one open watch, which starts at its latest good download, or at the
first request of all while it has none.  A batch closes the watches that its
good downloads end, moves time on to its latest request, and raises an alert
for each watch that has run out by then.

The state has one folder per batch: the open watches, the span of requests
seen, and the alerts.  A batch reads the state of the one before and writes
only its own, so a batch that runs again after a stop gives the same alerts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.vendor import normalize_symbol
from ..session import scratch_path
from ..sources.panel_store import read_or_empty
from ..sources.tables import read_table, table_path
from .common import parquet_stream, run_until_caught_up

SILENCE_DAYS = 365
WATCHES = "key string, since timestamp, alerted boolean"
SPAN = "first timestamp, last timestamp"
ALERTS = "symbol string, silent_since timestamp, alert_at timestamp"


def apply_requests(spark: SparkSession, batch: DataFrame, batch_id: int, tickers: DataFrame, state_path: str,
                   days: int = SILENCE_DAYS) -> None:
    """Take one batch of the download log into the watches and write the alerts that fall due."""
    before, now = (f"{state_path}/{{}}/batch={n}" for n in (batch_id - 1, batch_id))
    requests = batch.select(normalize_symbol("symbol").alias("key"), "requested_at", "status").where("requested_at is not null")
    span = read_or_empty(spark, before.format("span"), SPAN).unionByName(
        requests.select(F.col("requested_at").alias("first"), F.col("requested_at").alias("last")))
    span.agg(F.min("first").alias("first"), F.max("last").alias("last")).write.mode("overwrite").parquet(now.format("span"))
    seen = spark.read.schema(SPAN).parquet(now.format("span"))
    old = read_or_empty(spark, before.format("watches"), WATCHES)
    tracked = tickers.where("tracked and symbol is not null").select(normalize_symbol("symbol").alias("key"), "symbol").distinct()
    first = tracked.select("key").join(old, "key", "left_anti").select("key", seen.select("first").scalar().alias("since"), F.lit(False).alias("alerted"))
    good = requests.where("status = 'ok'").select("key", F.col("requested_at").alias("since"), F.lit(False).alias("alerted"))
    starts = old.unionByName(first).unionByName(good).groupBy("key", "since").agg(F.max("alerted").alias("alerted")).where("since is not null")
    due = F.col("since") + F.make_dt_interval(F.lit(days))
    silent = (due <= seen.select("last").scalar()) & F.coalesce(F.col("next") > due, F.lit(True))
    watches = (starts.withColumn("next", F.lead("since").over(Window.partitionBy("key").orderBy("since")))
               .withColumn("raised", silent & ~F.col("alerted")))
    watches.where("raised").join(tracked, "key").select("symbol", F.col("since").alias("silent_since"), due.alias("alert_at")).write.mode(
        "overwrite").parquet(now.format("alerts"))
    watches.where("next is null").select("key", "since", (F.col("alerted") | F.col("raised")).alias("alerted")).write.mode(
        "overwrite").parquet(now.format("watches"))


def start_ticker_watch(spark: SparkSession, source_path: str, read_tickers: Callable[[], DataFrame], state_path: str,
                       checkpoint_path: str, max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start watching the log; ``read_tickers`` gives the ticker table and is called for every batch."""
    writer = (parquet_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: apply_requests(spark, batch, batch_id, read_tickers(), state_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """All alerts raised so far."""
    return read_or_empty(spark, f"{state_path}/alerts", ALERTS + ", batch bigint").drop("batch")


def silent_ticker_alerts(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Stream the download log and return the alerts for tickers without a good download for a year."""
    base = work_path or scratch_path(spark, "ticker_watch")
    run_until_caught_up(start_ticker_watch(spark, table_path(tables_dir, "downloads"), lambda: read_table(spark, tables_dir, "tickers"),
                                           f"{base}/state", f"{base}/checkpoint", max_files_per_trigger=None))
    return read_alerts(spark, f"{base}/state")


SILENT_TICKER_ALERTS_SQL = f"""
WITH span AS (SELECT min(requested_at) AS first, max(requested_at) AS last FROM downloads),
tracked AS (SELECT DISTINCT symbol FROM tickers WHERE tracked),
starts AS (
  SELECT symbol, first AS since FROM tracked, span WHERE first IS NOT NULL
  UNION
  SELECT t.symbol, d.requested_at FROM tracked t JOIN downloads d ON upper(trim(d.symbol)) = upper(trim(t.symbol)) WHERE d.status = 'ok'
),
watches AS (
  SELECT symbol, since, since + INTERVAL {SILENCE_DAYS * 24} HOUR AS due, lead(since) OVER (PARTITION BY symbol ORDER BY since) AS next FROM starts
)
SELECT symbol, since AS silent_since, due AS alert_at FROM watches, span WHERE due <= last AND (next IS NULL OR next > due)
"""
