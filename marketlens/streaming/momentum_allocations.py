"""Maintain the momentum allocations while bars stream in.

Per micro-batch:

1. the batch is upserted into the current bar panel;
2. the batch's trade dates are added to a small calendar table, and the
   signal dates it can change are recomputed from the panel: every
   date with a new or restated bar (its gainers changed) and the calendar
   date just before it (a new date changes that day's trade date);
3. the recomputed allocations of those signal dates, plus one marker row
   per signal date, are written as version ``batch_id`` of a log table.

Readers take, per signal date, the rows of its newest version, and keep the
signal dates of the N newest calendar dates.  The log is append-only per
version folder, so a replayed batch rewrites exactly its own folder, and a
restated bar revises earlier signal dates without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import backtest as BT
from ..operators import calendar as C
from ..operators.bars import PANEL_SCHEMA
from ..session import scratch_path
from ..sources.panel_store import read_or_empty
from ..sources.tables import table_path
from .bar_upserts import upsert_bars
from .common import parquet_stream, run_until_caught_up

BUDGET = 35.0
WINDOW = 1000


def _dates_path(log_path: str) -> str:
    return log_path.rstrip("/") + "_dates"


def record_dates(dates_path: str, touched: DataFrame, batch_id: int) -> None:
    """Add a batch's trade dates to the calendar table (one folder per batch).

    The calendar is then read from this small table (at most one row per
    date and batch) instead of scanning the whole panel each batch.
    """
    (touched.select("trade_date").distinct().withColumn("batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
     .parquet(dates_path))


def stream_calendar(spark: SparkSession, dates_path: str) -> DataFrame:
    return C.trading_calendar(read_or_empty(spark, dates_path, "trade_date date, batch int").select("trade_date"))


def recompute_signal_dates(spark: SparkSession, panel_path: str, log_path: str, touched: DataFrame,
                           batch_id: int, daily_budget: float) -> None:
    """Write version ``batch_id`` of the allocations of the touched dates."""
    cal = stream_calendar(spark, _dates_path(log_path))
    pairs = C.trading_day_pairs(cal, "next_day")
    touched = F.broadcast(touched.select("trade_date").distinct())
    before = (pairs.join(touched.withColumnRenamed("trade_date", "t"), pairs.trade_date == F.col("t"), "left_semi")
              .select(F.col("signal_date").alias("trade_date")))
    signals = F.broadcast(touched.unionByName(before).distinct().withColumnRenamed("trade_date", "signal_date"))
    sig_pairs = pairs.join(signals, "signal_date", "left_semi")
    # the signal dates' months, a few names, prune the panel's partitions
    months = [r[0] for r in signals.select(F.date_format("signal_date", "yyyy-MM")).distinct().collect()]
    prices = (read_or_empty(spark, panel_path, PANEL_SCHEMA).where(F.col("trade_month").isin(months))
              .join(signals.withColumnRenamed("signal_date", "trade_date"), "trade_date", "left_semi")
              .select("symbol", "trade_date", "open", "adj_close"))
    alloc = BT.gainer_allocations(prices, sig_pairs, daily_budget).select(
        "signal_date", "symbol", "trade_date", "amount")
    markers = signals.select("signal_date", F.lit(None).cast("string").alias("symbol"),
                             F.lit(None).cast("date").alias("trade_date"), F.lit(None).cast("double").alias("amount"))
    (alloc.unionByName(markers).withColumn("version", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version").parquet(log_path))


def read_allocations(spark: SparkSession, panel_path: str, log_path: str, trading_window: int = WINDOW) -> DataFrame:
    """Current allocations: the newest version per signal date, in the window."""
    log = read_or_empty(spark, log_path, "signal_date date, symbol string, trade_date date, amount double, version int")
    newest = log.groupBy("signal_date").agg(F.max("version").alias("version"))
    cal = stream_calendar(spark, _dates_path(log_path))
    window = F.broadcast(C.latest_dates(cal, trading_window).withColumnRenamed("trade_date", "signal_date"))
    return (log.join(F.broadcast(newest), ["signal_date", "version"], "left_semi")
            .where(F.col("symbol").isNotNull())
            .join(window, "signal_date", "left_semi")
            .select("signal_date", "symbol", "trade_date", "amount"))


def start_momentum_allocations(spark: SparkSession, source_path: str, panel_path: str, log_path: str,
                               checkpoint_path: str, daily_budget: float = BUDGET,
                               max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_bars(spark, panel_path, batch)
        record_dates(_dates_path(log_path), batch.select("trade_date"), batch_id)
        recompute_signal_dates(spark, panel_path, log_path, batch.select("trade_date"), batch_id, daily_budget)

    writer = (parquet_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(process).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_momentum_allocations(spark: SparkSession, tables_dir: str, work_path: str | None = None,
                                daily_budget: float = BUDGET, trading_window: int = WINDOW) -> DataFrame:
    """Stream the bar table through the allocation maintainer; return the result."""
    base = work_path or scratch_path(spark, "momentum_stream")
    panel, log = f"{base}/panel", f"{base}/allocations"
    run_until_caught_up(start_momentum_allocations(spark, table_path(tables_dir, "daily_bars"), panel, log,
                                                   f"{base}/checkpoint", daily_budget, max_files_per_trigger=None))
    return read_allocations(spark, panel, log, trading_window)
