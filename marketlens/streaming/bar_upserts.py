"""Keep the current bar panel up to date from a stream of bar loads.

Each micro-batch is upserted into the panel table (latest ``loaded_at`` per
(symbol, trade_date) wins, partitions by trade month).  The stream's
checkpoint records which files were processed; the upsert is idempotent,
so a batch replayed after a failure neither loses nor doubles rows, and no
row is ever dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.bars import BAR_COLUMNS, KEY, PANEL_SCHEMA, trade_month
from ..session import scratch_path
from ..sources.panel_store import read_or_empty, upsert_latest
from ..sources.tables import table_path
from .common import parquet_stream, run_until_caught_up


def upsert_bars(spark: SparkSession, panel_path: str, batch: DataFrame) -> None:
    """Merge one batch of bar loads into the panel table."""
    upsert_latest(spark, panel_path, batch.select(*BAR_COLUMNS), key_cols=KEY, version_col="loaded_at",
                  partition_col="trade_month", partition=trade_month())


def start_bar_upserts(spark: SparkSession, source_path: str, panel_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from parquet loads landing under ``source_path``."""
    stream = parquet_stream(spark, source_path, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda batch, _id: upsert_bars(spark, panel_path, batch))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    return read_or_empty(spark, panel_path, PANEL_SCHEMA).select(*BAR_COLUMNS)


def stream_bar_upserts(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Stream the bar table into an upserted panel and return the panel."""
    base = work_path or scratch_path(spark, "bar_upserts")
    panel = f"{base}/panel"
    run_until_caught_up(start_bar_upserts(spark, table_path(tables_dir, "daily_bars"), panel, f"{base}/checkpoint",
                                           max_files_per_trigger=None))
    return read_panel(spark, panel)
