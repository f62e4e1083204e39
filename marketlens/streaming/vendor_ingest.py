"""Ingest landed vendor lines continuously and keep the symbol store current.

State next to the store, one folder per micro-batch, so that a replayed batch
rewrites only its own:

* ``lines/``      - enriched lines of downloads that could be a stock's latest;
* ``candidates/`` - one row per (stock, download) among them;
* ``waiting/``    - landed lines whose download is not in the log yet.

Each batch reads the download log anew and takes up the waiting lines whose
download has appeared since.  The stocks it touches choose their download
again (latest request wins, not latest landing), and only the batches that
hold lines of the chosen downloads are read back to write those stocks' part
of the store.  A download that a later request has already replaced can never
return, so its lines are not kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import vendor as VO
from ..session import checkpoint_root, scratch_path
from ..sources.panel_store import read_or_empty
from ..sources.symbol_store import read_store_rows, write_store
from ..sources.tables import read_table, table_path
from .common import parquet_stream, run_until_caught_up

CANDIDATES = "stock string, download_id bigint, requested_at timestamp, batch bigint"


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, downloads: DataFrame,
                state_path: str, store_path: str) -> None:
    """Take one batch of landed lines into the store, with the log as it is now."""
    checkpoint_root(spark)
    lines_path, cand_path, waiting_path = (f"{state_path}/{x}" for x in ("lines", "candidates", "waiting"))
    waiting = read_or_empty(spark, f"{waiting_path}/batch={batch_id - 1}", batch.schema)
    landed = batch.unionByName(waiting).checkpoint(eager=True)
    log = downloads.checkpoint(eager=True)
    landed.join(log, "download_id", "left_anti").select(*batch.columns).write.mode("overwrite").parquet(
        f"{waiting_path}/batch={batch_id}")
    enriched = VO.enrich(VO.classify_lines(landed.join(log, "download_id", "left_semi"), log)).checkpoint(eager=True)
    earlier = read_or_empty(spark, cand_path, CANDIDATES).where(F.col("batch") < batch_id)
    fresh = enriched.select("stock", "download_id", "requested_at").distinct().withColumn("batch", F.lit(batch_id).cast("bigint"))
    touched = earlier.join(fresh.select("stock").distinct(), "stock", "left_semi").unionByName(fresh)
    winners = touched.join(VO.choose_store_downloads(touched).select("stock", "download_id"),
                           ["stock", "download_id"], "left_semi").checkpoint(eager=True)
    current = winners.select("stock", "download_id").distinct()
    enriched.join(current, ["stock", "download_id"], "left_semi").write.mode("overwrite").parquet(f"{lines_path}/batch={batch_id}")
    fresh.join(current, ["stock", "download_id"], "left_semi").drop("batch").write.mode("overwrite").parquet(
        f"{cand_path}/batch={batch_id}")
    batches = [r.batch for r in winners.select("batch").distinct().collect()]
    if batches:
        schema = enriched.withColumn("batch", F.lit(batch_id).cast("bigint")).schema
        rows = (spark.read.schema(schema).parquet(lines_path).where(F.col("batch").isin(batches))
                .join(current, ["stock", "download_id"], "left_semi").drop("batch").dropDuplicates(["download_id", "line_no"]))
        write_store(rows, store_path)


def start_vendor_ingest(spark: SparkSession, source_path: str, read_log: Callable[[], DataFrame], state_path: str,
                        store_path: str, checkpoint_path: str, max_files_per_trigger: int | None = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest; ``read_log`` gives the download log and is called for every batch."""
    writer = (parquet_stream(spark, source_path, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, read_log(), state_path, store_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_vendor_lines(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Stream the landed lines into the store; return the stored rows."""
    base = work_path or scratch_path(spark, "vendor_stream")
    store = f"{base}/store"
    run_until_caught_up(start_vendor_ingest(spark, table_path(tables_dir, "vendor_lines"),
                                            lambda: read_table(spark, tables_dir, "downloads"),
                                            f"{base}/state", store, f"{base}/checkpoint", max_files_per_trigger=None))
    return read_store_rows(spark, store)
