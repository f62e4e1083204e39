"""Landed files and logged requests matched while both arrive as streams.

Each stream writes what it has seen to a state of its own, one folder per
batch: the requests by id, and for each landed file its id, its first landing
and its line numbers.  Line numbers are kept only while the request is
unknown, since nobody asks for them later.  The report is what only one of the
two states holds; it changes as soon as the other side arrives, in any order
and however late.  A batch that runs again rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import scratch_path
from ..sources.panel_store import read_or_empty
from ..sources.tables import table_path
from .common import parquet_stream, run_until_caught_up

REQUESTS = "download_id bigint, status string, requested_at timestamp, batch bigint"
LANDED = "download_id bigint, landed_at timestamp, line_numbers array<int>, batch bigint"


def add_requests(batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Remember the requests of one batch of the log."""
    (batch.where("download_id is not null").groupBy("download_id")
     .agg(F.max("status").alias("status"), F.min("requested_at").alias("requested_at"))
     .write.mode("overwrite").parquet(f"{state_path}/requests/batch={batch_id}"))


def add_lines(spark: SparkSession, batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Remember which files one batch of landed lines belongs to; a file's lines bound a row."""
    known = read_or_empty(spark, f"{state_path}/requests", REQUESTS).select("download_id").distinct().withColumn("known", F.lit(True))
    lines = batch.where("download_id is not null").join(known, "download_id", "left")
    (lines.groupBy("download_id").agg(F.min("landed_at").alias("landed_at"),
                                      F.collect_set(F.when(F.col("known").isNull(), F.col("line_no"))).alias("line_numbers"))
     .write.mode("overwrite").parquet(f"{state_path}/landed/batch={batch_id}"))


def read_unmatched(spark: SparkSession, state_path: str) -> DataFrame:
    """Ids that so far only the log (``missing`` is ``lines``) or only the landed files hold (``request``)."""
    requests = read_or_empty(spark, f"{state_path}/requests", REQUESTS)
    landed = read_or_empty(spark, f"{state_path}/landed", LANDED)
    waiting = (requests.join(landed, "download_id", "left_anti").groupBy("download_id")
               .agg(F.max("status").alias("status"), F.min("requested_at").alias("waiting_since"))
               .select("download_id", F.lit("lines").alias("missing"), "status", F.lit(0).cast("bigint").alias("lines"), "waiting_since"))
    numbers = F.array_distinct(F.flatten(F.collect_list("line_numbers")))
    orphans = (landed.join(requests, "download_id", "left_anti").groupBy("download_id")
               .agg(F.size(numbers).cast("bigint").alias("lines"), F.min("landed_at").alias("waiting_since"))
               .select("download_id", F.lit("request").alias("missing"), F.lit(None).cast("string").alias("status"), "lines", "waiting_since"))
    return waiting.unionByName(orphans)


def start_landing_match(spark: SparkSession, lines_path: str, log_path: str, state_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start both streams; either may run ahead of the other."""
    takers = {"landed": (lines_path, lambda batch, batch_id: add_lines(spark, batch, batch_id, state_path)),
              "requests": (log_path, lambda batch, batch_id: add_requests(batch, batch_id, state_path))}
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return [parquet_stream(spark, path, max_files_per_trigger).writeStream.foreachBatch(take)
            .option("checkpointLocation", f"{checkpoint_path}/{name}").trigger(**trigger).start() for name, (path, take) in takers.items()]


def unmatched_landing_stream(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Stream landed lines and the download log; return requests without lines and lines without a request."""
    base = work_path or scratch_path(spark, "landing_match")
    for query in start_landing_match(spark, table_path(tables_dir, "vendor_lines"), table_path(tables_dir, "downloads"),
                                     f"{base}/state", f"{base}/checkpoint", max_files_per_trigger=None):
        run_until_caught_up(query)
    return read_unmatched(spark, f"{base}/state")


UNMATCHED_LANDING_STREAM_SQL = """
SELECT download_id, 'lines' AS missing, max(status) AS status, 0 AS lines, min(requested_at) AS waiting_since
FROM downloads WHERE download_id NOT IN (SELECT download_id FROM vendor_lines WHERE download_id IS NOT NULL) GROUP BY download_id
UNION ALL
SELECT download_id, 'request', NULL, count(DISTINCT line_no), min(landed_at)
FROM vendor_lines WHERE download_id NOT IN (SELECT download_id FROM downloads WHERE download_id IS NOT NULL) GROUP BY download_id
"""
