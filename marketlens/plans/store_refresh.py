"""Incremental refresh of the per-symbol store, run after run.

Each run applies the downloads that landed since the previous run.  Per
stock the store must hold the rows of the download with the latest request
(ties to the larger id) among those giving any enriched row, so a request
landing late never replaces newer data.

State kept next to the store, a folder for each run and nothing overwritten:

* ``winners/run=N`` - the downloads that run N put into the store;
* ``applied/run=N`` - the downloads it processed, written last.

A run that stopped before ``applied`` was complete never happened for the next
one, which takes the same number and does the work again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import vendor as VO
from ..session import checkpoint_root, scratch_path
from ..sources import tables as T
from ..sources.panel_store import read_or_empty
from ..sources.symbol_store import read_store_rows, write_store

RUNS = 4


def refresh_increment(spark: SparkSession, lines: DataFrame, downloads: DataFrame, store_path: str,
                      state_path: str, landed_until) -> None:
    """Apply every download landed at or before ``landed_until`` not yet applied."""
    checkpoint_root(spark)
    applied = read_or_empty(spark, f"{state_path}/applied", "download_id bigint, run int")
    run = (applied.agg(F.max("run")).first()[0] or 0) + 1
    fresh = (downloads.where(F.col("landed_at").isNotNull() & (F.col("landed_at") <= F.lit(landed_until)))
             .join(applied, "download_id", "left_anti")).checkpoint(eager=True)
    since = fresh.agg(F.min("landed_at")).first()[0]
    if since is None:
        return
    # A file's lines land with it: the bound on landing time reaches the scan, so older files are not read.
    new_lines = lines.where(F.col("landed_at") >= F.lit(since)).join(fresh.select("download_id"), "download_id", "left_semi")
    enriched = VO.enrich(VO.classify_lines(new_lines, fresh))
    held = (read_or_empty(spark, f"{state_path}/winners", "stock string, download_id bigint, requested_at timestamp, run int")
            .where(F.col("run") < run).groupBy("stock").agg(F.max(F.struct("requested_at", "download_id")).alias("held")))
    winners = (VO.choose_store_downloads(enriched).join(held, "stock", "left")
               .where(F.col("held").isNull() | (F.struct("requested_at", "download_id") > F.col("held")))
               .select("stock", "download_id", "requested_at")).checkpoint(eager=True)
    write_store(enriched.join(winners.select("stock", "download_id"), ["stock", "download_id"], "left_semi"), store_path)
    winners.write.mode("overwrite").parquet(f"{state_path}/winners/run={run}")
    fresh.select("download_id").write.mode("overwrite").parquet(f"{state_path}/applied/run={run}")


def landing_cutoffs(downloads: DataFrame, runs: int) -> list:
    """``runs`` cut points spreading the landed downloads over the runs."""
    secs = downloads.where(F.col("landed_at").isNotNull()).select(F.unix_micros("landed_at").alias("t"))
    qs = secs.approxQuantile("t", [(i + 1) / runs for i in range(runs)], 0.001)
    top = secs.agg(F.max("t")).first()[0]
    points = sorted(set(int(q) for q in qs[:-1])) + ([int(top)] if top is not None else [])
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [epoch + dt.timedelta(microseconds=p) for p in points]


def incremental_store_refresh(spark: SparkSession, tables_dir: str, runs: int = RUNS,
                              store_path: str | None = None) -> DataFrame:
    """Refresh the store in ``runs`` runs over landing time; returns its rows."""
    base = scratch_path(spark, "incremental_store")
    store = store_path or f"{base}/store"
    state = f"{base}/state"
    downloads = T.downloads(spark, tables_dir)
    lines = T.vendor_lines(spark, tables_dir)
    for cutoff in landing_cutoffs(downloads, runs):
        refresh_increment(spark, lines, downloads, store, state, cutoff)
    return read_store_rows(spark, store)
