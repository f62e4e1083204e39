"""Source comparisons, growth summaries and the streams that watch downloads.  All rows built here are made up."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from marketlens.operators.bars import BAR_COLUMNS, PANEL_SCHEMA
from marketlens.streaming import landing_match, ticker_watch

DAY = dt.datetime(2020, 1, 1)


def day(n: float) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def test_merged_summaries_of_many_values(spark):
    from marketlens.operators.change_summaries import span_percentiles, monthly_summaries

    rows = spark.range(300_000).select(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 366).cast("int")).alias("trade_date"),
                                       F.lit(1.0).alias("open"), ((F.col("id") * 7919 % 300_007) / 300_007).alias("adj_close"))
    for r in span_percentiles(monthly_summaries(rows)).collect():  # the values are spread evenly from 0 to 1
        assert [r.p99, r.p75, r.p50, r.p25] == pytest.approx([0.99, 0.75, 0.5, 0.25], abs=0.01)


def land(rows, path, schema, spark, parts: int) -> None:
    """Write rows as ``parts`` files that a stream takes in this order."""
    size = -(-len(rows) // parts)
    os.makedirs(path, exist_ok=True)
    first = len(os.listdir(path))
    for i in range(parts):
        target = f"{path}/{first + i:03d}.parquet"
        spark.createDataFrame(rows[i * size:(i + 1) * size], schema).toPandas().to_parquet(
            target, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(target, (1_600_000_000 + 10 * (first + i),) * 2)


@pytest.mark.parametrize("parts", [1, 3])
def test_ticker_watch_over_batches_and_restarts(spark, tmp_path, parts):
    log = "symbol string, requested_at timestamp, status string"
    tickers = spark.createDataFrame([("A", True), ("B", True), ("C", True), ("D", False)], "symbol string, tracked boolean")
    requests = [(" a", day(0), "ok"), ("x", day(1), "ok"), ("B", day(200), "ok"), ("B", day(300), "error"), ("A", day(365), "ok"), ("A", day(365), "ok"),
                ("B", day(600), "ok"), ("x", day(700), "empty"), ("A", day(731), "ok"), ("x", day(965), "error")]
    source, state, checkpoint = (str(tmp_path / x) for x in ("log", "state", "checkpoint"))
    for half in (requests[:5], requests[5:]):  # each run goes on where the one before stopped
        land(half, source, log, spark, parts)
        ticker_watch.start_ticker_watch(spark, source, lambda: tickers, state, checkpoint).awaitTermination()
    found = sorted((r.symbol, r.silent_since, r.alert_at) for r in ticker_watch.read_alerts(spark, state).collect())
    assert found == [("A", day(365), day(730)), ("B", day(200), day(565)), ("B", day(600), day(965)), ("C", day(0), day(365))]
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{state}/alerts"))
    ticker_watch.apply_requests(spark, spark.createDataFrame(requests[-1:] if parts == 3 else requests[5:], log), last, tickers, state)
    assert sorted((r.symbol, r.silent_since, r.alert_at) for r in ticker_watch.read_alerts(spark, state).collect()) == found


def test_reports_are_withdrawn_when_the_other_side_arrives(spark, tmp_path):
    lines = "download_id long, line_no int, landed_at timestamp"
    log = "download_id long, status string, requested_at timestamp"
    state = str(tmp_path)
    report = lambda: sorted((r.download_id, r.missing, r.status, r.lines, r.waiting_since) for r in landing_match.read_unmatched(spark, state).collect())
    take_lines = lambda rows, n: landing_match.add_lines(spark, spark.createDataFrame(rows, lines), n, state)
    take_log = lambda rows, n: landing_match.add_requests(spark.createDataFrame(rows, log), n, state)
    assert report() == []
    take_lines([(1, 1, day(2)), (1, 2, day(2)), (2, 1, day(2))], 0)
    take_lines([(1, 2, day(2)), (1, 3, day(3))], 1)  # a part of the file again, and the rest
    assert report() == [(1, "request", None, 3, day(2)), (2, "request", None, 1, day(2))]
    take_log([(1, "ok", day(1)), (3, "error", day(1))], 0)
    take_log([(1, "ok", day(1)), (3, "error", day(1))], 0)  # the batch runs again
    assert report() == [(2, "request", None, 1, day(2)), (3, "lines", "error", 0, day(1))]
    take_lines([(3, 1, day(9)), (1, 4, day(9))], 2)
    assert report() == [(2, "request", None, 1, day(2))]
