"""Work that must not grow faster than the tables: what is read, kept in memory or repeated.

All bars and vendor lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators import bars as B
from marketlens.operators import portfolios as P
from marketlens.operators import vendor as VO
from marketlens.plans import vendor
from marketlens.streaming import bar_upserts, momentum_allocations, vendor_ingest


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job,table", [
    (bar_upserts.stream_bar_upserts, "daily_bars"),
    (momentum_allocations.stream_momentum_allocations, "daily_bars"),
    (vendor_ingest.stream_ingest_vendor_lines, "vendor_lines")], ids=lambda x: getattr(x, "__name__", x))
def test_many_small_files_are_caught_up_in_one_batch(spark, small_dir, tmp_path, job, table):
    tables, work = tmp_path / "tables", tmp_path / "work"
    for name in {table, "downloads"}:
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        rows.repartition(3).write.parquet(str(tables / f"{name}.parquet"))
    assert job(spark, str(tables), str(work)).count() > 0
    assert [x.name for x in (work / "checkpoint" / "commits").iterdir() if x.name.isdigit()] == ["0"]


def test_distinct_values_are_counted_for_repeated_bars_only(spark):
    day, early, late = dt.date(2020, 1, 2), dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3)
    rows = [("AAA", day, 1.0, early), ("AAA", day, 2.0, late), ("AAA", day, 2.0, late), ("BBB", day, 1.0, early),
            (None, day, None, early), (None, day, float("nan"), early)]
    found = B.duplicate_bars(spark.createDataFrame(rows, "symbol string, trade_date date, adj_close double, loaded_at timestamp"))
    assert {tuple(r)[:5] for r in found.collect()} == {("AAA", day, 3, 2, 2), (None, day, 2, 1, 0)}
    assert 0 < plan(found).find("Expand") < plan(found).find("Join LeftSemi")


def test_returns_of_a_few_hundred_symbols_are_sent_once(spark):
    returns = spark.range(300 * 20).select(F.format_string("S%03d", F.col("id") % 300).alias("symbol"),
                                           (F.col("id") / 300).cast("int").alias("day_rank"), F.rand(1).alias("day_return"))
    found = P.return_correlations(returns)
    assert re.search(r"pmod\(xxhash64\(symbol#\d+, 42\), 1\) AS block", plan(found))
    assert found.count() == 300 * 299 / 2


def test_a_line_is_split_once(spark):
    lines = spark.createDataFrame([(1, "AAA.csv", 1, "2020-01-02,1.0,3,x,2,2.5,100,0,1,,\r", dt.datetime(2020, 1, 3))],
                                  "download_id bigint, file_name string, line_no int, line string, landed_at timestamp")
    log = spark.createDataFrame([(1, dt.datetime(2020, 1, 3))], "download_id bigint, requested_at timestamp")
    bars = VO.parse_bars(lines, log)
    assert tuple(bars.first())[5:] == (1.0, 3.0, None, 2.0, 2.5, 100, 0.0, 1.0)
    assert plan(bars).count("split(") == 1


def test_backtests_on_the_store_do_not_parse_its_text_again(spark, small_dir):
    assert "split(" not in plan(vendor.store_momentum_backtest(spark, small_dir))


def test_reports_follow_from_the_backtest_on_the_store(spark, small_dir, tmp_path):
    os.symlink(os.path.join(small_dir, "vendor_lines.parquet"), tmp_path / "vendor_lines.parquet")
    os.symlink(os.path.join(small_dir, "downloads.parquet"), tmp_path / "downloads.parquet")
    (spark.createDataFrame([("a", dt.datetime(2020, 1, 1), 20.0, 300)],
                           "scenario_id string, created_at timestamp, daily_budget double, trading_window int")
     .write.parquet(str(tmp_path / "scenarios.parquet")))
    report = {r.line_no: r.value for r in vendor.vendor_scenario_reports(spark, str(tmp_path)).collect()}
    alone = vendor.store_momentum_backtest(spark, small_dir, 20.0, 300).first()
    assert len(report) == 8 and alone.gross_return > 0
    assert (report[2], report[3]) == pytest.approx((alone.invested, alone.gross_return))
