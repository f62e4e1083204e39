"""Jobs that write, resume or stream, checked against their batch results."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from conftest import rows_match

from marketlens.plans import backtests, bars, bootstrap, store_refresh, vendor
from marketlens.streaming import bar_upserts, momentum_allocations, vendor_ingest


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _land_in_batches(spark, src_table, out_dir, order_col, pieces):
    """Copy a table into ``pieces`` parquet files landing in ``order_col`` order."""
    df = spark.read.parquet(src_table)
    cuts = df.select(F.unix_micros(order_col).alias("t")).approxQuantile(
        "t", [(i + 1) / pieces for i in range(pieces - 1)], 0.0)
    edges = [None, *cuts, None]
    paths = []
    for i in range(pieces):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.unix_micros(order_col) > edges[i]
        if edges[i + 1] is not None:
            cond &= F.unix_micros(order_col) <= edges[i + 1]
        part = os.path.join(out_dir, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        paths.append((os.path.join(part, src), os.path.join(out_dir, f"load{i}.parquet")))
    return paths


def test_approx_percentiles_within_rank_error(spark, small_dir):
    draws = [(r.value, r.weight) for r in bootstrap.bootstrap_draws(spark, small_dir).collect()]
    n = sum(w for _, w in draws)
    r = bootstrap.approx_value_percentiles(spark, small_dir).first()
    assert r.draws == n
    for p, v in zip((0.99, 0.75, 0.5, 0.25), (r.p99, r.p75, r.p50, r.p25)):
        below = sum(w for x, w in draws if x < v)
        upto = sum(w for x, w in draws if x <= v)
        assert below - 0.01 * n <= p * n <= upto + 0.01 * n
        assert min(x for x, _ in draws) <= v <= max(x for x, _ in draws)


def test_incremental_store_equals_full_rebuild(spark, small_dir):
    full = _rows(vendor.refresh_symbol_store(spark, small_dir))
    inc = _rows(store_refresh.incremental_store_refresh(spark, small_dir, runs=3))
    ok, why = rows_match(inc, full)
    assert ok, why


def test_bar_stream_restart_neither_loses_nor_doubles(spark, small_dir, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    moves = _land_in_batches(spark, os.path.join(small_dir, "daily_bars.parquet"), str(land), "loaded_at", 4)
    work = str(tmp_path / "work")
    source = str(land / "load*.parquet")
    for src, dst in moves[:2]:
        shutil.copyfile(src, dst)
    bar_upserts.start_bar_upserts(spark, source, work + "/panel", work + "/ck").awaitTermination()
    for src, dst in moves[2:]:
        shutil.copyfile(src, dst)
    q = bar_upserts.start_bar_upserts(spark, source, work + "/panel", work + "/ck")
    q.awaitTermination()
    got = _rows(bar_upserts.read_panel(spark, work + "/panel"))
    ok, why = rows_match(got, _rows(bars.current(spark, small_dir).select(*bars.B.BAR_COLUMNS)))
    assert ok, why


def test_allocation_stream_revises_signal_dates(spark, small_dir, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    for src, dst in _land_in_batches(spark, os.path.join(small_dir, "daily_bars.parquet"), str(land), "loaded_at", 3):
        shutil.copyfile(src, dst)
    work = str(tmp_path / "work")
    momentum_allocations.start_momentum_allocations(
        spark, str(land / "load*.parquet"), work + "/panel", work + "/log", work + "/ck").awaitTermination()
    got = _rows(momentum_allocations.read_allocations(spark, work + "/panel", work + "/log"))
    ok, why = rows_match(got, _rows(backtests.daily_allocations(spark, small_dir)))
    assert ok, why


def test_vendor_stream_equals_store_refresh(spark, small_dir, tmp_path):
    expected = _rows(vendor.refresh_symbol_store(spark, small_dir))
    ok, why = rows_match(_rows(vendor_ingest.stream_ingest_vendor_lines(spark, small_dir)), expected)
    assert ok, why
    # files landing over three batches in landing order, a file's lines possibly split
    land = tmp_path / "land"
    land.mkdir()
    for src, dst in _land_in_batches(spark, os.path.join(small_dir, "vendor_lines.parquet"), str(land),
                                     "landed_at", 3):
        shutil.copyfile(src, dst)
    work = str(tmp_path / "work")
    downloads = spark.read.parquet(os.path.join(small_dir, "downloads.parquet"))
    vendor_ingest.start_vendor_ingest(spark, str(land / "load*.parquet"), lambda: downloads, work + "/state",
                                      work + "/store", work + "/ck").awaitTermination()
    ok, why = rows_match(_rows(vendor.read_store_rows(spark, work + "/store")), expected)
    assert ok, why


def test_repartitioning_changes_nothing(spark, small_dir):
    a = backtests.momentum_backtest(spark, small_dir).first()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = backtests.momentum_backtest(spark, small_dir).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a.active_days == b.active_days and a.gross_return == pytest.approx(b.gross_return)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
