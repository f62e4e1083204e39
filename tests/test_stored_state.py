"""Jobs that keep state between runs: stops, late arrivals and empty input.

All vendor lines, downloads and bars here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marketlens.operators import backtest as BT
from marketlens.operators import vendor as VO
from marketlens.operators.bars import BAR_COLUMNS, KEY, PANEL_SCHEMA, trade_month
from marketlens.plans import bars, store_refresh, vendor
from marketlens.sources.symbol_store import read_store_rows, write_store
from marketlens.streaming.vendor_ingest import apply_batch

LINES = "download_id bigint, file_name string, line_no int, line string, landed_at timestamp"
LOG = ("download_id bigint, symbol string, output_size string, range_start date, range_end date, "
       "requested_at timestamp, landed_at timestamp, status string, http_status int")
NOTICE = '{"Note": "call frequency exceeded"}'


def at(day: int) -> dt.datetime:
    return dt.datetime(2020, 1, day)


def bar(day: int, high: str = "3.0") -> str:
    return f"2019-01-{day:02d},1.0,{high},0.5,2.0,2.5,100,0.0,1.0"


def line(download: int, name: str, number: int, text: str, landed: int) -> tuple:
    return download, f"{name}.csv", number, text, at(landed)


def request(download: int, name: str, asked: int, landed: int) -> tuple:
    return download, name, "full", dt.date(2018, 1, 1), dt.date(2020, 1, 1), at(asked), at(landed), "ok", 200


def stored(spark, path) -> set:
    return {(r.stock, r.download_id, r.line_no) for r in read_store_rows(spark, str(path)).collect()}


def test_stream_keeps_lines_until_their_download_is_logged(spark, tmp_path):
    log = [request(1, "AAA", 1, 1)]

    def take(number, rows):
        apply_batch(spark, spark.createDataFrame(rows, LINES), number, spark.createDataFrame(log, LOG),
                    str(tmp_path / "state"), str(tmp_path / "store"))

    take(0, [line(1, "AAA", 1, NOTICE, 1)])  # a first batch without any price row
    assert stored(spark, tmp_path / "store") == set()
    take(1, [line(1, "AAA", 2, bar(2), 1), line(2, "BBB", 1, bar(2), 2)])
    assert stored(spark, tmp_path / "store") == {("AAA", 1, 2)}
    log.append(request(2, "BBB", 2, 2))
    take(2, [line(1, "AAA", 3, bar(3), 3)])  # the rest of a file that was split over batches
    expected = {("AAA", 1, 2), ("AAA", 1, 3), ("BBB", 2, 1)}
    assert stored(spark, tmp_path / "store") == expected
    take(2, [line(1, "AAA", 3, bar(3), 3)])  # replayed after a stop
    assert stored(spark, tmp_path / "store") == expected
    log += [request(3, "AAA", 9, 4), request(4, "AAA", 5, 5)]
    take(3, [line(3, "AAA", 1, bar(4), 4)])
    take(4, [line(4, "AAA", 1, bar(5), 5)])  # an older request that lands late
    assert stored(spark, tmp_path / "store") == {("AAA", 3, 1), ("BBB", 2, 1)}


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_refresh_can_stop_at_each_write(spark, tmp_path, monkeypatch, stop):
    lines = spark.createDataFrame([line(2, "AAA", 1, bar(2), 1), line(1, "AAA", 1, bar(3), 2), line(3, "BBB", 1, bar(2), 2)], LINES)
    log = spark.createDataFrame([request(2, "AAA", 5, 1), request(1, "AAA", 1, 2), request(3, "BBB", 2, 2)], LOG)
    store, state = str(tmp_path / "store"), str(tmp_path / "state")
    run = lambda until: store_refresh.refresh_increment(spark, lines, log, store, state, at(until))
    from pyspark.sql import DataFrameWriter
    parquet, writes = DataFrameWriter.parquet, [0]

    def failing(self, path, *args, **kwargs):
        writes[0] += 1
        if writes[0] == stop:
            raise RuntimeError("stopped")
        return parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    for until in (1, 2):
        try:
            run(until)
        except RuntimeError:
            run(until)
    assert stored(spark, store) == {("AAA", 2, 1), ("BBB", 3, 1)}


def test_tables_may_be_empty(spark, tmp_path):
    tables = str(tmp_path)
    spark.createDataFrame([line(1, "AAA", 1, bar(2), 1)], LINES).write.parquet(f"{tables}/vendor_lines.parquet")
    spark.createDataFrame([request(1, "AAA", 1, 1)], LOG).write.parquet(f"{tables}/downloads.parquet")
    spark.createDataFrame([], PANEL_SCHEMA).drop("trade_month").write.parquet(f"{tables}/daily_bars.parquet")
    assert vendor.quarantine_bad_lines(spark, tables).count() == 0
    panel = str(tmp_path / "panel")
    assert bars.merge_bar_versions(spark, tables, panel).count() == 0
    assert bars.merge_bar_versions(spark, tables, panel).count() == 0


def test_strict_parse_fails_before_the_first_row(spark):
    rows = [line(1, "AAA", n, bar(2), 1) for n in range(1, 50)] + [line(1, "AAA", 50, "2019-02-30,x", 1)]
    with pytest.raises(Exception, match="download_id=1 line_no=50"):
        VO.parse_bars_strict(spark.createDataFrame(rows, LINES)).limit(1).collect()
    assert VO.parse_bars_strict(spark.createDataFrame(rows[:-1], LINES)).count() == 49


def test_store_keeps_empty_fields_and_other_symbols(spark, tmp_path):
    lines = spark.createDataFrame([line(1, "AAA", 1, bar(2, high=""), 1), line(2, "BBB", 1, bar(2), 1)], LINES)
    log = spark.createDataFrame([request(1, "AAA", 1, 1), request(2, "BBB", 1, 1)], LOG)
    rows, store = VO.enrich(VO.classify_lines(lines, log)), tmp_path / "store"
    write_store(rows, str(store))
    assert {r.stock: r.high for r in read_store_rows(spark, str(store)).collect()} == {"AAA": "", "BBB": "3.0"}
    before = sorted(p.name for p in (store / "symbol=BBB").iterdir())
    write_store(rows.where("stock = 'AAA'"), str(store))
    assert sorted(p.name for p in (store / "symbol=BBB").iterdir()) == before


def test_unfilled_money_counts_once_for_repeated_bars(spark):
    day = dt.date(2020, 1, 2)
    allocations = spark.createDataFrame([(day, "AAA", day, 10.0, 1, 0)],
                                        "signal_date date, symbol string, trade_date date, amount double, signal_rank int, trade_rank int")
    prices = spark.createDataFrame([("AAA", day, 0.0, 1.0)] * 2, "symbol string, trade_date date, open double, adj_close double")
    row = BT.signal_day_results(BT.value_positions(allocations, prices)).first()
    assert (row.invested, row.unfilled, row.value) == (10.0, 10.0, 0.0)


def test_folder_of_files_needs_no_log(spark, tmp_path):
    (tmp_path / "aaa.csv").write_text("\n".join(["timestamp,open,high", bar(2), bar(3), bar(9)]) + "\n")
    (tmp_path / "BBB.csv").write_text(bar(3) + "\n")
    rows = vendor.ingest_vendor_folder(spark, str(tmp_path), "2019-01-02", "2019-01-09").collect()
    assert {(r.stock, str(r.trade_date)) for r in rows} == {("AAA", "2019-01-03"), ("BBB", "2019-01-03")}
    assert vendor.ingest_vendor_folder(spark, str(tmp_path), "2019-01-02", "2019-01-09", ["aaa"]).where(F.col("stock") != "AAA").isEmpty()
