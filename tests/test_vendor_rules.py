"""Vendor line rules on small files built here, including odd lines.

The prices, ids and the rate-limit notice below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketlens.functions import vendor as V
from marketlens.operators import vendor as VO
from marketlens.sources.symbol_store import read_prices, read_store_rows, write_store

TS = dt.datetime(2019, 10, 16, 12, 0)
AAA = [
    "timestamp,open,c2,c3,c4,adj_close,c6,c7,c8",
    "2019-10-15,100.0,0,0,0,106.0,0,0,1",
    "2019-10-14,100.2,0,0,0,101.1,0,0,1",
    "2019-10-12,100.0,0,0,0,98.0,0,0,",
    "2019-10-11,100.0,0,0,0,98.0,0,0,1",
    "2019-10-10,100.0,0,0,0,103.0,0,0,1",
    '{"note": "not a price row"}',
]
# odd lines: CR ends, a repeated header, blank, bad dates, padded number, extra field
ODD = [
    "2019-10-14,10.0,0,0,0,11.0,0,0,1\r",
    "timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient",
    "",
    "   ",
    "2019-02-30,10.0,0,0,0,11.0,0,0,1",
    "2019-1-5,10.0,0,0,0,11.0,0,0,1",
    "2019-10-11,N/A,0,0,0,11.0,0,0,1",
    "2019-10-11,10.0,0,0,0, 12.5 ,0,0,1",
    "2019-10-11,10.0,0,0,0,12.5,0,0,1,extra",
    "2019-10-11,10.0,0,0,0,12.5,0,0,1,,,",
]


def lines_df(spark, files):
    rows = []
    for download_id, name, lines in files:
        rows += [(download_id, name, i + 1, line, TS) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "download_id bigint, file_name string, line_no int, line string, landed_at timestamp")


def downloads_df(spark, rows):
    return spark.createDataFrame(
        [(i, s, "full", lo, hi, req, TS, "ok", 200) for i, s, lo, hi, req in rows],
        "download_id bigint, symbol string, output_size string, range_start date, range_end date, "
        "requested_at timestamp, landed_at timestamp, status string, http_status int")


@pytest.fixture(scope="module")
def f1(spark):
    lines = lines_df(spark, [(1, "AAA.csv", AAA)])
    dl = downloads_df(spark, [(1, "AAA", dt.date(2019, 10, 10), dt.date(2019, 10, 15), TS)])
    return lines, dl


def test_field_count_drops_trailing_empties(spark):
    df = spark.createDataFrame([("a,b,,",), ("",), (",,,",), ("1,2,3,4,5,6,7,8,",), ("1,2,3,4,5,6,7,8,9,",)], "line string")
    assert [r.n for r in df.select(V.field_count("line").alias("n")).collect()] == [2, 1, 1, 8, 9]


def test_ingest_keeps_range_and_adds_float_change(spark, f1):
    lines, dl = f1
    rows = VO.enrich(VO.classify_lines(lines, dl)).orderBy("line_no").collect()
    assert [(r.timestamp, r.stock) for r in rows] == [("2019-10-14", "AAA"), ("2019-10-11", "AAA")]
    assert rows[0].change == pytest.approx(0.9000015, abs=1e-6) and rows[1].change == -2.0


def test_quarantine_reasons_cover_every_line(spark, f1):
    lines, dl = f1
    c = VO.classify_lines(lines, dl)
    reasons = {r.line_no: r.reason for r in VO.quarantine(c).collect()}
    assert reasons == {1: "header", 2: "out_of_range", 4: "field_count", 6: "out_of_range", 7: "field_count"}
    assert len(reasons) + VO.enrich(c).count() == 7


def test_odd_lines(spark):
    lines = lines_df(spark, [(7, "bbb.csv", ODD), (7, "bbb.csv", ODD)])  # the file landed twice
    dl = downloads_df(spark, [(7, "bbb", dt.date(2019, 1, 1), dt.date(2019, 12, 31), TS)])
    c = VO.classify_lines(lines, dl)
    assert c.count() == len(ODD)
    got = {r.line_no: r.reason for r in c.collect()}
    assert got == {1: None, 2: "header", 3: "blank", 4: "blank", 5: "bad_date", 6: "bad_date",
                   7: "bad_number", 8: None, 9: "field_count", 10: None}
    kept = {r.line_no: (r.stock, r.adjusted_close) for r in VO.enrich(c).collect()}
    assert kept[8] == ("BBB", " 12.5 ") and kept[1][0] == "BBB"
    assert VO.drop_headers(VO.distinct_lines(lines)).count() == len(ODD) - 1


def test_strict_parse_names_the_bad_line(spark):
    lines = lines_df(spark, [(9, "CCC.csv", ["timestamp,o,h,l,c,a,v,d,s", "2019-10-11,1,1,1,1,1,1,0,1",
                                             "2019-10-12,x,1,1,1,1,1,0,1"])])
    with pytest.raises(Exception, match=r"download_id=9 line_no=3"):
        VO.parse_bars_strict(lines).collect()
    good = lines_df(spark, [(9, "CCC.csv", ["timestamp,o,h,l,c,a,v,d,s", "2019-10-11,1,1,1,1,2,1,0,1"])])
    assert [(r.line_no, r.adj_close) for r in VO.parse_bars_strict(good).collect()] == [(2, 2.0)]


def test_latest_request_wins_the_store(spark):
    newer, older = dt.datetime(2020, 1, 10), dt.datetime(2020, 1, 5)
    lines = lines_df(spark, [(1, "AAA.csv", ["2020-01-02,1,1,1,1,2,1,0,1"]),
                             (2, "aaa.csv", ["2020-01-03,1,1,1,1,3,1,0,1", "2020-01-02,1,1,1,1,2.5,1,0,1"])])
    dl = downloads_df(spark, [(1, "AAA", dt.date(2019, 1, 1), dt.date(2021, 1, 1), newer),
                              (2, "aaa", dt.date(2019, 1, 1), dt.date(2021, 1, 1), older)])
    kept = VO.store_rows(VO.enrich(VO.classify_lines(lines, dl))).collect()
    assert [(r.download_id, r.stock) for r in kept] == [(1, "AAA")]


def test_store_round_trip_both_layouts(spark, f1, tmp_path):
    lines, dl = f1
    enriched = VO.enrich(VO.classify_lines(lines, dl))
    store = str(tmp_path / "store")
    write_store(enriched, store)
    assert sorted(r.line_no for r in read_store_rows(spark, store).collect()) == [3, 5]
    nested = sorted((r.trade_date, r.symbol, r.open, r.adj_close) for r in read_prices(spark, store).collect())
    flat_dir = tmp_path / "flat"
    os.makedirs(flat_dir)
    (flat_dir / "AAA.csv").write_text(
        "timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient,stock,change\n"
        "2019-10-14,100.2,0,0,0,101.1,0,0,1,AAA,0.9000015\n"
        "timestamp,open,high,low,close,adjusted_close,volume,dividend_amount,split_coefficient,stock,change\n"
        "2019-10-11,100.0,0,0,0,98.0,0,0,1,AAA,-2.0\n")
    flat = sorted((r.trade_date, r.symbol, r.open, r.adj_close) for r in read_prices(spark, str(flat_dir)).collect())
    assert nested == flat == [(dt.date(2019, 10, 11), "AAA", 100.0, 98.0), (dt.date(2019, 10, 14), "AAA", 100.2, 101.1)]


def test_adjustment_restatements_take_latest_request(spark):
    bars = spark.createDataFrame([
        ("AAA", dt.date(2020, 1, 2), 1, dt.datetime(2020, 1, 3), 10.0),
        ("AAA", dt.date(2020, 1, 2), 2, dt.datetime(2020, 2, 3), 9.0),
        ("AAA", dt.date(2020, 1, 2), 2, dt.datetime(2020, 2, 3), 9.5),
        ("AAA", dt.date(2020, 1, 3), 1, dt.datetime(2020, 1, 3), 10.0),
    ], "symbol string, trade_date date, download_id bigint, requested_at timestamp, adj_close double")
    r = VO.adjustment_restatements(bars).collect()
    assert [(x.versions, x.downloads, x.min_adj_close, x.max_adj_close, x.latest_adj_close) for x in r] == \
        [(3, 2, 9.0, 10.0, 9.5)]


def test_read_landed_files_numbers_lines_in_file_order(spark, tmp_path):
    from marketlens.sources.vendor_files import read_vendor_files
    land = tmp_path / "landing"
    (land / "2019").mkdir(parents=True)
    (land / "2019" / "AAA.csv").write_text("\n".join(AAA) + "\n")
    (land / "bbb.csv").write_bytes(b"timestamp,open\r\n2019-10-14,10.0,0,0,0,11.0,0,0,1\r\n")
    (land / "notes.txt").write_text("not a vendor file\n")
    rows = read_vendor_files(spark, str(land)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert sorted(by_file) == ["AAA.csv", "bbb.csv"]
    assert sorted(by_file["AAA.csv"]) == list(enumerate(AAA, start=1))
    assert [text for _, text in sorted(by_file["bbb.csv"])] == ["timestamp,open\r", "2019-10-14,10.0,0,0,0,11.0,0,0,1\r"]
    assert len({r.download_id for r in rows}) == 2
    only = read_vendor_files(spark, str(land), symbols=["BBB"]).select("file_name").distinct().collect()
    assert [r.file_name for r in only] == ["bbb.csv"]
    # the same ingest rules apply to lines read from files
    lines = read_vendor_files(spark, str(land), symbols=["aaa"])
    dl_id = lines.first().download_id
    dl = downloads_df(spark, [(dl_id, "AAA", dt.date(2019, 10, 10), dt.date(2019, 10, 15), TS)])
    kept = VO.enrich(VO.classify_lines(lines, dl)).collect()
    assert sorted(r.timestamp for r in kept) == ["2019-10-11", "2019-10-14"]
