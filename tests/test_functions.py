"""Column functions checked against plain Python on values built here."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from marketlens.functions import prices as P
from marketlens.functions import vendor as V


def test_strict_dates_and_padded_numbers(spark):
    rows = [("2019-10-10",), ("2019-02-30",), ("2019-1-5",), ("junk",), (" 2019-10-10",)]
    df = spark.createDataFrame(rows, "t string")
    assert [r.d for r in df.select(V.parse_date("t").alias("d")).collect()] == \
        [dt.date(2019, 10, 10), None, None, None, None]
    nums = spark.createDataFrame([(" 12.5 ",), ("N/A",), ("-",), ("",), ("null",), ("7",)], "t string")
    assert [r.x for r in nums.select(V.parse_double("t").alias("x")).collect()] == [12.5, None, None, None, None, 7.0]


def test_change_and_factor_rules(spark):
    rows = [(100.0, 103.0), (0.0, 1.0), (None, 1.0), (float("nan"), 2.0), (50.0, 50.0)]
    df = spark.createDataFrame(rows, "open double, adj_close double")
    got = [(r.c, r.f, r.g) for r in df.select(P.change().alias("c"), P.factor().alias("f"),
                                              P.is_gainer(P.change()).alias("g")).collect()]
    assert got[0][0] == pytest.approx(3.0) and got[0][1] == pytest.approx(1.03) and got[0][2]
    assert got[1] == (1.0, None, True)
    assert got[2] == (None, None, False) and got[3] == (None, None, False)
    assert got[4] == (0.0, 1.0, False)


def test_number_texts(spark):
    numbers = {"12.5": 12.5, " 7\t": 7.0, "-3": -3.0, "+.5": 0.5, "4.": 4.0, "1e3": 1000.0, "2.5E-1": 0.25}
    others = ["12.5d", "7f", "0x1p3", "NaN", "nan", "Infinity", "-inf", "1,5", "1 2", "", ".", "e3", "+", "\u0663", None]
    table = spark.createDataFrame([(t,) for t in [*numbers, *others]], "t string")
    found = {r.t: (r.d, r.f) for r in table.select("t", V.parse_double("t").alias("d"), V.parse_float("t").alias("f")).collect()}
    assert found == {t: (v, v) for t, v in numbers.items()} | {t: (None, None) for t in others}
