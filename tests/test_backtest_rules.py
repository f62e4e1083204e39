"""Hand-checkable backtest, calendar and bootstrap cases on rows built here.

Prices (open -> adj_close; made up for the test), budget 100, window 4:

    date        AAA         BBB       CCC
    2019-10-09  10 -> 20    -         -         outside the window
    2019-10-10  100 -> 103  50 -> 51  20 -> 19
    2019-10-11  100 -> 98   50 -> 50  20 -> 18  no gainers; a flat bar
    2019-10-14  100 -> 101  50 -> 48  20 -> 24  weekend gap
    2019-10-15  100 -> 106  50 -> 52  -         missing symbol
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import backtest as BT
from marketlens.operators import calendar as C
from marketlens.operators import bars as B
from marketlens.plans.backtests import backtest_for, positions_for

D = dt.date
GRID = [
    (D(2019, 10, 9), "AAA", 10.0, 20.0),
    (D(2019, 10, 10), "AAA", 100.0, 103.0), (D(2019, 10, 10), "BBB", 50.0, 51.0), (D(2019, 10, 10), "CCC", 20.0, 19.0),
    (D(2019, 10, 11), "AAA", 100.0, 98.0), (D(2019, 10, 11), "BBB", 50.0, 50.0), (D(2019, 10, 11), "CCC", 20.0, 18.0),
    (D(2019, 10, 14), "AAA", 100.0, 101.0), (D(2019, 10, 14), "BBB", 50.0, 48.0), (D(2019, 10, 14), "CCC", 20.0, 24.0),
    (D(2019, 10, 15), "AAA", 100.0, 106.0), (D(2019, 10, 15), "BBB", 50.0, 52.0),
]
SCHEMA = "trade_date date, symbol string, open double, adj_close double"


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame(GRID, SCHEMA)


def summary(spark, rows, budget, window, timing="next_day"):
    p = spark.createDataFrame(rows, SCHEMA)
    return backtest_for(p, C.trading_calendar(p), budget, window, timing).first()


def test_calendar_ranks_newest_first(prices):
    cal = {r.trade_date: r.day_rank for r in C.trading_calendar(prices).collect()}
    assert cal == {D(2019, 10, 15): 0, D(2019, 10, 14): 1, D(2019, 10, 11): 2, D(2019, 10, 10): 3, D(2019, 10, 9): 4}


def test_pairs_skip_weekends(prices):
    pairs = {r.signal_date: r.trade_date for r in C.trading_day_pairs(C.trading_calendar(prices)).collect()}
    assert pairs[D(2019, 10, 11)] == D(2019, 10, 14)
    assert D(2019, 10, 15) not in pairs
    look = {r.signal_date: r.trade_date for r in
            C.trading_day_pairs(C.trading_calendar(prices), "lookahead").collect()}
    assert look[D(2019, 10, 14)] == D(2019, 10, 11) and D(2019, 10, 9) not in look


def test_next_day_backtest(spark):
    r = summary(spark, GRID, 100.0, 4)
    assert (r.period_start, r.period_end, r.active_days) == (D(2019, 10, 10), D(2019, 10, 15), 2)
    assert r.invested == pytest.approx(200.0)
    assert r.gross_return == pytest.approx(119.7)
    assert r.unfilled == pytest.approx(80.0)


def test_lookahead_backtest(spark):
    r = summary(spark, GRID, 100.0, 4, "lookahead")
    assert r.active_days == 2 and r.invested == pytest.approx(200.0)
    assert r.gross_return == pytest.approx(191.35)
    assert r.unfilled == pytest.approx(0.0)


def test_allocations_and_unfilled_reason(spark, prices):
    pos = positions_for(prices, C.trading_calendar(prices), 100.0, 4).collect()
    got = {(r.signal_date, r.symbol): (round(r.amount, 9), r.filled, r.reason) for r in pos}
    assert got == {
        (D(2019, 10, 10), "AAA"): (75.0, True, None),
        (D(2019, 10, 10), "BBB"): (25.0, True, None),
        (D(2019, 10, 14), "AAA"): (20.0, True, None),
        (D(2019, 10, 14), "CCC"): (80.0, False, "no_bar"),
    }


def test_money_scales_with_budget(spark):
    a, b = summary(spark, GRID, 100.0, 4), summary(spark, GRID, 250.0, 4)
    assert b.gross_return == pytest.approx(2.5 * a.gross_return)
    assert b.unfilled == pytest.approx(2.5 * a.unfilled)


def test_window_of_one_and_empty_prices(spark):
    r = summary(spark, GRID, 100.0, 1)
    assert (r.active_days, r.invested, r.gross_return) == (0, 0.0, 0.0)
    assert r.period_start == D(2019, 10, 15)
    e = summary(spark, [], 100.0, 4)
    assert (e.active_days, e.invested, e.gross_return, e.period_start) == (0, 0.0, 0.0, None)


def test_window_longer_than_history_uses_all_dates(spark):
    r = summary(spark, GRID, 100.0, 1000)
    assert r.period_start == D(2019, 10, 9)


def test_zero_open_and_nan_are_never_valued(spark):
    rows = [(D(2020, 1, 2), "AAA", 10.0, 11.0), (D(2020, 1, 2), "BBB", float("nan"), 5.0),
            (D(2020, 1, 3), "AAA", 0.0, 1.0), (D(2020, 1, 3), "BBB", 5.0, 6.0)]
    p = spark.createDataFrame(rows, SCHEMA)
    ch = {(r.trade_date, r.symbol): (r.change, r.factor) for r in B.daily_changes(p).collect()}
    assert ch[(D(2020, 1, 2), "BBB")] == (None, None)
    assert ch[(D(2020, 1, 3), "AAA")] == (1.0, None)
    r = backtest_for(p, C.trading_calendar(p), 10.0, 10).first()
    assert r.invested == 10.0 and r.unfilled == pytest.approx(10.0) and r.gross_return == 0.0


def test_repeated_bar_counts_on_both_sides(spark):
    rows = [(D(2020, 1, 2), "AAA", 10.0, 11.0), (D(2020, 1, 2), "AAA", 10.0, 11.0),
            (D(2020, 1, 3), "AAA", 10.0, 12.0), (D(2020, 1, 3), "AAA", 10.0, 12.0)]
    p = spark.createDataFrame(rows, SCHEMA)
    pos = positions_for(p, C.trading_calendar(p), 10.0, 10)
    rows = pos.collect()  # two gainers of 5 each, both valued against both bars of the next day
    assert [r.amount for r in rows] == [5.0, 5.0]
    assert sum(r.value for r in rows) == pytest.approx(2 * 5.0 * 2 * 1.2)


def test_next_day_allocations_ignore_later_prices(spark):
    changed = [r if r[0] != D(2019, 10, 15) else (r[0], r[1], r[2], r[3] * 3) for r in GRID]
    a = {(r.signal_date, r.symbol, r.amount) for r in positions_for(
        spark.createDataFrame(GRID, SCHEMA), C.trading_calendar(spark.createDataFrame(GRID, SCHEMA)), 100.0, 4)
        .where(F.col("signal_date") < D(2019, 10, 14)).collect()}
    p2 = spark.createDataFrame(changed, SCHEMA)
    b = {(r.signal_date, r.symbol, r.amount) for r in positions_for(p2, C.trading_calendar(p2), 100.0, 4)
         .where(F.col("signal_date") < D(2019, 10, 14)).collect()}
    assert a == b


def test_scenarios_in_one_plan_match_single_runs(spark, prices):
    cal = C.trading_calendar(prices)
    sc = spark.createDataFrame([("a", 100.0, 4), ("b", 10.0, 2), ("c", 5.0, 99)],
                               "scenario_id string, daily_budget double, trading_window int")
    for timing in ("next_day", "lookahead"):
        unit = BT.unit_day_table(prices, C.trading_day_pairs(cal, timing))
        got = {r.scenario_id: r for r in BT.scenario_backtests(sc, cal, unit, timing).collect()}
        for sid, b, n in [("a", 100.0, 4), ("b", 10.0, 2), ("c", 5.0, 99)]:
            one = backtest_for(prices, cal, b, n, timing).first()
            assert got[sid].active_days == one.active_days, (timing, sid)
            assert got[sid].gross_return == pytest.approx(one.gross_return)
            assert got[sid].unfilled == pytest.approx(one.unfilled)
            assert got[sid].period_start == one.period_start


def test_window_sensitivity_matches_single_backtests(spark, prices):
    cal = C.trading_calendar(prices)
    rows = {r.trading_window: r for r in BT.window_sensitivity(cal, BT.unit_day_table(
        prices, C.trading_day_pairs(cal))).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    for n in rows:
        one = backtest_for(prices, cal, 1.0, n).first()
        assert rows[n].active_days == one.active_days and rows[n].period_start == one.period_start
        if one.active_days:
            assert rows[n].return_ratio == pytest.approx(one.gross_return / one.invested)
        else:
            assert rows[n].return_ratio is None


def test_scenarios_on_empty_prices_keep_rows_with_zero_totals(spark):
    empty = spark.createDataFrame([], SCHEMA)
    cal = C.trading_calendar(empty)
    sc = spark.createDataFrame([("big", 10.0, 1_000_000_000)], "scenario_id string, daily_budget double, trading_window int")
    unit = BT.unit_day_table(empty, C.trading_day_pairs(cal))
    r = BT.scenario_backtests(sc, cal, unit).first()
    assert (r.active_days, r.invested, r.gross_return, r.period_start) == (0, 0.0, 0.0, None)
    assert BT.scenario_daily_values(sc, cal, unit).count() == 0
