"""Return correlations over several blocks of symbols, and packages on small tables made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlens.operators import portfolios


def test_correlations_equal_brute_force_over_blocks(spark):
    rng = random.Random(6)
    returns = {f"S{i}": {d: rng.gauss(0, 0.02) for d in range(60) if rng.random() < 0.8} for i in range(9)}
    returns["FLAT"] = {d: 0.25 for d in range(60)}
    returns["LEAP"] = {d: 1e7 if d == 3 else rng.gauss(0, 0.01) for d in range(3, 50)}
    returns["NEW"] = {d: 0.01 * d for d in range(10)}
    rows = [(s, d, r) for s, found in returns.items() for d, r in found.items()]
    table = spark.createDataFrame(rows, "symbol string, day_rank int, day_return double")
    expected = {}
    for a in returns:
        for b in returns:
            days = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(days) >= 20:
                x, y = ([returns[s][d] for d in days] for s in (a, b))
                expected[a, b] = len(days), None if "FLAT" in (a, b) else np.corrcoef(x, y)[0, 1]
    for size in (3, 100):
        found = portfolios.return_correlations(table, block_symbols=size).collect()
        assert len(found) == len(expected)
        for r in found:
            days, correlation = expected[r.symbol_a, r.symbol_b]
            assert r.common_days == days
            assert r.correlation == (correlation if correlation is None else pytest.approx(correlation, abs=1e-9))
    assert portfolios.return_correlations(table.where("false")).count() == 0


def test_no_stock_no_packages(spark):
    bars = spark.createDataFrame([], "symbol string, trade_date date, adj_close double")
    calendar = spark.createDataFrame([], "trade_date date, day_rank int")
    assert portfolios.package_trials(bars, calendar, 10, packages=5).count() == 0
