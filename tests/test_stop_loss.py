"""Stop-loss outcomes agree with walking through each purchase's later bars."""

from __future__ import annotations

import datetime as dt
import random

from marketlens.operators.stop_loss import stop_loss_outcomes


def walk(prices, keep, patience):
    for buy, paid in enumerate(prices):
        top, waited, sale = paid, 0, (len(prices) - 1, "open")
        for day in range(buy + 1, len(prices)):
            waited = 0 if prices[day] > top else waited + 1
            top = max(top, prices[day])
            if prices[day] <= keep * paid or waited == patience:
                sale = (day, "stop_loss" if prices[day] <= keep * paid else "plateau")
                break
        yield buy, *sale, prices[sale[0]] / paid


def test_matches_a_walk_through_later_bars(spark):
    rng, first = random.Random(5), dt.date(2020, 1, 1)
    series = {"ONE": [7.0], "FLAT": [5.0] * 24, "UP": [float(p) for p in range(10, 40)]}
    for name, step in (("CALM", 0.01), ("WILD", 0.06)):
        prices = [100.0]
        while len(prices) < 300:
            prices.append(round(prices[-1] * (1 + rng.uniform(-step, step)), 1))
        series[name] = prices
    rows = [(s, first + dt.timedelta(2 * i), p) for s, prices in series.items() for i, p in enumerate(prices)]
    rng.shuffle(rows)
    got = stop_loss_outcomes(spark.createDataFrame(rows, "symbol string, trade_date date, price double")).collect()
    wanted = [(s, first + dt.timedelta(2 * buy), first + dt.timedelta(2 * sale), outcome, growth)
              for s, prices in series.items() for buy, sale, outcome, growth in walk(prices, 0.9, 20)]
    assert sorted(map(tuple, got)) == sorted(wanted)
    assert {r.outcome for r in got} == {"stop_loss", "plateau", "open"}


def test_no_bars_no_purchases(spark):
    assert stop_loss_outcomes(spark.createDataFrame([], "symbol string, trade_date date, price double")).isEmpty()
