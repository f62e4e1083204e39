"""Holding several stocks at once: how returns move together, and what random packages come to."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SYMBOLS = 512
PACKAGE_SIZE = 4


def priced_bars(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """``symbol, day_rank, adj_close`` of the bars with a finite adjusted close above 0."""
    price = F.col("adj_close")
    return (current.where("symbol is not null").where((price > 0) & (price < float("inf")))
            .join(F.broadcast(calendar), "trade_date").select("symbol", "day_rank", "adj_close"))


def daily_returns(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """``symbol, day_rank, day_return`` where a symbol also has a price on the calendar date before."""
    by_date = Window.partitionBy("symbol").orderBy(F.desc("day_rank"))
    return (priced_bars(current, calendar)
            .withColumn("before", F.lag(F.struct("day_rank", "adj_close")).over(by_date))
            .where(F.col("before.day_rank") == F.col("day_rank") + 1)
            .select("symbol", "day_rank", (F.col("adj_close") / F.col("before.adj_close") - 1).alias("day_return")))


def return_correlations(returns: DataFrame, least_days: int = 20, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """``symbol_a, symbol_b, common_days, correlation`` of each pair with ``least_days`` common days.

    Symbols are cut into blocks of about ``block_symbols``, and one task
    multiplies the returns of two blocks.  So a task holds at most two blocks
    of one number per trading day, and no row per pair and day is ever made.
    A symbol's returns are sent once for each block, so larger blocks send less;
    two blocks of 512 symbols over 20 years take about 200 MB.
    The correlation is null where a symbol's common returns are all equal.
    """
    blocks = max(1, -(-returns.select("symbol").distinct().count() // block_symbols))
    listed = F.sort_array(F.collect_list(F.struct("day_rank", "day_return")))
    symbols = (returns.groupBy("symbol").agg(listed.alias("listed")).where(F.size("listed") >= least_days)
               .select("symbol", F.col("listed.day_rank").alias("days"), F.col("listed.day_return").alias("returns"),
                       F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("block")))

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        length = 1 + max(days.max() for days in rows["days"])

        def matrices(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            has, value = np.zeros((len(part), length)), np.zeros((len(part), length))
            for i, (days, found) in enumerate(zip(part["days"], part["returns"])):
                has[i, days], value[i, days] = 1, found - found.mean()
            return has, value

        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        left = rows[rows["block"] == rows["low"]]
        right = left if same else rows[rows["block"] == rows["high"]]
        has_a, a = matrices(left)
        has_b, b = (has_a, a) if same else matrices(right)
        common = has_a @ has_b.T
        at_a, at_b = np.nonzero(np.triu(common, 1) >= least_days if same else common >= least_days)
        pick = lambda product: product[at_a, at_b]
        days = pick(common)
        sum_a, sum_b, square_a, square_b = pick(a @ has_b.T), pick(has_a @ b.T), pick(a**2 @ has_b.T), pick(has_a @ (b**2).T)
        spread_a, spread_b = square_a - sum_a**2 / days, square_b - sum_b**2 / days
        with np.errstate(divide="ignore", invalid="ignore"):
            result = (pick(a @ b.T) - sum_a * sum_b / days) / np.sqrt(spread_a * spread_b)
        # Where little is left of the sums of squares, rounding would show: compute these pairs by themselves.
        for k in np.flatnonzero((spread_a <= 1e-6 * square_a) | (spread_b <= 1e-6 * square_b)):
            both = (has_a[at_a[k]] > 0) & (has_b[at_b[k]] > 0)
            x, y = a[at_a[k], both], b[at_b[k], both]
            if np.ptp(x) == 0 or np.ptp(y) == 0:
                result[k] = np.nan
            else:
                x, y = x - x.mean(), y - y.mean()
                result[k] = x @ y / np.sqrt((x @ x) * (y @ y))
        names = [(min(x, y), max(x, y)) for x, y in zip(left["symbol"].to_numpy()[at_a], right["symbol"].to_numpy()[at_b])]
        return pd.DataFrame({"symbol_a": pd.Series([x for x, _ in names], dtype=object),
                             "symbol_b": pd.Series([y for _, y in names], dtype=object),
                             "common_days": days.astype(np.int64), "correlation": np.clip(result, -1, 1)})

    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    return (symbols.select("*", other.alias("other"))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .groupBy("low", "high").applyInPandas(correlate, "symbol_a string, symbol_b string, common_days long, correlation double"))


def growth_paths(prices: DataFrame, oldest: Column) -> DataFrame:
    """``symbol, path``: growth since the window's oldest date, one entry per window date, oldest first.

    Dates without a price keep the last one.  Only symbols priced on the oldest date have a path.
    """
    by_date = Window.partitionBy("symbol").orderBy(F.desc("day_rank"))
    held = (prices.withColumn("first", F.first(F.struct("day_rank", "adj_close")).over(by_date))
            .withColumn("span", F.col("day_rank") - F.lead("day_rank", 1, -1).over(by_date))
            .where(F.col("first.day_rank") == oldest)
            .select("symbol", F.struct((-F.col("day_rank")).alias("at"), (F.col("adj_close") / F.col("first.adj_close")).alias("growth"),
                                       "span").alias("step")))
    return held.groupBy("symbol").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list("step")), lambda x: F.array_repeat(x["growth"], x["span"]))).alias("path"))


def package_trials(current: DataFrame, calendar: DataFrame, window: int, packages: int = 10_000, seed: int = 42) -> DataFrame:
    """``package, symbols, growth, max_drawdown`` of random packages of four stocks held over the window.

    Picks come from an md5 of seed, package and place, so every run draws the
    same ones; a stock may be picked twice.  Stocks are numbered in one task
    that sees their names only.
    """
    dates = calendar.where(F.col("day_rank") < window)
    oldest = dates.agg(F.max("day_rank")).scalar()
    prices = priced_bars(current, dates)
    names = prices.where(F.col("day_rank") == oldest).select("symbol")
    numbered = names.select("symbol", (F.row_number().over(Window.orderBy("symbol")) - 1).cast("long").alias("number"))
    drawn = F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("package").cast("string"), F.col("place").cast("string"))), 1, 8), 16, 10)
    picks = (current.sparkSession.range(packages).select(F.col("id").cast("int").alias("package"))
             .select("package", F.explode(F.sequence(F.lit(0), F.lit(PACKAGE_SIZE - 1))).alias("place"))
             .withColumn("number", drawn.cast("long") % F.nullif(names.agg(F.count("symbol")).scalar(), F.lit(0))))
    held = (picks.join(numbered, "number").join(growth_paths(prices, oldest), "symbol")
            .groupBy("package").agg(F.sort_array(F.collect_list(F.struct("place", "symbol", "path"))).alias("held")))
    total = F.col("held")[0]["path"]
    for place in range(1, PACKAGE_SIZE):
        total = F.zip_with(total, F.col("held")[place]["path"], lambda x, y: x + y)

    def fall(so_far: Column, value: Column) -> Column:
        high = F.greatest(so_far["high"], value)
        return F.struct(high.alias("high"), F.greatest(so_far["fall"], 1 - value / high).alias("fall"))

    start = F.struct(F.lit(0.0).alias("high"), F.lit(0.0).alias("fall"))
    return (held.select("package", F.col("held.symbol").alias("symbols"), total.alias("total"))
            .select("package", "symbols", (F.element_at("total", -1) / PACKAGE_SIZE).alias("growth"),
                    F.aggregate("total", start, fall)["fall"].alias("max_drawdown")))
