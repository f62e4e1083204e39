"""Operators on the daily bar panel: versions, quality checks, changes.

The bar table is a log of loads: the same (symbol, trade_date) may be loaded
several times (restatements, late loads, exact repeats).  The *current* panel
keeps, per pair, the row with the latest ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import prices as P
from ..functions.vendor import normalize_symbol

KEY = ("symbol", "trade_date")
BAR_COLUMNS = (
    "trade_date", "symbol", "open", "high", "low", "close", "adj_close", "volume",
    "dividend_amount", "split_coefficient", "loaded_at",
)
PANEL_SCHEMA = ("trade_date date, symbol string, open double, high double, low double, close double, adj_close double, "
                "volume bigint, dividend_amount double, split_coefficient double, loaded_at timestamp, trade_month string")


def latest_per_key(df: DataFrame, key_cols, version_col: str) -> DataFrame:
    """Keep, per key, the columns of the row with the greatest version.

    A plain hash aggregate with ``max_by`` per column: partial aggregation
    collapses repeats before the shuffle and unused columns are pruned away
    (a text column among the values would make it sort).  Rows tied on the
    version are treated as copies.
    """
    value_cols = [c for c in df.columns if c not in (*key_cols, version_col)]
    aggs = [F.max_by(c, version_col).alias(c) for c in value_cols] + [F.max(version_col).alias(version_col)]
    return df.groupBy(*key_cols).agg(*aggs).select(*df.columns)


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): all columns of the latest load.

    The latest load wins even when its prices are null or NaN.
    """
    return latest_per_key(bars, KEY, "loaded_at")


def trade_month() -> Column:
    """The partition of the stored panel that a bar belongs to."""
    return F.date_format("trade_date", "yyyy-MM")


def with_change(bars: DataFrame) -> DataFrame:
    """Add ``change`` (adj_close - open) and ``factor`` (1 + change/open)."""
    return bars.withColumn("change", P.change()).withColumn("factor", P.factor())


def daily_changes(current: DataFrame) -> DataFrame:
    return with_change(current).select("symbol", "trade_date", "open", "adj_close", "change", "factor")


def daily_gainers(current: DataFrame) -> DataFrame:
    """Gainers with their share of the day's total gain.

    The day total is a grouped sum (partial aggregation, one row per date)
    joined back by broadcast: a date's bars never gather in one task.
    """
    g = (current.select("symbol", "trade_date", P.change().alias("change"))
         .where(P.is_gainer("change")))
    totals = g.groupBy("trade_date").agg(F.sum("change").alias("day_gain"))
    return (g.join(F.broadcast(totals), "trade_date")
            .select("symbol", "trade_date", "change",
                    (F.col("change") / F.col("day_gain")).alias("weight")))


def adjust_history(current: DataFrame) -> DataFrame:
    """Open, high, low and close of each current bar, adjusted for later splits and dividends.

    A bar's ``adjustment`` is the product of the dividend and split parts of
    all later bars of its symbol; the newest bar has 1.  A part that cannot
    be computed or is not positive counts as 1.  The window holds one
    symbol's bars, at most one a trading day.
    """
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)

    def part(value):
        return F.when((value > 0) & ~F.isnan(value), value).otherwise(1.0)

    bars = (current.select(*KEY, "open", "high", "low", "close", "dividend_amount", "split_coefficient")
            .withColumn("before", F.lead("close").over(newest_first))
            .withColumn("event", part(1 - F.try_divide("dividend_amount", "before")) * part(F.try_divide(F.lit(1.0), "split_coefficient")))
            .withColumn("adjustment", F.coalesce(F.product("event").over(later), F.lit(1.0))))
    return bars.select(*KEY, "adjustment", *[(F.col("adjustment") * F.col(c)).alias(f"adj_{c}") for c in ("open", "high", "low", "close")])


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """(symbol, trade_date) pairs loaded more than once, with version counts.

    Distinct values take several rows of memory for each bar, so they are
    counted only for the few pairs that a plain count finds more than once.
    """
    adj_ok = F.when(P.valid_price("adj_close"), F.col("adj_close"))
    repeated = (bars.groupBy(F.col("symbol").alias("_symbol"), F.col("trade_date").alias("_date"))
                .agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2))
    same_bar = F.col("symbol").eqNullSafe(F.col("_symbol")) & F.col("trade_date").eqNullSafe(F.col("_date"))
    return (bars.join(repeated, same_bar, "left_semi").groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("loaded_at").alias("versions"),
                 F.count_distinct(adj_ok).alias("adj_close_values"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .select("symbol", "trade_date", "rows", "versions", "adj_close_values",
                    "first_loaded_at", "last_loaded_at"))


def bad_price_bars(current: DataFrame) -> DataFrame:
    """Current bars that cannot be valued, with the first reason that applies."""
    o, a = F.col("open"), F.col("adj_close")
    reason = (F.when(o.isNull() | a.isNull(), "null_price")
              .when(F.isnan(o) | F.isnan(a), "nan_price")
              .when(o == 0, "zero_open"))
    return (current.select("symbol", "trade_date", reason.alias("reason"), "open", "adj_close")
            .where(F.col("reason").isNotNull()))


def filter_date_range(df: DataFrame, start, end, column: str = "trade_date") -> DataFrame:
    """Rows with start < date < end; both bounds exclusive (not ``between``)."""
    d = F.col(column)
    return df.where((d > F.lit(start).cast("date")) & (d < F.lit(end).cast("date")))


def lookback_years(df: DataFrame, anchor, years: int, column: str = "trade_date") -> DataFrame:
    """Rows dated strictly inside the ``years`` before ``anchor``.

    The lower bound moves back 12*years calendar months, clamped to the end
    of a shorter month (2024-02-29 minus 3 years is 2021-02-28).
    """
    anchor_d = F.lit(anchor).cast("date")
    lower = F.add_months(anchor_d, -12 * int(years))
    d = F.col(column)
    return df.where((d > lower) & (d < anchor_d))


def daily_breadth(current: DataFrame) -> DataFrame:
    """Per date: gainers, losers, flat and unpriced bars (they sum to bars)."""
    ch = P.change()
    return (current.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count(F.when(ch > 0, 1)).alias("gainers"),
                 F.count(F.when(ch < 0, 1)).alias("losers"),
                 F.count(F.when(ch == 0, 1)).alias("flat"),
                 F.count(F.when(ch.isNull(), 1)).alias("unpriced")))


def top_gainers_per_day(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest gainers of each date (ties by symbol).

    ``row_number() <= k`` over a per-date window: Spark inserts a group
    limit before the shuffle, so each map task forwards at most ``k`` rows
    per date and a crowded date does not pile up in one task.
    """
    g = current.select("trade_date", "symbol", P.change().alias("change")).where(P.is_gainer("change"))
    w = Window.partitionBy("trade_date").orderBy(F.desc("change"), F.asc("symbol"))
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("trade_date", "rank", "symbol", "change"))


def daily_cross_section(current: DataFrame) -> DataFrame:
    """One row per date with its bars as a list ordered by symbol.

    Produces one array per date, so it is a reporting view, not a step of
    the backtest pipelines (those stay on flat rows).
    """
    bar = F.struct("symbol", "open", "adj_close")
    return (current.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("bar_count"),
                 F.sort_array(F.collect_list(bar)).alias("bars")))


def bar_gaps(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Shared calendar dates inside a symbol's first..last date without a bar.

    Each symbol's span is one row; its inner calendar ranks are expanded with
    ``sequence`` and matched by equality to the broadcast calendar (one row
    per trading day, bounded by the time span, not the data volume), then
    the symbol's own bars are removed with an anti join on the fine-grained
    (symbol, date) key.  The expansion has one row per calendar date of each
    symbol's span, the size of its bar history.
    """
    spans = current.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    cal = F.broadcast(calendar.select("trade_date", "day_rank"))
    span_ranks = (spans.join(cal.withColumnRenamed("trade_date", "first").withColumnRenamed("day_rank", "first_rank"), "first")
                  .join(cal.withColumnRenamed("trade_date", "last").withColumnRenamed("day_rank", "last_rank"), "last"))
    # ranks strictly between last (newer, smaller rank) and first (older)
    candidates = (span_ranks
                  .where(F.col("first_rank") - F.col("last_rank") >= 2)
                  .select("symbol", F.explode(F.sequence(F.col("last_rank") + 1, F.col("first_rank") - 1)).alias("day_rank"))
                  .join(cal, "day_rank")
                  .select("symbol", F.col("trade_date").alias("missing_date")))
    have = current.select("symbol", F.col("trade_date").alias("missing_date"))
    return candidates.join(have, ["symbol", "missing_date"], "left_anti")


def symbol_coverage(current: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each symbol's history span and count, checked against the ticker list.

    ``outside_listing`` counts bars before the ticker's ``listed_on`` or on or
    after its ``delisted_on``; a null bound never excludes.  The ticker list
    joins on the normalised symbol; adaptive execution broadcasts it when it
    is small and splits a hot symbol's partition when it is not.
    """
    t = (tickers.select(normalize_symbol("symbol").alias("tsym"), "listed_on", "delisted_on")
         .dropDuplicates(["tsym"]).withColumn("t_found", F.lit(True)))
    bars = current.select("symbol", "trade_date").withColumn("tsym", normalize_symbol("symbol"))
    outside = ((F.col("listed_on").isNotNull() & (F.col("trade_date") < F.col("listed_on")))
               | (F.col("delisted_on").isNotNull() & (F.col("trade_date") >= F.col("delisted_on"))))
    return (bars.join(t, "tsym", "left")
            .groupBy("symbol")
            .agg(F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date"),
                 F.count(F.lit(1)).alias("bars"),
                 F.coalesce(F.max("t_found"), F.lit(False)).alias("in_tickers"),
                 F.count(F.when(outside, 1)).alias("outside_listing")))
