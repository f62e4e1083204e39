"""The daily momentum backtest as flat DataFrame operators.

Rule: on every signal date, split the daily budget ``B`` over that date's
gainers in proportion to their absolute price change, buy on the paired
trade date at the open and value at the adjusted close.  Nothing compounds;
the budget resets every day.

An allocation whose symbol has no bar with a usable factor on its trade date
is *unfilled*: it counts as invested but returns nothing.

Scale notes:

* Gainers are pruned to the window's signal dates by a broadcast join with
  the (calendar-sized) pair table before anything is shuffled.
* A day's total gain is a grouped sum joined back by broadcast, so a date
  with very many symbols never gathers in one task.
* Valuation is one equi-join on the fine-grained (trade_date, symbol) key;
  the price side is pruned to window trade dates first.
* Many scenarios reuse one valuation: weights do not depend on ``B`` or the
  window, so a unit budget is valued once per signal date and scenarios
  read prefix sums of that calendar-sized table (see ``unit_day_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import prices as P


def gainer_allocations(prices: DataFrame, pairs: DataFrame, daily_budget: float) -> DataFrame:
    """Allocations ``(signal_date, symbol, trade_date, amount, signal_rank, trade_rank)``.

    ``prices`` holds ``symbol, trade_date, open, adj_close`` (one row per bar;
    a repeated bar is a separate gainer).  ``pairs`` are the signal/trade
    date pairs to trade (already restricted to the window).
    """
    g = (prices.select("symbol", F.col("trade_date").alias("signal_date"), P.change().alias("change"))
         .where(P.is_gainer("change"))
         .join(F.broadcast(pairs), "signal_date"))
    day_gain = g.groupBy("signal_date").agg(F.sum("change").alias("day_gain"))
    return (g.join(F.broadcast(day_gain), "signal_date")
            .select("signal_date", "symbol", "trade_date",
                    (F.lit(float(daily_budget)) * F.col("change") / F.col("day_gain")).alias("amount"),
                    "signal_rank", "trade_rank"))


def value_positions(allocations: DataFrame, prices: DataFrame, trade_dates: DataFrame | None = None) -> DataFrame:
    """Value each allocation at its symbol's factor on the trade date.

    Adds ``factor`` (null when unfilled), ``value`` (amount x factor, else
    0), ``filled``, ``unfilled`` (the amount when not filled, else 0) and
    ``reason`` ('no_bar' / 'no_factor', null when filled).  Repeated bars of a
    symbol and date each add their factor; an allocation stays one row, so
    what is unfilled counts once.  ``trade_dates``
    (calendar-sized, e.g. the pairs' trade dates) prunes the price side
    before the shuffle; by default the allocations' own dates are used.
    """
    days = trade_dates if trade_dates is not None else allocations.select("trade_date")
    trade_days = F.broadcast(days.select("trade_date").distinct())
    quotes = (prices.join(trade_days, "trade_date", "left_semi")
              .groupBy("trade_date", "symbol").agg(F.sum(P.factor()).alias("factor"), F.lit(True).alias("has_bar")))
    filled = F.col("factor").isNotNull()
    return (allocations.join(quotes, ["trade_date", "symbol"], "left")
            .select("signal_date", "symbol", "trade_date", "amount", "factor",
                    F.when(filled, F.col("amount") * F.col("factor")).otherwise(F.lit(0.0)).alias("value"),
                    filled.alias("filled"),
                    F.when(filled, F.lit(0.0)).otherwise(F.col("amount")).alias("unfilled"),
                    F.when(F.col("has_bar").isNull(), "no_bar").when(~filled, "no_factor").alias("reason"),
                    "signal_rank", "trade_rank"))


def signal_day_results(positions: DataFrame) -> DataFrame:
    """Per signal date: its trade date, invested amount, value and unfilled."""
    return (positions.groupBy("signal_date", "signal_rank", "trade_date", "trade_rank")
            .agg(F.sum("amount").alias("invested"),
                 F.sum("value").alias("value"),
                 F.sum("unfilled").alias("unfilled")))


def backtest_summary(window_dates: DataFrame, day_results: DataFrame, daily_budget: float) -> DataFrame:
    """One row: period, active days, invested, gross return and unfilled.

    ``window_dates`` holds the window's ``trade_date`` values and
    ``day_results`` one row per signal date with allocations.  Both are
    stacked and reduced by a single global aggregate, which always yields
    one row (zero totals and a null period when there is nothing).
    """
    stacked = (window_dates.select("trade_date", F.lit(None).cast("double").alias("value"),
                                   F.lit(None).cast("double").alias("unfilled"),
                                   F.lit(None).cast("int").alias("active"))
               .unionByName(day_results.select(F.lit(None).cast("date").alias("trade_date"), "value",
                                               "unfilled", F.lit(1).alias("active"))))
    return stacked.agg(
        F.min("trade_date").alias("period_start"),
        F.max("trade_date").alias("period_end"),
        F.count("active").alias("active_days"),
        (F.count("active") * F.lit(float(daily_budget))).alias("invested"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("gross_return"),
        F.coalesce(F.sum("unfilled"), F.lit(0.0)).alias("unfilled"),
    )


def daily_portfolio_value(positions: DataFrame) -> DataFrame:
    """Per trade date: invested (the budget), value at the close, unfilled."""
    return (positions.groupBy("trade_date")
            .agg(F.sum("amount").alias("invested"),
                 F.sum("value").alias("value"),
                 F.sum("unfilled").alias("unfilled")))


def symbol_attribution(positions: DataFrame) -> DataFrame:
    """Per symbol: allocation count, allocated, value and unfilled amounts."""
    return (positions.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("allocations"),
                 F.sum("amount").alias("allocated"),
                 F.sum("value").alias("value"),
                 F.sum("unfilled").alias("unfilled")))


# ---------------------------------------------------------------------------
# Unit-budget day table: the shared input of many-window computations.
# ---------------------------------------------------------------------------

def unit_day_table(prices: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per signal/trade pair with the results of a budget of 1.

    Columns: signal_date, signal_rank, trade_date, trade_rank, active (1 if
    the signal date had gainers, else 0), value and unfilled per unit of
    budget.  A budget B scales value and unfilled by B.  The table has one
    row per calendar date, so it is broadcast freely.
    """
    alloc = gainer_allocations(prices, pairs, 1.0)
    days = signal_day_results(value_positions(alloc, prices, pairs))
    return (pairs.join(days.select("signal_date", "value", "unfilled"), "signal_date", "left")
            .select("signal_date", "signal_rank", "trade_date", "trade_rank",
                    F.when(F.col("value").isNotNull(), 1).otherwise(0).alias("active"),
                    F.coalesce("value", F.lit(0.0)).alias("value"),
                    F.coalesce("unfilled", F.lit(0.0)).alias("unfilled")))


def unit_prefix_sums(unit_days: DataFrame) -> DataFrame:
    """Running totals of the unit table by signal rank (oldest-included last).

    ``cum_*`` at signal rank k sum all pairs with signal rank <= k, which is
    exactly the set of pairs inside a window whose oldest usable signal rank
    is k.  A window over one row per calendar date.
    """
    w = Window.orderBy("signal_rank").rowsBetween(Window.unboundedPreceding, 0)
    return unit_days.select(
        "signal_rank",
        F.sum("active").over(w).alias("cum_active"),
        F.sum("value").over(w).alias("cum_value"),
        F.sum("unfilled").over(w).alias("cum_unfilled"),
    )


def last_signal_rank(window: str, timing: str) -> F.Column:
    """The oldest signal rank whose pair fits a window of ``window`` dates."""
    n = F.col(window)
    return n - 1 if timing == "next_day" else n - 2


def scenario_backtests(scenarios: DataFrame, calendar: DataFrame, unit_days: DataFrame,
                       timing: str = "next_day") -> DataFrame:
    """Backtest totals for every scenario row in one plan.

    ``scenarios`` has ``daily_budget`` and ``trading_window`` (>= 1).  Each
    scenario looks up the prefix sums at its oldest usable signal rank, an
    equi-join on a calendar-sized broadcast table: cost O(dates + scenarios)
    with no scenario x date expansion.
    """
    max_rank = F.coalesce(calendar.select(F.max("day_rank")).scalar(), F.lit(-1))
    cum = F.broadcast(unit_prefix_sums(unit_days))
    cal = F.broadcast(calendar.select(F.col("trade_date").alias("period_start"),
                                      F.col("day_rank").alias("start_rank")))
    newest = calendar.where(F.col("day_rank") == 0).select("trade_date").scalar()
    # the oldest signal rank that has a partner: the oldest date under
    # next-day timing, the one before it under look-ahead timing
    max_signal = max_rank if timing == "next_day" else max_rank - 1
    keyed = (scenarios
             .withColumn("signal_rank", F.least(last_signal_rank("trading_window", timing), max_signal))
             .withColumn("start_rank", F.least(F.col("trading_window") - 1, max_rank)))
    out = (keyed.join(cum, "signal_rank", "left").join(cal, "start_rank", "left")
           .withColumn("active_days", F.coalesce("cum_active", F.lit(0)).cast("bigint")))
    return out.select(
        *[c for c in scenarios.columns],
        "period_start",
        F.when(F.col("period_start").isNotNull(), newest).alias("period_end"),
        "active_days",
        (F.col("active_days") * F.col("daily_budget")).alias("invested"),
        (F.coalesce("cum_value", F.lit(0.0)) * F.col("daily_budget")).alias("gross_return"),
        (F.coalesce("cum_unfilled", F.lit(0.0)) * F.col("daily_budget")).alias("unfilled"),
    )


def carried_fund(unit_days: DataFrame, fund: float) -> DataFrame:
    """One fund carried from trade date to trade date: ``trade_date, fund, cash, peak_ratio``.

    Each day the whole fund is spread over the signals; what is not filled, or
    all of it on a day without signals, stays as cash.  A day multiplies the
    fund by the same number whatever its size, so running products over the
    calendar-sized table of a unit budget give every day's value.
    """
    so_far = Window.orderBy("trade_date")
    idle = F.when(F.col("active") > 0, F.col("unfilled")).otherwise(1.0)
    grown = F.when(F.col("active") > 0, F.col("value") + F.col("unfilled")).otherwise(1.0)
    days = (unit_days.select("trade_date", idle.alias("idle"), grown.alias("grown"))
            .withColumn("fund", F.lit(float(fund)) * F.product("grown").over(so_far)))
    return days.select("trade_date", "fund",
                       (F.lag("fund", 1, float(fund)).over(so_far) * F.col("idle")).alias("cash"),
                       (F.col("fund") / F.greatest(F.lit(float(fund)), F.max("fund").over(so_far))).alias("peak_ratio"))


def rolling_backtest(calendar: DataFrame, unit_days: DataFrame, n: int, daily_budget: float) -> DataFrame:
    """The next-day backtest over a window of ``n`` dates ending at every date.

    For the end date at rank r the signal ranks are r+1 .. r+n-1; a sliding
    row frame over the calendar-sized table sums them.  End dates with fewer
    than ``n`` dates up to them have no row.
    """
    n = int(n)
    per_rank = (calendar.join(unit_days.select("signal_rank", "active", "value", "unfilled")
                              .withColumnRenamed("signal_rank", "day_rank"), "day_rank", "left")
                .fillna(0, subset=["active"]).fillna(0.0, subset=["value", "unfilled"]))
    w = Window.orderBy("day_rank")
    frame = w.rowsBetween(1, n - 1) if n > 1 else None
    cols = [F.col("trade_date").alias("end_date"),
            F.lead("trade_date", n - 1).over(w).alias("period_start")]
    if frame is not None:
        cols += [F.coalesce(F.sum("active").over(frame), F.lit(0)).cast("bigint").alias("active_days"),
                 F.coalesce(F.sum("value").over(frame), F.lit(0.0)).alias("value"),
                 F.coalesce(F.sum("unfilled").over(frame), F.lit(0.0)).alias("unfilled")]
    else:
        cols += [F.lit(0).cast("bigint").alias("active_days"), F.lit(0.0).alias("value"),
                 F.lit(0.0).alias("unfilled")]
    b = F.lit(float(daily_budget))
    return (per_rank.select(*cols).where(F.col("period_start").isNotNull())
            .select("end_date", "period_start", "active_days",
                    (F.col("active_days") * b).alias("invested"),
                    (F.col("value") * b).alias("gross_return"),
                    (F.col("unfilled") * b).alias("unfilled")))


def yearly_backtest(calendar: DataFrame, day_results: DataFrame, daily_budget: float) -> DataFrame:
    """The next-day backtest run separately inside each calendar year.

    ``day_results`` are per-signal-date results at budget B over all pairs;
    a pair counts for year y when both its dates fall in y.
    """
    dates = calendar.select(F.year("trade_date").alias("year"), "trade_date",
                            F.lit(None).cast("double").alias("value"),
                            F.lit(None).cast("double").alias("unfilled"),
                            F.lit(None).cast("int").alias("active"))
    days = (day_results.where(F.year("signal_date") == F.year("trade_date"))
            .select(F.year("signal_date").alias("year"), F.lit(None).cast("date").alias("trade_date"),
                    "value", "unfilled", F.lit(1).alias("active")))
    return (dates.unionByName(days).groupBy("year")
            .agg(F.min("trade_date").alias("period_start"),
                 F.max("trade_date").alias("period_end"),
                 F.count("active").alias("active_days"),
                 (F.count("active") * F.lit(float(daily_budget))).alias("invested"),
                 F.coalesce(F.sum("value"), F.lit(0.0)).alias("gross_return"),
                 F.coalesce(F.sum("unfilled"), F.lit(0.0)).alias("unfilled"))
            .select(F.col("year").cast("int").alias("year"), "period_start", "period_end", "active_days",
                    "invested", "gross_return", "unfilled"))


def scenario_daily_values(scenarios: DataFrame, calendar: DataFrame, unit_days: DataFrame) -> DataFrame:
    """Per (scenario, trade date with allocations): invested, value, unfilled.

    The output has one row per scenario and active day, so each scenario's
    signal-rank range is expanded with ``sequence`` and matched to the
    broadcast unit table by equality on the rank.
    """
    # an empty calendar has no max rank: clamp to -1 so nothing expands
    max_rank = F.coalesce(calendar.select(F.max("day_rank")).scalar(), F.lit(-1))
    active = F.broadcast(unit_days.where(F.col("active") == 1))
    last = F.least(F.col("trading_window") - 1, max_rank)
    expanded = (scenarios.where(last >= 1)
                .select("scenario_id", "daily_budget",
                        F.explode(F.sequence(F.lit(1), last)).alias("signal_rank")))
    b = F.col("daily_budget")
    return (expanded.join(active, "signal_rank")
            .select("scenario_id", "trade_date", b.alias("invested"),
                    (F.col("value") * b).alias("value"), (F.col("unfilled") * b).alias("unfilled")))


def window_sensitivity(calendar: DataFrame, unit_days: DataFrame) -> DataFrame:
    """Next-day backtest ratios for every window length 1..(calendar size).

    A window of N newest dates uses signal ranks 1..N-1, i.e. the prefix sums
    at signal rank N-1; matching each calendar date (rank N-1) with that
    prefix gives every window in one equi-join on calendar-sized tables.
    Ratios are per unit invested, so they do not depend on the budget.
    """
    cum = F.broadcast(unit_prefix_sums(unit_days).withColumnRenamed("signal_rank", "day_rank"))
    out = calendar.join(cum, "day_rank", "left")
    active = F.coalesce("cum_active", F.lit(0)).cast("bigint")
    return out.select(
        (F.col("day_rank") + 1).cast("int").alias("trading_window"),
        F.col("trade_date").alias("period_start"),
        active.alias("active_days"),
        F.when(active > 0, F.col("cum_value") / active).alias("return_ratio"),
        F.when(active > 0, F.col("cum_unfilled") / active).alias("unfilled_share"))
