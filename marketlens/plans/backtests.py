"""Momentum backtest jobs over the current bar panel.

Defaults follow the standard scenario: a budget of 35 a day over the 1,000
newest trading dates, with next-day timing (buy a day's gainers on the next
trading date).  ``lookahead`` buys a day's gainers on the previous trading
date, a look-ahead timing kept to measure how much it inflates results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vendor import normalize_symbol
from ..operators import backtest as BT
from ..operators import bars as B
from ..operators import calendar as C
from ..sources import tables as T
from .bars import calendar, current
from .sql import CALENDAR, CURRENT_BARS, VALUED_BARS, momentum_positions, with_ctes

BUDGET = 35.0
WINDOW = 1000
ROLLING_WINDOW = 250
FUND = 35000.0

PRICE_COLS = ("symbol", "trade_date", "open", "adj_close")


def in_window(prices: DataFrame, cal: DataFrame, trading_window: int) -> DataFrame:
    """Bars from the window's oldest date on (pushed below the version merge)."""
    return prices.where(F.col("trade_date") >= C.window_start(cal, int(trading_window)))


def positions_for(prices: DataFrame, cal: DataFrame, daily_budget: float, trading_window: int,
                  timing: str = "next_day") -> DataFrame:
    """Valued allocations of the window (all rules of the backtest)."""
    prices = in_window(prices, cal, trading_window)
    pairs = C.window_pairs(C.trading_day_pairs(cal, timing), trading_window)
    alloc = BT.gainer_allocations(prices, pairs, daily_budget)
    return BT.value_positions(alloc, prices, pairs)


def backtest_for(prices: DataFrame, cal: DataFrame, daily_budget: float, trading_window: int,
                 timing: str = "next_day") -> DataFrame:
    """One-row backtest summary of ``prices`` on calendar ``cal``."""
    if trading_window < 1:
        raise ValueError("trading_window must be at least 1")
    pos = positions_for(prices, cal, daily_budget, trading_window, timing)
    window_dates = C.latest_dates(cal, trading_window)
    return BT.backtest_summary(window_dates, BT.signal_day_results(pos), daily_budget)


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with the columns the backtest reads."""
    return current(spark, tables_dir).select(*PRICE_COLS)


def daily_allocations(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                      trading_window: int = WINDOW) -> DataFrame:
    """Each signal date's budget split over its gainers, to trade on the next date."""
    cal = calendar(spark, tables_dir)
    pairs = C.window_pairs(C.trading_day_pairs(cal, "next_day"), trading_window)
    return (BT.gainer_allocations(in_window(_prices(spark, tables_dir), cal, trading_window), pairs, daily_budget)
            .select("signal_date", "symbol", "trade_date", "amount"))


def position_values(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                    trading_window: int = WINDOW) -> DataFrame:
    """Every allocation valued at its symbol's growth on the trade date."""
    pos = positions_for(_prices(spark, tables_dir), calendar(spark, tables_dir), daily_budget, trading_window)
    return pos.select("signal_date", "symbol", "trade_date", "amount", "factor", "value", "filled")


def daily_portfolio_value(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                          trading_window: int = WINDOW) -> DataFrame:
    """Per trade date: invested, value at the close and unfilled amount."""
    pos = positions_for(_prices(spark, tables_dir), calendar(spark, tables_dir), daily_budget, trading_window)
    return BT.daily_portfolio_value(pos)


def unfilled_allocations(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                         trading_window: int = WINDOW) -> DataFrame:
    """Allocations that could not be filled, with the reason."""
    pos = positions_for(_prices(spark, tables_dir), calendar(spark, tables_dir), daily_budget, trading_window)
    return (pos.where(~F.col("filled"))
            .select("signal_date", "symbol", "trade_date", "amount", "reason"))


def momentum_backtest(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                      trading_window: int = WINDOW) -> DataFrame:
    """Buy yesterday's gainers, value them today, over the newest N dates."""
    return backtest_for(_prices(spark, tables_dir), calendar(spark, tables_dir), daily_budget, trading_window)


def momentum_backtest_lookahead(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                                trading_window: int = WINDOW) -> DataFrame:
    """The backtest with look-ahead timing: gainers bought on the previous trading date."""
    return backtest_for(_prices(spark, tables_dir), calendar(spark, tables_dir), daily_budget,
                        trading_window, "lookahead")


def fund_backtest(spark: SparkSession, tables_dir: str, fund: float = FUND, trading_window: int = WINDOW) -> DataFrame:
    """The momentum rule with one fund carried from day to day, on unadjusted closes, as adjustments are not gains."""
    cal = calendar(spark, tables_dir)
    prices = current(spark, tables_dir).select("symbol", "trade_date", "open", F.col("close").alias("adj_close"))
    pairs = C.window_pairs(C.trading_day_pairs(cal), trading_window)
    return BT.carried_fund(BT.unit_day_table(in_window(prices, cal, trading_window), pairs), fund)


def symbol_attribution(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                       trading_window: int = WINDOW) -> DataFrame:
    """The backtest broken down by symbol: allocations, amounts, value, unfilled."""
    pos = positions_for(_prices(spark, tables_dir), calendar(spark, tables_dir), daily_budget, trading_window)
    return BT.symbol_attribution(pos)


def unit_days(prices: DataFrame, cal: DataFrame, timing: str = "next_day") -> DataFrame:
    """Unit-budget results of every signal date of the whole calendar."""
    return BT.unit_day_table(prices, C.trading_day_pairs(cal, timing))


def rolling_backtest(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                     trading_window: int = ROLLING_WINDOW) -> DataFrame:
    """The backtest over a window of ``trading_window`` dates ending at every date."""
    cal = calendar(spark, tables_dir)
    return BT.rolling_backtest(cal, unit_days(_prices(spark, tables_dir), cal), trading_window, daily_budget)


def window_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per unit invested, and the unfilled share, for every window length.

    Shows how the momentum rule's result depends on how many of the newest
    trading dates it runs over (for example 1,000 against 400 dates).
    """
    cal = calendar(spark, tables_dir)
    return BT.window_sensitivity(cal, unit_days(_prices(spark, tables_dir), cal))


def yearly_backtest(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET) -> DataFrame:
    """The backtest run separately inside each calendar year."""
    cal = calendar(spark, tables_dir)
    prices = _prices(spark, tables_dir)
    pairs = C.trading_day_pairs(cal, "next_day").where(F.year("signal_date") == F.year("trade_date"))
    days = BT.signal_day_results(BT.value_positions(BT.gainer_allocations(prices, pairs, daily_budget), prices, pairs))
    return BT.yearly_backtest(cal, days, daily_budget)


def tracked_momentum_backtest(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                              trading_window: int = WINDOW) -> DataFrame:
    """The backtest on bars of tracked tickers only (their own calendar)."""
    tracked = (T.tickers(spark, tables_dir).where(F.col("tracked"))
               .select(normalize_symbol("symbol").alias("tsym")).distinct())
    bars = T.daily_bars(spark, tables_dir).withColumn("tsym", normalize_symbol("symbol"))
    kept = bars.join(tracked, "tsym", "left_semi").drop("tsym")
    prices = B.current_bars(kept).select(*PRICE_COLS)
    return backtest_for(prices, C.materialize(C.trading_calendar(kept)), daily_budget, trading_window)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

def _summary_sql(budget: float, window: int) -> str:
    return f"""
SELECT (SELECT min(trade_date) FROM cal WHERE day_rank < {window}) AS period_start,
       (SELECT max(trade_date) FROM cal WHERE day_rank < {window}) AS period_end,
       count(DISTINCT signal_date) AS active_days,
       {budget} * count(DISTINCT signal_date) AS invested,
       coalesce(sum(value), 0.0) AS gross_return,
       coalesce(sum(unfilled), 0.0) AS unfilled
FROM pos
"""


_BASE = (CURRENT_BARS, VALUED_BARS, CALENDAR)

DAILY_ALLOCATIONS_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + \
    "SELECT signal_date, symbol, trade_date, amount FROM alloc"

POSITION_VALUES_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + \
    "SELECT signal_date, symbol, trade_date, amount, factor, value, filled FROM pos"

DAILY_PORTFOLIO_VALUE_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + """
SELECT trade_date, sum(amount) AS invested, sum(value) AS value, sum(unfilled) AS unfilled
FROM pos GROUP BY trade_date
"""

UNFILLED_ALLOCATIONS_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + \
    "SELECT signal_date, symbol, trade_date, amount, reason FROM pos WHERE NOT filled"

MOMENTUM_BACKTEST_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + _summary_sql(BUDGET, WINDOW)

MOMENTUM_BACKTEST_LOOKAHEAD_SQL = (with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW, "lookahead"))
                                   + _summary_sql(BUDGET, WINDOW))

SYMBOL_ATTRIBUTION_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + """
SELECT symbol, count(*) AS allocations, sum(amount) AS allocated, sum(value) AS value,
       sum(unfilled) AS unfilled
FROM pos GROUP BY symbol
"""

ROLLING_BACKTEST_SQL = with_ctes(*_BASE, momentum_positions(1.0, 10 ** 9)) + f"""
, per_day AS (
  SELECT signal_rank, sum(value) AS value, sum(unfilled) AS unfilled
  FROM pos JOIN pairs USING (signal_date) GROUP BY signal_rank
)
SELECT e.trade_date AS end_date, s.trade_date AS period_start,
       (SELECT count(*) FROM per_day d WHERE d.signal_rank > e.day_rank
          AND d.signal_rank <= e.day_rank + {ROLLING_WINDOW - 1}) AS active_days,
       {BUDGET} * (SELECT count(*) FROM per_day d WHERE d.signal_rank > e.day_rank
          AND d.signal_rank <= e.day_rank + {ROLLING_WINDOW - 1}) AS invested,
       {BUDGET} * coalesce((SELECT sum(value) FROM per_day d WHERE d.signal_rank > e.day_rank
          AND d.signal_rank <= e.day_rank + {ROLLING_WINDOW - 1}), 0.0) AS gross_return,
       {BUDGET} * coalesce((SELECT sum(unfilled) FROM per_day d WHERE d.signal_rank > e.day_rank
          AND d.signal_rank <= e.day_rank + {ROLLING_WINDOW - 1}), 0.0) AS unfilled
FROM cal e JOIN cal s ON s.day_rank = e.day_rank + {ROLLING_WINDOW - 1}
"""

YEARLY_BACKTEST_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, 10 ** 9)) + f"""
, per_year AS (
  SELECT year(signal_date) AS year, count(DISTINCT signal_date) AS active_days,
         sum(value) AS value, sum(unfilled) AS unfilled
  FROM pos WHERE year(signal_date) = year(trade_date) GROUP BY 1
)
SELECT CAST(c.year AS INTEGER) AS year, c.period_start, c.period_end,
       coalesce(p.active_days, 0) AS active_days,
       {BUDGET} * coalesce(p.active_days, 0) AS invested,
       coalesce(p.value, 0.0) AS gross_return, coalesce(p.unfilled, 0.0) AS unfilled
FROM (SELECT year(trade_date) AS year, min(trade_date) AS period_start, max(trade_date) AS period_end
      FROM cal GROUP BY 1) c LEFT JOIN per_year p USING (year)
"""

TRACKED_MOMENTUM_BACKTEST_SQL = with_ctes(
    "tracked_bars AS (SELECT * FROM daily_bars WHERE upper(trim(symbol)) IN "
    "(SELECT upper(trim(symbol)) FROM tickers WHERE tracked))",
    CURRENT_BARS.replace("FROM daily_bars", "FROM tracked_bars"), VALUED_BARS,
    CALENDAR.replace("FROM daily_bars", "FROM tracked_bars"),
    momentum_positions(BUDGET, WINDOW)) + _summary_sql(BUDGET, WINDOW)

WINDOW_SENSITIVITY_SQL = with_ctes(*_BASE, momentum_positions(1.0, 10 ** 9)) + """
, per_day AS (
  SELECT p.signal_rank, sum(value) AS value, sum(unfilled) AS unfilled
  FROM pos JOIN pairs p USING (signal_date) GROUP BY p.signal_rank
)
SELECT CAST(c.day_rank + 1 AS INTEGER) AS trading_window, c.trade_date AS period_start,
       (SELECT count(*) FROM per_day d WHERE d.signal_rank <= c.day_rank) AS active_days,
       (SELECT sum(value) / count(*) FROM per_day d WHERE d.signal_rank <= c.day_rank) AS return_ratio,
       (SELECT sum(unfilled) / count(*) FROM per_day d WHERE d.signal_rank <= c.day_rank) AS unfilled_share
FROM cal c
"""

# The fund is carried date by date, by recursion instead of running products.
FUND_BACKTEST_SQL = (with_ctes(CURRENT_BARS.replace("SELECT *", "SELECT * REPLACE (close AS adj_close)"), VALUED_BARS, CALENDAR,
                               momentum_positions(1.0, WINDOW)).replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, days AS (
  SELECT p.trade_date, p.trade_rank, count(pos.symbol) AS signals, sum(pos.value) AS value, sum(pos.unfilled) AS unfilled
  FROM pairs p LEFT JOIN pos USING (trade_date) GROUP BY ALL
),
carried AS (
  SELECT CAST(NULL AS DATE) AS trade_date, least({WINDOW}, (SELECT count(*) FROM cal)) - 1 AS trade_rank,
         CAST({FUND} AS DOUBLE) AS fund, CAST(0 AS DOUBLE) AS cash, CAST({FUND} AS DOUBLE) AS peak
  UNION ALL
  SELECT trade_date, trade_rank, fund, cash, greatest(peak, fund)
  FROM (SELECT d.trade_date, d.trade_rank, c.peak, CASE WHEN signals > 0 THEN c.fund * (value + unfilled) ELSE c.fund END AS fund,
               CASE WHEN signals > 0 THEN c.fund * unfilled ELSE c.fund END AS cash
        FROM carried c JOIN days d ON d.trade_rank = c.trade_rank - 1)
)
SELECT trade_date, fund, cash, fund / peak AS peak_ratio FROM carried WHERE trade_date IS NOT NULL
""")
