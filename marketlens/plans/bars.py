"""Jobs over the daily bar table: current panel, quality checks, calendar.

Every job takes ``(spark, tables_dir)`` and reads ``daily_bars`` (and
``tickers`` where noted) from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as B
from ..operators import calendar as C
from ..operators.stop_loss import stop_loss_outcomes as settle_purchases
from ..session import scratch_path
from ..sources import tables as T
from ..sources.panel_store import read_or_empty, upsert_latest
from .sql import CALENDAR, CURRENT_BARS, VALUED_BARS, with_ctes

WINDOW = 1000


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars: the latest load of each (symbol, trade_date)."""
    return B.current_bars(T.daily_bars(spark, tables_dir))


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared calendar of the bar table, computed once and checkpointed.

    Every (symbol, date) pair has a current version, so the distinct dates
    of the raw table are those of the current panel: the merge is skipped.
    """
    return C.materialize(C.trading_calendar(T.daily_bars(spark, tables_dir)))


def merge_bar_versions(spark: SparkSession, tables_dir: str, panel_path: str | None = None) -> DataFrame:
    """Upsert every load of ``daily_bars`` into a current-panel table and read it back.

    The table lives at ``panel_path`` (a new folder below the checkpoint
    root when omitted), partitioned by trade month.  Re-running with the
    same rows leaves it unchanged.
    """
    path = panel_path or scratch_path(spark, "bar_panel")
    bars = T.daily_bars(spark, tables_dir)
    upsert_latest(spark, path, bars.select(*B.BAR_COLUMNS), key_cols=B.KEY, version_col="loaded_at",
                  partition_col="trade_month", partition=B.trade_month())
    return read_or_empty(spark, path, B.PANEL_SCHEMA).select(*B.BAR_COLUMNS)


def adjust_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current bar's prices, made comparable across later splits and dividends."""
    return B.adjust_history(current(spark, tables_dir))


def stop_loss_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a fall by a tenth, or 20 bars without a new high, would have sold each possible purchase."""
    priced = current(spark, tables_dir).select("symbol", "trade_date", F.col("adj_close").alias("price"))
    return settle_purchases(priced.where((F.col("price") > 0) & ~F.isnan("price")))


def duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(symbol, trade_date) pairs loaded more than once, with repeat and version counts."""
    return B.duplicate_bars(T.daily_bars(spark, tables_dir))


def bad_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars that cannot be valued: null or NaN prices, or a zero open."""
    return B.bad_price_bars(current(spark, tables_dir))


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared calendar dates inside each symbol's history on which it has no bar."""
    return B.bar_gaps(current(spark, tables_dir), calendar(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's history span and bar count, checked against the ticker list."""
    return B.symbol_coverage(current(spark, tables_dir), T.tickers(spark, tables_dir))


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = "2015-01-01",
                      end: str = "2020-01-01") -> DataFrame:
    """All loaded rows dated strictly between two dates (both bounds exclusive)."""
    return B.filter_date_range(T.daily_bars(spark, tables_dir), start, end).select(*B.BAR_COLUMNS)


def lookback_years(spark: SparkSession, tables_dir: str, anchor: str = "2024-02-29", years: int = 3) -> DataFrame:
    """All loaded rows dated strictly inside the given years before an anchor date."""
    return B.lookback_years(T.daily_bars(spark, tables_dir), anchor, years).select(*B.BAR_COLUMNS)


def daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar's open-to-adjusted-close change and growth factor."""
    return B.daily_changes(current(spark, tables_dir))


def daily_gainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars that gained, with each one's share of its day's total gain."""
    return B.daily_gainers(current(spark, tables_dir))


def daily_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date: bars that gained, lost, stayed flat or could not be priced."""
    return B.daily_breadth(current(spark, tables_dir))


def top_gainers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest gainers of each trading date by price change."""
    return B.top_gainers_per_day(current(spark, tables_dir), 3)


def daily_cross_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trading date with its bars as a list ordered by symbol."""
    return B.daily_cross_section(current(spark, tables_dir))


def trading_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared trading calendar ranked newest first (rank 0)."""
    return calendar(spark, tables_dir)


def latest_dates(spark: SparkSession, tables_dir: str, n: int = WINDOW) -> DataFrame:
    """The newest ``n`` calendar dates, or all if there are fewer."""
    return C.latest_dates(calendar(spark, tables_dir), n)


def window_prices(spark: SparkSession, tables_dir: str, n: int = WINDOW) -> DataFrame:
    """Current bars on the newest ``n`` calendar dates, prices unchanged."""
    cur = current(spark, tables_dir).select("symbol", "trade_date", "open", "adj_close")
    return C.window_prices(cur, calendar(spark, tables_dir), n).select("symbol", "trade_date", "open", "adj_close")


def trading_day_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar date paired with the next newer one, the day its signal trades."""
    return C.trading_day_pairs(calendar(spark, tables_dir), "next_day")


def trading_day_pairs_lookahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar date paired with the next older one (look-ahead timing)."""
    return C.trading_day_pairs(calendar(spark, tables_dir), "lookahead")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.
# ---------------------------------------------------------------------------

BAR_COLS_SQL = ("trade_date, symbol, open, high, low, close, adj_close, volume, dividend_amount, "
                "split_coefficient, loaded_at")

MERGE_BAR_VERSIONS_SQL = with_ctes(CURRENT_BARS) + f"SELECT {BAR_COLS_SQL} FROM cur"

DUPLICATE_BARS_SQL = """
SELECT symbol, trade_date, count(*) AS rows, count(DISTINCT loaded_at) AS versions,
       count(DISTINCT CASE WHEN NOT isnan(adj_close) THEN adj_close END) AS adj_close_values,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM daily_bars GROUP BY symbol, trade_date HAVING count(*) >= 2
"""

BAD_PRICE_BARS_SQL = with_ctes(CURRENT_BARS) + """
SELECT * FROM (
  SELECT symbol, trade_date,
         CASE WHEN open IS NULL OR adj_close IS NULL THEN 'null_price'
              WHEN isnan(open) OR isnan(adj_close) THEN 'nan_price'
              WHEN open = 0 THEN 'zero_open' END AS reason, open, adj_close
  FROM cur) WHERE reason IS NOT NULL
"""

BAR_GAPS_SQL = with_ctes(CURRENT_BARS, CALENDAR) + """
SELECT s.symbol, c.trade_date AS missing_date
FROM (SELECT symbol, min(trade_date) AS first, max(trade_date) AS last FROM cur GROUP BY symbol) s
JOIN cal c ON c.trade_date > s.first AND c.trade_date < s.last
WHERE NOT EXISTS (SELECT 1 FROM cur b WHERE b.symbol = s.symbol AND b.trade_date = c.trade_date)
"""

SYMBOL_COVERAGE_SQL = with_ctes(CURRENT_BARS) + """
SELECT b.symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars,
       bool_or(t.sym IS NOT NULL) AS in_tickers,
       count(*) FILTER (WHERE (t.listed_on IS NOT NULL AND b.trade_date < t.listed_on)
                           OR (t.delisted_on IS NOT NULL AND b.trade_date >= t.delisted_on)) AS outside_listing
FROM cur b
LEFT JOIN (SELECT DISTINCT ON (upper(trim(symbol))) upper(trim(symbol)) AS sym, listed_on, delisted_on
           FROM tickers) t ON t.sym = upper(trim(b.symbol))
GROUP BY b.symbol
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT {BAR_COLS_SQL} FROM daily_bars
WHERE trade_date > DATE '2015-01-01' AND trade_date < DATE '2020-01-01'
"""

LOOKBACK_YEARS_SQL = f"""
SELECT {BAR_COLS_SQL} FROM daily_bars
WHERE trade_date > DATE '2021-02-28' AND trade_date < DATE '2024-02-29'
"""

DAILY_CHANGES_SQL = with_ctes(CURRENT_BARS, VALUED_BARS) + """
SELECT symbol, trade_date, open, adj_close, change, factor FROM valued
"""

DAILY_GAINERS_SQL = with_ctes(CURRENT_BARS, VALUED_BARS) + """
SELECT symbol, trade_date, change, change / sum(change) OVER (PARTITION BY trade_date) AS weight
FROM valued WHERE change > 0
"""

DAILY_BREADTH_SQL = with_ctes(CURRENT_BARS, VALUED_BARS) + """
SELECT trade_date, count(*) AS bars, count(*) FILTER (WHERE change > 0) AS gainers,
       count(*) FILTER (WHERE change < 0) AS losers, count(*) FILTER (WHERE change = 0) AS flat,
       count(*) FILTER (WHERE change IS NULL) AS unpriced
FROM valued GROUP BY trade_date
"""

TOP_GAINERS_PER_DAY_SQL = with_ctes(CURRENT_BARS, VALUED_BARS) + """
SELECT trade_date, rank, symbol, change FROM (
  SELECT trade_date, symbol, change,
         CAST(row_number() OVER (PARTITION BY trade_date ORDER BY change DESC, symbol) AS INTEGER) AS rank
  FROM valued WHERE change > 0) WHERE rank <= 3
"""

TRADING_CALENDAR_SQL = with_ctes(CALENDAR) + "SELECT trade_date, day_rank FROM cal"

LATEST_DATES_SQL = with_ctes(CALENDAR) + f"SELECT trade_date FROM cal WHERE day_rank < {WINDOW}"

WINDOW_PRICES_SQL = with_ctes(CURRENT_BARS, CALENDAR) + f"""
SELECT symbol, trade_date, open, adj_close FROM cur
WHERE trade_date IN (SELECT trade_date FROM cal WHERE day_rank < {WINDOW})
"""

TRADING_DAY_PAIRS_SQL = with_ctes(CALENDAR) + """
SELECT s.trade_date AS signal_date, t.trade_date, s.day_rank AS signal_rank, t.day_rank AS trade_rank
FROM cal s JOIN cal t ON t.day_rank = s.day_rank - 1
"""

TRADING_DAY_PAIRS_LOOKAHEAD_SQL = with_ctes(CALENDAR) + """
SELECT s.trade_date AS signal_date, t.trade_date, s.day_rank AS signal_rank, t.day_rank AS trade_rank
FROM cal s JOIN cal t ON t.day_rank = s.day_rank + 1
"""

DAILY_CROSS_SECTION_SQL = with_ctes(CURRENT_BARS) + """
SELECT trade_date, count(*) AS bar_count,
       list({'symbol': symbol, 'open': open, 'adj_close': adj_close} ORDER BY symbol) AS bars
FROM cur GROUP BY trade_date
"""

ADJUST_PRICE_HISTORY_SQL = with_ctes(CURRENT_BARS) + """
, parts AS (
  SELECT *, 1 - dividend_amount / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) AS dividend_part,
         1 / nullif(split_coefficient, 0) AS split_part
  FROM cur
),
events AS (
  SELECT *, CASE WHEN dividend_part > 0 AND NOT isnan(dividend_part) THEN dividend_part ELSE 1 END
          * CASE WHEN split_part > 0 AND NOT isnan(split_part) THEN split_part ELSE 1 END AS event
  FROM parts
),
adjusted AS (
  SELECT *, coalesce(product(event) OVER (PARTITION BY symbol ORDER BY trade_date
                                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment
  FROM events
)
SELECT symbol, trade_date, adjustment, adjustment * open AS adj_open, adjustment * high AS adj_high,
       adjustment * low AS adj_low, adjustment * close AS adj_close
FROM adjusted
"""
