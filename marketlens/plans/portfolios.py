"""Jobs that help to choose which stocks to hold together.

Every job takes ``(spark, tables_dir)`` and reads ``daily_bars`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import portfolios as P
from .bars import WINDOW, calendar, current
from .sql import CALENDAR, CURRENT_BARS, with_ctes


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely the daily returns of every two symbols move together."""
    return P.return_correlations(P.daily_returns(current(spark, tables_dir), calendar(spark, tables_dir)))


def stock_package_trials(spark: SparkSession, tables_dir: str, window: int = WINDOW) -> DataFrame:
    """Growth and worst fall of ten thousand random packages of four stocks."""
    return P.package_trials(current(spark, tables_dir), calendar(spark, tables_dir), window)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

PRICED_BARS = """priced AS (
  SELECT symbol, day_rank, adj_close FROM cur JOIN cal USING (trade_date)
  WHERE symbol IS NOT NULL AND isfinite(adj_close) AND adj_close > 0
)"""

RETURN_CORRELATIONS_SQL = with_ctes(CURRENT_BARS, CALENDAR, PRICED_BARS) + """
, returns AS (
  SELECT b.symbol, b.day_rank, b.adj_close / p.adj_close - 1 AS r
  FROM priced b JOIN priced p ON p.symbol = b.symbol AND p.day_rank = b.day_rank + 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.day_rank = b.day_rank AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 20
"""

STOCK_PACKAGE_TRIALS_SQL = with_ctes(CURRENT_BARS, CALENDAR, PRICED_BARS) + f"""
, dates AS (SELECT day_rank FROM cal WHERE day_rank < {WINDOW}),
candidates AS (
  SELECT symbol, adj_close AS paid, row_number() OVER (ORDER BY symbol) - 1 AS number, count(*) OVER () AS candidates
  FROM priced WHERE day_rank = (SELECT max(day_rank) FROM dates)
),
paths AS (
  SELECT c.symbol, d.day_rank, last_value(p.adj_close IGNORE NULLS) OVER (PARTITION BY c.symbol ORDER BY d.day_rank DESC) / c.paid AS growth
  FROM candidates c CROSS JOIN dates d LEFT JOIN priced p ON p.symbol = c.symbol AND p.day_rank = d.day_rank
),
picks AS (
  SELECT k.package, s.place, c.symbol
  FROM range(10000) k(package) CROSS JOIN range(4) s(place)
  JOIN candidates c ON c.number = ('0x' || substr(md5('42|' || k.package || '|' || s.place), 1, 8))::BIGINT % c.candidates
),
worth AS (
  SELECT package, day_rank, sum(growth) / 4 AS value
  FROM picks JOIN paths USING (symbol) GROUP BY package, day_rank
),
falls AS (SELECT *, 1 - value / max(value) OVER (PARTITION BY package ORDER BY day_rank DESC) AS fall FROM worth)
SELECT package, any_value(held.symbols) AS symbols, arg_min(value, day_rank) AS growth, max(fall) AS max_drawdown
FROM falls JOIN (SELECT package, list(symbol ORDER BY place) AS symbols FROM picks GROUP BY package) held USING (package)
GROUP BY package
"""
