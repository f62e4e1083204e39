"""Bootstrap benchmark jobs: equal-weight day values, weights, percentiles.

The benchmark capital C is the momentum backtest's invested amount at the
same budget and window (35 a day over 1,000 dates by default), and draws
come from the hash-based Poisson(1) resample of whole trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from ..operators import bootstrap as BS
from ..operators import calendar as C
from .backtests import BUDGET, WINDOW, _prices, backtest_for, in_window
from .bars import calendar
from .sql import CALENDAR, CURRENT_BARS, VALUED_BARS, momentum_positions, with_ctes

SEED = 42
WEIGHT_TRIALS = 10
TRIALS = 200


def equal_weight_value(spark: SparkSession, tables_dir: str, trading_window: int = WINDOW,
                       capital: float = 1.0) -> DataFrame:
    """Per window date: value of ``capital`` split evenly over its valued bars."""
    cal = calendar(spark, tables_dir)
    prices = in_window(_prices(spark, tables_dir), cal, trading_window)
    return BS.equal_weight_value(prices, C.latest_dates(cal, trading_window), capital)


def bootstrap_weights(spark: SparkSession, tables_dir: str, trials: int = WEIGHT_TRIALS,
                      seed: int = SEED) -> DataFrame:
    """How often each calendar date is drawn in each trial (zeros included)."""
    return BS.bootstrap_weights(calendar(spark, tables_dir).select("trade_date"), trials, seed)


def _draws(spark: SparkSession, tables_dir: str, daily_budget: float, trading_window: int,
           trials, seed: int):
    """(capital column, draws per (trial, date) with unit and scaled values)."""
    cal = calendar(spark, tables_dir)
    prices = _prices(spark, tables_dir)
    capital = backtest_for(prices, cal, daily_budget, trading_window).select("invested").scalar()
    window = C.latest_dates(cal, trading_window)
    ew = BS.equal_weight_value(in_window(prices, cal, trading_window), window, 1.0)
    draws = (BS.bootstrap_weights(ew.select("trade_date"), trials, seed)
             .join(F.broadcast(ew.select("trade_date", F.col("value").alias("unit_value"))), "trade_date")
             .withColumn("value", F.col("unit_value") * capital))
    return capital, draws


def bootstrap_draws(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                    trading_window: int = WINDOW, trial: int = 0, seed: int = SEED) -> DataFrame:
    """The draw table of one trial: each window date's value at the capital and its weight."""
    _, draws = _draws(spark, tables_dir, daily_budget, trading_window, [trial], seed)
    return draws.select("trial", "trade_date", "value", "weight")


def _scaled(pct: DataFrame, capital, keep) -> DataFrame:
    return pct.select(*keep, "draws", *[(F.col(c) * capital).alias(c) for c in BS.PCT_COLS])


def bootstrap_benchmark(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                        trading_window: int = WINDOW, trial: int = 0, seed: int = SEED) -> DataFrame:
    """One row: capital, draws and the exact p99/p75/p50/p25 of the draws."""
    capital, draws = _draws(spark, tables_dir, daily_budget, trading_window, [trial], seed)
    probs = F.array(*[F.lit(p) for p in BS.PROBS])
    one = draws.agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("draws"),
                    F.percentile("unit_value", probs, F.col("weight")).alias("_p"))
    return one.select(capital.alias("capital"), "draws",
                      *[(F.col("_p")[i] * capital).alias(c) for i, c in enumerate(BS.PCT_COLS)])


def bootstrap_trials(spark: SparkSession, tables_dir: str, trials: int = TRIALS, daily_budget: float = BUDGET,
                     trading_window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Exact percentiles per trial (0..trials-1) of the same draws."""
    capital, draws = _draws(spark, tables_dir, daily_budget, trading_window, trials, seed)
    pct = BS.weighted_percentiles(draws, ["trial"], value="unit_value")
    return _scaled(pct, capital, ["trial"])


def approx_value_percentiles(spark: SparkSession, tables_dir: str, daily_budget: float = BUDGET,
                             trading_window: int = WINDOW, trial: int = 0, seed: int = SEED) -> DataFrame:
    """The benchmark's percentiles from a mergeable sketch (rank error 1e-4)."""
    capital, draws = _draws(spark, tables_dir, daily_budget, trading_window, [trial], seed)
    # Each draw is repeated by its weight, so the row count is exactly n.
    rep = draws.select(F.explode(F.array_repeat("unit_value", F.col("weight").cast("int"))).alias("v"))
    one = rep.agg(F.count(F.lit(1)).alias("draws"),
                  F.percentile_approx("v", list(BS.PROBS), 10_000).alias("_p"))
    return one.select("draws", *[(F.col("_p")[i] * capital).alias(c) for i, c in enumerate(BS.PCT_COLS)])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_THRESHOLDS = ", ".join(str(t) for t in (
    1580030168, 3160060337, 3950075421, 4213413783, 4279248373, 4292415291,
    4294609777, 4294923276, 4294962463, 4294966817, 4294967252, 4294967292))


def _weight_sql(trial: str, day: str) -> str:
    u = f"CAST('0x' || substr(md5('{SEED}|' || CAST({trial} AS VARCHAR) || '|' || strftime({day}, '%Y-%m-%d')), 1, 8) AS BIGINT)"
    return f"(SELECT count(*) FROM unnest([{_THRESHOLDS}]) AS t(x) WHERE x <= {u})"


_BASE = (CURRENT_BARS, VALUED_BARS, CALENDAR)

EQUAL_WEIGHT_VALUE_SQL = with_ctes(*_BASE) + f"""
SELECT trade_date, count(*) AS valued_bars, avg(factor) AS value
FROM valued WHERE factor IS NOT NULL
  AND trade_date IN (SELECT trade_date FROM cal WHERE day_rank < {WINDOW})
GROUP BY trade_date
"""

BOOTSTRAP_WEIGHTS_SQL = with_ctes(CALENDAR) + f"""
SELECT CAST(k AS INTEGER) AS trial, trade_date, {_weight_sql('k', 'trade_date')} AS weight
FROM cal, range({WEIGHT_TRIALS}) AS r(k)
"""

_DRAWS = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + f"""
, capital AS (SELECT {BUDGET} * count(DISTINCT signal_date) AS c FROM pos),
ew AS (
  SELECT trade_date, avg(factor) AS mf FROM valued
  WHERE factor IS NOT NULL AND trade_date IN (SELECT trade_date FROM cal WHERE day_rank < {WINDOW})
  GROUP BY trade_date
),
draws AS (
  SELECT 0 AS trial, trade_date, (SELECT c FROM capital) * mf AS value, {_weight_sql('0', 'trade_date')} AS weight
  FROM ew
)
"""

BOOTSTRAP_DRAWS_SQL = _DRAWS + "SELECT CAST(trial AS INTEGER) AS trial, trade_date, value, weight FROM draws"

BOOTSTRAP_BENCHMARK_SQL = _DRAWS + """
SELECT (SELECT c FROM capital) AS capital, (SELECT coalesce(sum(weight), 0) FROM draws) AS draws,
       quantile_cont(value, 0.99) AS p99, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.25) AS p25
FROM (SELECT value FROM draws, range(weight) AS r(i))
"""

BOOTSTRAP_TRIALS_SQL = with_ctes(*_BASE, momentum_positions(BUDGET, WINDOW)) + f"""
, capital AS (SELECT {BUDGET} * count(DISTINCT signal_date) AS c FROM pos),
ew AS (
  SELECT trade_date, avg(factor) AS mf FROM valued
  WHERE factor IS NOT NULL AND trade_date IN (SELECT trade_date FROM cal WHERE day_rank < {WINDOW})
  GROUP BY trade_date
),
draws AS (
  SELECT k AS trial, trade_date, (SELECT c FROM capital) * mf AS value, {_weight_sql('k', 'trade_date')} AS weight
  FROM ew, range({TRIALS}) AS t(k)
)
SELECT CAST(d.trial AS INTEGER) AS trial, d.draws, q.p99, q.p75, q.p50, q.p25
FROM (SELECT trial, sum(weight) AS draws FROM draws GROUP BY trial) d
LEFT JOIN (SELECT trial, quantile_cont(value, 0.99) AS p99, quantile_cont(value, 0.75) AS p75,
                  quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.25) AS p25
           FROM (SELECT trial, value FROM draws, range(weight) AS r(i)) GROUP BY trial) q USING (trial)
"""
