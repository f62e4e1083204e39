"""The shared trading calendar and trading-day adjacency.

The calendar is the set of distinct trade dates over *all* symbols, ranked
newest first (rank 0).  Adjacency is taken on this shared calendar, never
on one symbol's own series, so a symbol's missing day does not shift its
neighbours.

Size bound: the calendar holds one row per trading day of the covered time
span (at most 366 per year), whatever the number of symbols or loads, which
is why calendar-keyed tables are broadcast to the bar-sized side of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_calendar(bars: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """``(trade_date, day_rank)`` with the newest date ranked 0, no gaps.

    The distinct dates are reduced with partial aggregation first; the
    ranking window then runs in one task over one row per trading day,
    a size bounded by the covered time span (about 252 rows a year), never
    by the number of symbols or loads.
    """
    dates = (bars.select(F.col(date_col).alias("trade_date"))
             .where(F.col("trade_date").isNotNull()).distinct())
    newest_first = Window.orderBy(F.desc("trade_date"))
    return dates.select("trade_date", (F.row_number().over(newest_first) - 1).cast("int").alias("day_rank"))


def materialize(calendar: DataFrame) -> DataFrame:
    """Compute the calendar once and cut its lineage with a reliable checkpoint.

    Jobs use the calendar in several places (pairs, windows, ranks); one
    small table in the shared checkpoint folder replaces re-deriving it from
    the bars each time.
    """
    from ..session import checkpoint_root
    checkpoint_root(calendar.sparkSession)
    return calendar.checkpoint(eager=True)


def latest_dates(calendar: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest calendar dates (all of them if there are fewer)."""
    return calendar.where(F.col("day_rank") < F.lit(int(n))).select("trade_date")


def window_start(calendar: DataFrame, n) -> "F.Column":
    """The oldest date of the ``n`` newest calendar dates, as a scalar subquery.

    Filtering bars with ``trade_date >= window_start`` lets the optimizer
    push the window below the version merge and into the scan, so jobs on
    the newest dates never aggregate the rest of the history.
    """
    return calendar.where(F.col("day_rank") < F.lit(n)).agg(F.min("trade_date")).scalar()


def window_prices(bars: DataFrame, calendar: DataFrame, n: int) -> DataFrame:
    """All bars dated on the ``n`` newest calendar dates (a broadcast semi join)."""
    window = F.broadcast(calendar.where(F.col("day_rank") < F.lit(int(n))).select("trade_date"))
    return bars.join(window, "trade_date", "left_semi")


TIMINGS = ("next_day", "lookahead")


def trading_day_pairs(calendar: DataFrame, timing: str = "next_day") -> DataFrame:
    """Pair each signal date with the date its signal is traded on.

    ``next_day``: the next newer calendar date (trade_rank = signal_rank - 1).
    ``lookahead``: the next older date (trade_rank = signal_rank + 1), the
    look-ahead timing that buys a day's gainers the day before, kept to measure its bias.
    The edge date without a partner has no row.
    """
    if timing not in TIMINGS:
        raise ValueError(f"timing must be one of {TIMINGS}, got {timing!r}")
    step = -1 if timing == "next_day" else 1
    sig = calendar.select(F.col("trade_date").alias("signal_date"), F.col("day_rank").alias("signal_rank"))
    trd = calendar.select(F.col("trade_date"), F.col("day_rank").alias("trade_rank"))
    return (sig.withColumn("trade_rank", F.col("signal_rank") + F.lit(step))
            .join(F.broadcast(trd), "trade_rank")
            .select("signal_date", "trade_date", "signal_rank", "trade_rank"))


def window_pairs(pairs: DataFrame, n: int) -> DataFrame:
    """Pairs whose signal and trade date both lie in the ``n`` newest dates."""
    return pairs.where(F.greatest("signal_rank", "trade_rank") < F.lit(int(n)))
