"""Monthly summaries of price growth that answer percentiles for any span of months.

A summary is a quantile sketch.  Sketches merge, so a span needs only the
sketches of its months, whatever the number of bars behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prices import factor

# Items on a sketch's top level: the rank error stays well below 1% of the values, merged or not.
SKETCH_SIZE = 800
PERCENTILES = {"p99": 0.99, "p75": 0.75, "p50": 0.5, "p25": 0.25}
SUMMARY_SCHEMA = "changes bigint, sketch binary, month date"


def monthly_summaries(current: DataFrame) -> DataFrame:
    """``changes, sketch, month`` of the growth factors of each month's bars."""
    return (current.select(F.trunc("trade_date", "month").alias("month"), factor().alias("factor")).where("factor is not null")
            .groupBy("month").agg(F.count("factor").alias("changes"), F.kll_sketch_agg_double("factor", SKETCH_SIZE).alias("sketch"))
            .select("changes", "sketch", "month"))


def span_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles for every pair of months ``first_month <= last_month``.

    The months of all spans with the same start merge into one running sketch,
    a month at a time.  Their number follows from the calendar, not from the bars.
    """
    starts = summaries.select(F.col("month").alias("first_month"))
    running = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    spans = starts.join(F.broadcast(summaries), F.col("first_month") <= F.col("month")).select(
        "first_month", F.col("month").alias("last_month"), F.sum("changes").over(running).alias("changes"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(running).alias("sketch"))
    return spans.select("first_month", "last_month", "changes",
                        *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()])
