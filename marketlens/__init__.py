"""Spark-native analytics for daily market prices.

The library turns landed vendor price files and a curated daily bar table
into typed price panels, backtests a daily momentum allocation rule,
benchmarks it against a reproducible bootstrap of equal-weight portfolios
and reports many budget/window scenarios in one Spark plan.

Layout:

* ``functions``  - column expressions (parsing, price arithmetic, hashing).
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``sources``    - readers and writers (parquet tables, vendor text, stores).
* ``plans``      - complete jobs that read the tables of a folder.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
