"""Parquet tables of a data folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read, with the columns each job may touch.
TABLES = ("daily_bars", "vendor_symbol_bars", "vendor_lines", "downloads", "tickers", "scenarios")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; projections and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def vendor_symbol_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_symbol_bars")


def vendor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_lines")


def downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "downloads")


def tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickers")


def scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenarios")
