"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_BYTES = 1 << 30


def file_source_path(path: str) -> str:
    """A path a file stream source accepts.

    File stream sources watch a folder (or glob) for new files; a single
    landed file is addressed by a glob that matches exactly that file.
    """
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of parquet files landing under ``path``.

    Without a number of files, a batch takes files of up to ``BATCH_BYTES``.
    Each batch has a cost of its own, so a backlog of many small files is
    caught up in few batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(file_source_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
