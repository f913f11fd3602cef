"""Streaming file sources with explicit schemas, and a rate source for polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.schema import Table

# By default Spark silently skips a new file that is a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, **options: object
) -> DataFrame:
    """Read a folder of Parquet files as a stream. `options` are passed to the file source."""
    return (
        spark.readStream.schema(table.ddl)
        .options(**_MAX_FILE_AGE_OPTIONS, **options)
        .parquet(folder)
    )


def ticks(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, to drive jobs that poll for their input."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
