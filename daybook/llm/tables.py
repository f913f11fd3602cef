"""A corpus folder: one Parquet table per input, such as `documents.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of these tables:

    - `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
    - `labels` (for a subset of documents): `doc_id`, `quality` (1 or 0)
    - `embeddings`: `vec_id`, `embedding`
    - `conversations`: `conv_id`, `turn`, `role`, `text`
    """
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
