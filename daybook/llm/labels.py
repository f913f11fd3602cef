"""Join binary labels to a partially labelled set of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_labels(
    rows: DataFrame, labels: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Deduplicate `rows` and inner join them on `key` to their `label` of 0 or 1.

    Null keys, null or non-binary labels, and keys with conflicting labels are ignored.
    """
    valid_labels = (
        labels.select(
            col(id_col).alias("key"), col(label_col).try_cast("int").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    return rows.distinct().join(valid_labels, "key")
