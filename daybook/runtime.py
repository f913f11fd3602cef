"""Cluster helpers: shared scratch space, concurrent jobs and serialization of task code."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must survive the loss of an executor.

    On a cluster, set it with `spark.checkpoint.dir`. Only a local session may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="daybook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large result as Parquet, so later steps can prune it and estimate its size."""
    spark = rows.sparkSession
    path = scratch_folder(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], **metric_exprs: str
) -> tuple[Result, dict[str, Any]]:
    """Run an action that reads all rows, and collect the named SQL aggregates in the same pass."""
    if not metric_exprs:
        return action(rows), {}
    observation = Observation()
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    return action(rows.observe(observation, *aggregates)), observation.get


@dataclass(frozen=True)
class SizedDataFrame:
    """A checkpointed DataFrame with its row count and approximate in-memory size."""

    rows: DataFrame
    count: int
    bytes: int


def measure(rows: DataFrame) -> SizedDataFrame:
    """Checkpoint and measure a DataFrame in one pass, so a plan can be chosen by observed size."""
    row_size_expr = " + ".join(_field_size_expr(field) for field in rows.schema)
    checkpointed, metrics = run_with_metrics(
        rows, pin, count="count(*)", bytes=f"coalesce(sum(0L + {row_size_expr}), 0)"
    )
    return SizedDataFrame(checkpointed, **metrics)


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"16 + coalesce(octet_length(to_json(`{field.name}`)), 0)"
    return "16"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
