"""A folder of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a table loses its data if the job fails. Each
write therefore goes to a new subfolder (a part), and a job commits by publishing a versioned JSON
manifest that lists the parts of each table. Readers use the latest manifest. Nothing is
overwritten or deleted, so every earlier snapshot remains readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from daybook.runtime import run_with_metrics
from daybook.schema import Table
from daybook.sources import storage

# Increment when a change to the stored tables is incompatible with existing parts.
LAYOUT_VERSION = 2


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this job's writes are visible, so it is safe to retry."""


class Warehouse:
    """A warehouse rooted at `folder`. A missing folder is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)

    def version(self, number: int | None = None) -> Snapshot:
        """Return the snapshot with the given version number, or the latest by default."""
        if number is None:
            number = storage.get_max_file_number(
                self.spark, f"{self.folder}/_versions", ".json"
            )
        if number == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(storage.read_text(self.spark, self.version_file(number)))
        if manifest.get("layout") != LAYOUT_VERSION:
            raise ValueError(
                f"{self.folder} has another layout; adopt an export of it instead"
            )
        return Snapshot(self, number, manifest["parts"], manifest["notes"])

    def draft(self) -> Transaction:
        """Begin a transaction based on the latest snapshot."""
        latest = self.version()
        return Transaction(self, latest.number + 1, latest.parts, latest.notes)

    def read(self, table: Table) -> DataFrame:
        return self.version().read(table)

    def version_file(self, number: int) -> str:
        return f"{self.folder}/_versions/{number}.json"


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all tables. `notes` holds metadata that jobs persist between runs."""

    warehouse: Warehouse
    number: int
    parts: dict[str, list[str]]
    notes: dict[str, Any]

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def has(self, table: Table) -> bool:
        return table.name in self.parts

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A table that was never written is empty."""
        return self.read_parts(table, self.parts_of(table))

    def parts_of(self, table: Table) -> list[str]:
        return self.parts.get(table.name, [])

    def read_parts(self, table: Table, parts: Collection[str]) -> DataFrame:
        if not parts:
            null_exprs = [
                f"cast(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        # Managed parts use relative paths so the warehouse can be moved; external parts use full URIs.
        paths = [
            part if ":/" in part else f"{self.warehouse.folder}/{part}"
            for part in parts
        ]
        reader = self.spark.read.schema(table.ddl)
        if table.partition_by:
            reader = reader.option("basePath", f"{self.warehouse.folder}/{table.name}")
        return reader.parquet(*paths).selectExpr(
            *[f"`{name}`" for name in table.columns]
        )


@dataclass(frozen=True)
class WriteResult:
    """The rows read back from a new part and the metrics collected during the write."""

    rows: DataFrame
    totals: dict[str, Any]


class Transaction(Snapshot):
    """An uncommitted version. It reads its own writes; other readers see them after `publish`."""

    def append(self, table: Table, rows: DataFrame, **metric_exprs: str) -> WriteResult:
        """Append rows to a table, collecting the SQL aggregates in `metric_exprs` during the write."""
        return self._write(table, rows, self.parts_of(table), metric_exprs)

    def replace(
        self, table: Table, rows: DataFrame, **metric_exprs: str
    ) -> WriteResult:
        """Overwrite a table with `rows`, which may be derived from its current contents."""
        return self._write(table, rows, [], metric_exprs)

    def replace_parts(
        self, table: Table, parts: Collection[str], rows: DataFrame
    ) -> WriteResult:
        """Replace the given parts with `rows`, leaving the other parts unchanged."""
        retained_parts = [part for part in self.parts_of(table) if part not in parts]
        return self._write(table, rows, retained_parts, {})

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data as a table's contents without copying it."""
        self.parts[table.name] = [storage.qualify_path(self.spark, path)]

    def forget(self, table: Table) -> None:
        """Drop a table from this version without deleting its files."""
        self.parts.pop(table.name, None)

    def publish(self) -> None:
        manifest = json.dumps(
            {"layout": LAYOUT_VERSION, "parts": self.parts, "notes": self.notes},
            indent=1,
        )
        try:
            storage.create_text_file_atomically(
                self.spark, self.warehouse.version_file(self.number), manifest
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {self.number} is already published"
            ) from error

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        retained_parts: list[str],
        metric_exprs: dict[str, str],
    ) -> WriteResult:
        part = f"{table.name}/part={self.number}-{uuid.uuid4().hex}"
        rows = rows.selectExpr(
            *[
                f"cast(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            ]
        )

        def write_part(observed_df: DataFrame) -> None:
            writer = observed_df.write.options(**table.options).partitionBy(
                *table.partition_by
            )
            writer.parquet(f"{self.warehouse.folder}/{part}")

        _, metrics = run_with_metrics(rows, write_part, **metric_exprs)
        self.parts[table.name] = [*retained_parts, part]
        return WriteResult(self.read_parts(table, [part]), metrics)
