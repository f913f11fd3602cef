"""The landing area, which holds the sales files delivered by the source systems.

It is backed by either a folder (`daybook.sources.folder`) or a table with one row per file. Both
return a file's records in blocks of bounded size, so a very large file is parsed in parallel.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from daybook import sizing
from daybook.functions import csv_text, filenames
from daybook.operators.joins import semi_join
from daybook.runtime import pin

BLOCK_COLUMNS = (
    "path",
    "arrived_at",
    "file_hash",
    "header",
    "fault_code",
    "records_before",
)
BLOCK_LINES = 2_000
BLOCK_BYTES = 4 << 20

_MAX_LENGTH = 1 << 30


def add_file_metadata(listing: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `path`, `arrived_at` and `extra_columns` with the name, late flag, feed and date."""
    return listing.select(
        "path",
        filenames.base_name("path").alias("filename"),
        filenames.is_late("path").alias("is_late"),
        "arrived_at",
        *extra_columns,
    ).withColumns(filenames.parse_feed_and_date("filename"))


class LandingArea(ABC):
    """The sales files in the main and late folders of a landing area."""

    def files(self) -> DataFrame:
        """Return one row per file with its name, late flag, arrival, size, MD5, feed and date."""
        return add_file_metadata(self._fingerprints(), "size_bytes", "file_hash")

    def headers(self) -> DataFrame:
        """Return each file's `path`, trimmed `header` names and parse error (`fault`), if any."""
        return (
            self._outlined()
            .groupBy("path", "header")
            .agg(csv_text.most_severe_error("fault_code").alias("fault"))
        )

    @abstractmethod
    def blocks(self) -> DataFrame:
        """Return at least one row per file, with `BLOCK_COLUMNS` and a block of record `lines`.

        `header` and `fault_code` apply to the whole file, and `records_before` is the number of
        records in the preceding blocks.
        """

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return the raw file contents in chunks: `path` and the `bytes` at offset `start`.

        `header_line` and `records_before` allow later chunks to be parsed independently.
        """

    @abstractmethod
    def only(self, files: DataFrame) -> LandingArea:
        """Return this landing area filtered to the `path` values in `files`."""

    @abstractmethod
    def sized(self) -> AbstractContextManager[None]:
        """Return a context manager that bounds task size for jobs reading the file contents."""

    @abstractmethod
    def _fingerprints(self) -> DataFrame:
        """Return one row per file with `path`, `arrived_at`, `size_bytes` and `file_hash`."""

    @abstractmethod
    def _texts(self) -> DataFrame:
        """Return the fingerprint columns and `content`, CSV text starting with the file header."""

    def _outlined(self) -> DataFrame:
        return (
            self._texts()
            .withColumn("content", csv_text.strip_byte_order_mark("content"))
            .withColumn("first_line", csv_text.first_non_blank_line("content"))
            .withColumn("header", csv_text.parse_header("first_line"))
            .withColumn("fault_code", csv_text.fault_code("content", "header"))
            .withColumn(
                "lines", F.slice(csv_text.non_blank_lines("content"), 2, _MAX_LENGTH)
            )
        )


@dataclass(frozen=True)
class LandingTable(LandingArea):
    """A landing area backed by a DataFrame of `path`, `arrived_at` and `content`.

    A file of up to `block_bytes` is parsed by the task that reads it. Larger files are split into
    blocks of `block_lines` and shuffled. All files are split and shuffled if `source` is read in a
    single wave of tasks, since nothing else would balance the load, or if its scan partitions are
    oversized. If that shuffle would buffer oversized partitions in memory, the small files are
    instead read in smaller partitions and checkpointed so that later steps keep that partitioning.
    """

    source: DataFrame
    rows: DataFrame
    block_lines: int
    block_bytes: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        block_lines: int = BLOCK_LINES,
        block_bytes: int = BLOCK_BYTES,
    ) -> LandingTable:
        """Create a landing table of the sales files, ignoring other folders and extensions."""
        return cls(
            rows, rows.filter(filenames.is_sales_file("path")), block_lines, block_bytes
        )

    def blocks(self) -> DataFrame:
        num_cores = self.source.sparkSession.sparkContext.defaultParallelism
        # Force a new plan: a DataFrame caches its first one, whose split size may be stale.
        num_tasks = self.source.select("*").rdd.getNumPartitions()
        has_large_tasks = (
            sizing.stored_bytes(self.source) > num_tasks * sizing.SCAN_BYTES
        )
        needs_smaller_splits = has_large_tasks and sizing.is_buffered_when_shuffled(
            self.source
        )
        if (num_tasks <= num_cores or has_large_tasks) and not needs_smaller_splits:
            return self._cut_and_spread()
        is_large = octet_length("content") > self.block_bytes
        small_files, large_files = (
            replace(self, rows=self.rows.filter(condition))
            for condition in (~is_large, is_large)
        )
        small_file_blocks = small_files._outlined().withColumn(
            "records_before", expr("0L")
        )
        small_file_blocks = small_file_blocks.select(*BLOCK_COLUMNS, "lines")
        if needs_smaller_splits:
            with sizing.sized_for(self.source):
                small_file_blocks = pin(small_file_blocks)
        return small_file_blocks.unionByName(large_files._cut_and_spread())

    def contents(self) -> DataFrame:
        first_chunk_exprs = (
            "0L AS start",
            "binary(NULL) AS header_line",
            "0L AS records_before",
        )
        return self.rows.selectExpr(
            "path", *first_chunk_exprs, "binary(content) AS bytes"
        )

    def only(self, files: DataFrame) -> LandingTable:
        return replace(self, rows=semi_join(self.rows, files, "path"))

    def sized(self) -> AbstractContextManager[None]:
        return sizing.sized_for(self.source)

    def _fingerprints(self) -> DataFrame:
        return self._texts().drop("content")

    def _texts(self) -> DataFrame:
        return self.rows.selectExpr(
            "*",
            "bigint(octet_length(content)) AS size_bytes",
            "md5(content) AS file_hash",
        )

    def _cut_and_spread(self) -> DataFrame:
        block_lines = self.block_lines
        split_expr = expr(
            f"""
            inline(transform(
                sequence(0, greatest(size(lines) - 1, 0), {block_lines}),
                skipped -> struct(bigint(skipped) AS records_before,
                                  slice(lines, skipped + 1, {block_lines}) AS block)))"""
        )
        blocks = (
            self._outlined()
            .select("*", split_expr)
            .selectExpr(*BLOCK_COLUMNS, "block AS lines")
        )
        if num_partitions := sizing.estimate_shuffle_partitions(self.source):
            return blocks.repartition(num_partitions, "path", "records_before")
        return blocks.repartition("path", "records_before")
