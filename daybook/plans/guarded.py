"""Strict ingestion modes: halt the run at a quality gate, or quarantine files for review.

Both modes parse the files once into temporary storage and validate them before loading any rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from daybook.functions.times import timestamp_ntz_literal
from daybook.operators.file_checks import gate_decisions, with_verdicts
from daybook.operators.findings import rejected_file_findings
from daybook.operators.joins import semi_join
from daybook.operators.reconciliation import with_contributions
from daybook.operators.registry import (
    FILE_KEY_COLUMNS,
    deduplicate_files,
    pending_files,
    unregistered_files,
)
from daybook.plans import ingest, raw_table
from daybook.plans.ingest import LoadReport, LoadRun
from daybook.plans.upsert import rewrite_rows_by_key
from daybook.rules import QuarantinePolicy
from daybook.runtime import pin, run_concurrently, materialize_to_parquet
from daybook.schema import (
    DELIVERIES,
    DQ_FINDINGS,
    GATE_DECISIONS,
    QUARANTINE,
    FILE_REGISTRY,
)
from daybook.sizing import sized_for
from daybook.sources.folder import HeldFiles
from daybook.sources.landing import LandingArea
from daybook.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

_FILE_VERSION_KEY = ["path", "file_hash"]


@dataclass(frozen=True)
class GuardedLoadResult:
    """Validation results for each pending file, and the load report (None if the run halted)."""

    verdicts: DataFrame
    report: LoadReport | None


@dataclass(frozen=True)
class ScreenedFiles:
    """Parsed files not yet loaded: one profile per path, plus the selected files' records."""

    landing: LandingArea
    run: LoadRun
    records: DataFrame
    profiles: DataFrame

    @classmethod
    def of(
        cls, landing: LandingArea, selected_files: DataFrame, run: LoadRun
    ) -> ScreenedFiles:
        """Parse the selected files. Files with the same name and content share a profile."""
        with landing.sized():
            records = ingest.read_files(landing.only(selected_files), run).select(
                *DELIVERIES.columns
            )
            records = materialize_to_parquet(records, "screened")
        profiles = ingest.build_file_profiles(records, run).withColumnRenamed(
            "path", "parsed_path"
        )
        file_metadata = landing.files().select(
            "path", "arrived_at", "size_bytes", *FILE_KEY_COLUMNS
        )
        path_profiles = file_metadata.join(profiles, FILE_KEY_COLUMNS).withColumn(
            "parsed", expr("path = parsed_path")
        )
        with sized_for(records):
            return cls(landing, run, records, pin(path_profiles))

    def load(self, txn: Transaction, profiles: DataFrame) -> bool:
        """Load, register and log the files in `profiles`. Return False if the run is a repeat."""
        files = ingest.get_unprocessed_files(txn, profiles.filter("parsed"), self.run)
        if files is None:
            return False
        selected_records = semi_join(self.records, files, "path")
        with sized_for(selected_records):
            ingest.load_orders(txn, self.landing, selected_records, self.run)
        return ingest.record_load(txn)

    def load_or_hold(
        self, txn: Transaction, policy: QuarantinePolicy
    ) -> tuple[DataFrame, bool]:
        """Load the files that `policy` accepts and quarantine the rest.

        Each rejected file is stored once, byte for byte, and failed checks are logged per path.
        Returns the validation results and the return value of `load`.
        """
        validation_results = with_verdicts(self.profiles, policy, self.run.limits)
        rejected = validation_results.filter("outcome <> 'accepted'")
        run_ts = timestamp_ntz_literal(self.run.time)
        findings = rejected_file_findings(rejected, self.run.limits).withColumn(
            "run_ts", run_ts
        )
        if ingest.is_latest_run(txn, self.run):
            dedup_keys = ["run_ts", "path", "check_name", "detail"]
            findings = findings.join(txn.read(DQ_FINDINGS), dedup_keys, "left_anti")

        def quarantine_files() -> None:
            new_files = rejected.join(
                txn.read(QUARANTINE), _FILE_VERSION_KEY, "left_anti"
            ).withColumn("run_ts", run_ts)
            txn.append(
                QUARANTINE,
                self.landing.only(new_files).contents().join(new_files, "path"),
            )

        accepted = validation_results.filter("outcome = 'accepted'")
        with self.landing.sized():
            loaded, _ = run_concurrently(
                txn.spark, lambda: self.load(txn, accepted), quarantine_files
            )
        txn.append(DQ_FINDINGS, findings)
        return validation_results, loaded


def ingest_with_quality_gate(
    warehouse: Warehouse, landing: LandingArea, run: LoadRun
) -> GuardedLoadResult:
    """Load only if no file exceeds the duplicate threshold or has an unexpected column count.

    Gate decisions are always stored for review. A halted run writes nothing else.
    """
    txn, screened_files = _screen_pending(warehouse, landing, run)
    decisions = txn.append(
        GATE_DECISIONS,
        gate_decisions(screened_files.profiles, run.limits).withColumn(
            "run_ts", timestamp_ntz_literal(run.time)
        ),
        halts="count(reason)",
    )
    validation_results = decisions.rows.drop("run_ts")
    if failed_count := decisions.totals["halts"]:
        txn.publish()
        log.warning(
            "the load is halted by %d files; see %s", failed_count, GATE_DECISIONS.name
        )
        return GuardedLoadResult(validation_results, None)
    return _commit_guarded_load(
        txn, validation_results, screened_files.load(txn, screened_files.profiles)
    )


def ingest_with_quarantine(
    warehouse: Warehouse,
    landing: LandingArea,
    run: LoadRun,
    policy: QuarantinePolicy = QuarantinePolicy(quarantine=True),
) -> GuardedLoadResult:
    """Load files with the expected header and quarantine a copy of the rest for review.

    A quarantined file stays unregistered, so every run logs its failed check until it is
    corrected, released or removed.
    """
    txn, screened_files = _screen_pending(warehouse, landing, run)
    validation_results, loaded = screened_files.load_or_hold(txn, policy)
    row_count_expr = "if(fault IS NULL, row_count, NULL) AS row_count"
    return _commit_guarded_load(
        txn,
        validation_results.selectExpr("path", "outcome", "reason", row_count_expr),
        loaded,
    )


def release_quarantine(warehouse: Warehouse, run: LoadRun) -> DataFrame:
    """Load the stored copies of quarantined files whose columns can be mapped to the schema.

    Released files are removed from quarantine and the rest are left unchanged. Halted files also
    remain, since column mapping cannot fix duplicates or a wrong column count. Existing orders
    take precedence over released ones, and multiple versions of a path are loaded oldest first.

    Returns one row per quarantined file with its `reason`, its `outcome` ('released' or 'held'),
    its candidate row count and its contribution to the stored orders.
    """
    ingest.finish_load(warehouse)
    txn = warehouse.draft()
    chunks = txn.read(QUARANTINE).filter("outcome = 'quarantined'")
    version_rank = (
        "row_number() OVER (PARTITION BY path ORDER BY run_ts, file_hash) AS turn"
    )
    files = pin(
        chunks.filter("start = 0").selectExpr(
            *_FILE_VERSION_KEY, "reason", version_rank
        )
    )
    (max_rank,) = files.selectExpr("coalesce(max(turn), 1)").first()

    profiles = []
    for version_rank in range(1, max_rank + 1):
        landing = HeldFiles.among(
            chunks.join(
                files.filter(f"turn = {version_rank}"), _FILE_VERSION_KEY, "left_semi"
            )
        )
        screened_files = ScreenedFiles.of(
            landing, deduplicate_files(landing.files()), run
        )
        loadable = screened_files.profiles.filter("loadable")
        screened_files.load(txn, unregistered_files(loadable, txn.read(FILE_REGISTRY)))
        profiles.append(
            screened_files.profiles.select(
                *_FILE_VERSION_KEY, "loadable", "order_count"
            )
        )
    profiles = files.join(reduce(DataFrame.union, profiles), _FILE_VERSION_KEY)
    released_keys = profiles.filter("loadable").select(*_FILE_VERSION_KEY)
    with sized_for(chunks):
        rewrite_rows_by_key(txn, QUARANTINE, released_keys, lambda df: df.limit(0))
    txn.publish()

    outcomes = profiles.selectExpr(
        *_FILE_VERSION_KEY,
        "reason",
        "if(loadable, 'released', 'held') AS outcome",
        "if(loadable, order_count, 0) AS rows_offered",
    )
    inserted_orders = raw_table.stored_orders(
        txn, col("_loaded_at") == timestamp_ntz_literal(run.time)
    )
    return with_contributions(
        outcomes, inserted_orders, path="_source_path", file_hash="_file_hash"
    )


def _screen_pending(
    warehouse: Warehouse, landing: LandingArea, run: LoadRun
) -> tuple[Transaction, ScreenedFiles]:
    ingest.finish_load(warehouse)
    txn = warehouse.draft()
    return txn, ScreenedFiles.of(
        landing, pending_files(landing.files(), txn.read(FILE_REGISTRY)), run
    )


def _commit_guarded_load(
    txn: Transaction, validation_results: DataFrame, loaded: bool
) -> GuardedLoadResult:
    txn.publish()
    return GuardedLoadResult(
        validation_results,
        replace(ingest.finish_load(txn.warehouse), repeated=not loaded),
    )
