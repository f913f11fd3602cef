"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is identified by its SHA-256 hash, the *blob id*. A ledger, stored as a Parquet directory,
records which rule versions have scanned each blob and what they found. A scan processes only the
missing (blob, rule version) pairs, appends the results, and joins the findings back to every row
with that blob. A new commit therefore scans only new content, and a rule change reruns only that
rule. The ledger stores offsets, never secrets. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from daybook.llm.frames import (
    wrap_in_struct,
    let,
    release,
    replace_ranges,
    text_or_empty,
)
from daybook.operators.joins import salted_join, prefilter_by_keys
from daybook.runtime import run_with_metrics
from daybook.sources import storage

FINDINGS_TYPE = (
    "array<struct<start: bigint, end: bigint, secret_start: bigint, rule_id: string>>"
)
LEDGER_SCHEMA = f"blob_id binary, rule_ids array<string>, findings {FINDINGS_TYPE}"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. Capture group `secret_group` holds the secret and must
    end where the match ends. Matches whose secret is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def id(self) -> str:
        """The rule kind plus a version hash of every setting that can affect the findings."""
        definition = f"{self.secret_group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credential formats documented by their issuers or by a standard.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"(?s)-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----.{0,16384}?"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("github_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", secret_group=1),
    Rule("url_password", r"://[\w.%+-]++:([\w.%+!$&*=~-]++)(?=@)", secret_group=1),
)

RULES = BASE_RULES + FORMAT_RULES


class ScanLedger:
    """Scan history with one row per blob per scan, holding the applied rule ids and findings.

    The ledger is append-only and each row is self-contained, so interrupted or concurrent scans
    leave it consistent. At worst, some work is repeated.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str):
        storage.make_folder(spark, ledger_dir)
        self._spark, self._folder = spark, ledger_dir

    def update(
        self, docs: DataFrame, rules: Sequence[Rule] = RULES, *, text_col: str = "text"
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Blobs are deduplicated before the shuffle, so a hot blob contributes one row per task. When
        few blobs are new, the input is prefiltered by blob id so the other texts are not shuffled.
        """
        texts = docs.select(
            blob_id(text_col).alias("blob_id"), text_or_empty(text_col).alias("text")
        )
        if not self._entries().isEmpty():
            texts = prefilter_by_keys(
                texts, self._pending(texts.select("blob_id"), rules), "blob_id"
            )
        pending = self._pending(texts, rules)
        _, metrics = run_with_metrics(
            _scan_blobs(pending, rules),
            lambda entries: entries.write.mode("append").parquet(self._folder),
            pairs="coalesce(sum(size(rule_ids)), 0)",
        )
        return metrics["pairs"]

    def findings(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return the recorded `findings` per `blob_id`, filtered to the given rule versions."""
        rule_ids = lit([rule.id for rule in rules]).cast("array<string>")
        kinds = lit([rule.kind for rule in rules]).cast("array<string>")

        def add_sort_key(finding: Column) -> Column:
            rule_position = array_position(rule_ids, finding.rule_id).cast("int")
            return struct(
                finding.start, rule_position.alias("place"), finding.alias("found")
            )

        def resolve_kind(entry: Column) -> Column:
            kind = element_at(kinds, entry.place)
            return entry.found.dropFields("rule_id").withField("kind", kind)

        current = F.filter(
            transform("findings", add_sort_key), lambda entry: entry.place > 0
        )
        sorted_findings = transform(sort_array(current), resolve_kind)
        return self._by_blob("findings").withColumn("findings", sorted_findings)

    def _pending(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return the distinct blobs that still need scanning, with their missing `rule_ids`."""
        requested_ids = lit([rule.id for rule in rules]).cast("array<string>")
        return (
            blobs.dropDuplicates(["blob_id"])
            .join(self._by_blob("rule_ids"), "blob_id", "left")
            .withColumn(
                "rule_ids", array_except(requested_ids, coalesce("rule_ids", array()))
            )
            .filter("size(rule_ids) > 0")
        )

    def _entries(self) -> DataFrame:
        return self._spark.read.schema(LEDGER_SCHEMA).parquet(self._folder)

    def _by_blob(self, column: str) -> DataFrame:
        items = self._entries().select("blob_id", explode(column).alias("item"))
        return items.groupBy("blob_id").agg(collect_set("item").alias(column))


def blob_id(text: Column | str) -> Column:
    return unhex(sha2(text_or_empty(text), 256))


def scan(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger and add `findings` to every input row (e.g. a file path at a commit).

    Each finding holds the match's `start` and exclusive `end` in code points, the `secret_start`
    within that range, and the rule's `kind`. Findings are sorted by start, then by rule order, and
    those from different rules may overlap. Null and empty texts have no findings, and long texts
    are not truncated. All rows are preserved, including duplicates, and only the text column
    affects the findings. Other columns pass through unless named `findings`. Empty input returns
    no rows.
    """
    scanned = _scan_and_wrap(docs, ledger_dir, rules, text_col)
    return release(scanned, findings=col("findings"))


def redact(
    docs: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    mask: str = REDACTED,
) -> DataFrame:
    """Detect secrets as in `scan` and replace each with `mask`, without adding a column.

    Overlapping or adjacent secrets share one mask. Nulls and texts without secrets are unchanged.
    """
    text = col("row")[text_col]
    findings = col("findings")
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    masked = replace_ranges(characters, findings.secret_start, findings.end, mask)
    scanned = _scan_and_wrap(docs, ledger_dir, rules, text_col)
    return release(
        scanned, **{text_col: when(size(findings) > 0, masked).otherwise(text)}
    )


def _scan_and_wrap(
    docs: DataFrame, ledger_dir: str, rules: Sequence[Rule], text_col: str
) -> DataFrame:
    ledger = ScanLedger(docs.sparkSession, ledger_dir)
    ledger.update(docs, rules, text_col=text_col)
    # Rows may have no unique key, so derive the salt for hot blobs from all non-text columns.
    other_cols = [name for name in docs.columns if name.lower() != text_col.lower()]
    salt_key = struct(lit(0), *[col("row")[name] for name in other_cols]).cast("string")
    wrapped = wrap_in_struct(docs, blob_id=blob_id(text_col))
    joined = salted_join(wrapped, ledger.findings(rules), ["blob_id"], salt_key, "left")
    return joined.withColumn("findings", coalesce("findings", array()))


def _scan_blobs(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan pending blobs within their existing partitions and return ledger rows.

    Spark does not expose match offsets, so they are computed as a running sum of the match lengths
    and the gaps between matches.
    """
    matches = pending.select(
        "blob_id",
        "rule_ids",
        inline_outer(concat(*map(_find_rule_matches, dict.fromkeys(rules)))),
    )
    window = Window.partitionBy("blob_id", "rule_id").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    finding = expr(
        "struct(end - length AS start, end, end - secret_length AS secret_start, rule_id)"
    )
    return with_offsets.groupBy("blob_id", "rule_ids").agg(
        collect_list(when(col("passes"), finding)).alias("findings")
    )


def _find_rule_matches(rule: Rule) -> Column:
    text, pattern = col("text"), lit(rule.pattern)

    def build_match_structs(parts: Column) -> Column:
        return transform(
            parts.matches,
            lambda match, index: struct(
                lit(rule.id).alias("rule_id"),
                index.alias("number"),
                length(parts.gaps[index]).alias("gap"),
                length(match).alias("length"),
                length(parts.secrets[index]).alias("secret_length"),
                (length(parts.secrets[index]) >= rule.min_length).alias("passes"),
            ),
        )

    parts = struct(
        regexp_extract_all(text, pattern, 0).alias("matches"),
        regexp_extract_all(text, pattern, rule.secret_group).alias("secrets"),
        split(text, pattern).alias("gaps"),
    )
    should_extract = array_contains("rule_ids", rule.id) & text.rlike(rule.pattern)
    return when(should_extract, let(parts, build_match_structs)).otherwise(array())
