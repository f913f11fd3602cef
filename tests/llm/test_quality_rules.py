from __future__ import annotations

import itertools
import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from daybook.llm import quality_rules, queries
from daybook.llm.quality_rules import RiskLimit
from daybook.llm.text_signals import with_signals
from tests.compare import get_physical_plan, rows
from tests.llm import corpus
from tests.llm.brute_force import compute_reference_counts


def compute_exact_max_failures(trials: int, rate: Fraction, alpha: float) -> int:
    cdf = itertools.accumulate(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(trials + 1)
    )
    return (
        len(list(itertools.takewhile(lambda probability: probability <= alpha, cdf)))
        - 1
    )


def test_signals_match_reference_counts_for_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#é\t"], [9, 4, 1], k=n)) for n in range(120)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(1, 150_000) + " " + corpus.prose(1, 50_000),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    for row in corpus.by_id(with_signals(docs_df)).values():
        assert compute_reference_counts(row["text"]).items() <= row["signals"].items()
        assert corpus.has_clashing_columns(row)


@pytest.mark.parametrize(
    "rate, level", [("1/20", 0.0125), ("1/100", 0.05), ("1/2", 0.001), ("1/5", 0.7)]
)
def test_max_allowed_failures_matches_exact_binomial_bound(spark, rate, level):
    sample_sizes = [1, 2, 85, 86, 298, 299, 1_500]
    max_failures_col = quality_rules.max_allowed_failures(
        col("n"), float(Fraction(rate)), level
    )
    result_df = spark.createDataFrame(zip(sample_sizes), "n long").select(
        "n", max_failures_col.alias("allowed")
    )
    assert rows(result_df) == [
        (n, compute_exact_max_failures(n, Fraction(rate), level)) for n in sample_sizes
    ]


def test_each_stratum_meets_risk_limit_on_unlabeled_documents(spark):
    rng = random.Random(0)

    def make_high_quality_text(seed: int, lang: str) -> str:
        """Generate high-quality text. In the `code` stratum, 20% is as symbol-heavy as low-quality text."""
        is_noisy = lang == "code" and seed % 5 == 0
        return ("#" * rng.randint(1, 9) * is_noisy + " ").join(
            corpus.prose(seed, 40).split()
        )

    langs = ["prose"] * 4_000 + ["code"] * 1_200 + [None] * 1_200 + ["rare"] * 60
    is_good = [rng.random() < 0.7 for _ in langs]
    texts = [
        (
            make_high_quality_text(n, lang)
            if is_good[n]
            else corpus.make_low_quality_text(n, 40)
        )
        for n, lang in enumerate(langs)
    ]
    signals_df = with_signals(corpus.documents(spark, texts, lang=langs))
    labels_df = corpus.labels(
        spark, [(n, int(is_good[n])) for n in range(0, len(langs), 2)]
    )
    cutoffs_df = quality_rules.calibrate(signals_df, labels_df, RiskLimit(0.05, 0.95))

    strata = corpus.by_id(cutoffs_df, "stratum")
    for stratum in strata.values():
        max_failures = compute_exact_max_failures(
            stratum["n_good"], Fraction(1, 20), 0.05 / 4
        )
        assert stratum["n_allowed"] == max_failures
        assert stratum["n_rejected"] <= max(max_failures, 0)
    assert (
        0
        == strata["prose"]["slack"]
        < strata["code"]["slack"]
        < strata["rare"]["slack"]
        == 100
    )

    results_by_id = corpus.by_id(quality_rules.apply_cutoffs(signals_df, cutoffs_df))

    def compute_rejection_rate(lang: str | None, label: bool) -> float:
        holdout_ids = [
            n
            for n in range(1, len(langs), 2)
            if (langs[n], is_good[n]) == (lang, label)
        ]
        return sum(not results_by_id[n]["kept"] for n in holdout_ids) / len(holdout_ids)

    assert all(compute_rejection_rate(lang, True) <= 0.05 for lang in strata)
    assert (
        compute_rejection_rate("prose", False) > 0.98
        and compute_rejection_rate(None, False) > 0.98
    )
    assert compute_rejection_rate("rare", False) == 0


def test_calibration_disables_redundant_rules(spark):
    texts = [
        corpus.prose(n, 40) if n % 4 else corpus.make_low_quality_text(3 * n, 40)
        for n in range(400)
    ]
    signals_df = with_signals(corpus.documents(spark, texts, lang=["en"] * 400))
    labels_df = corpus.labels(spark, [(n, int(n % 4 > 0)) for n in range(400)])
    (stratum,) = corpus.records(quality_rules.calibrate(signals_df, labels_df))
    assert (
        sum(cutoff < quality_rules.LEVELS for cutoff in stratum["cutoffs"].values())
        == 1
    )


def test_only_base_rules_apply_without_valid_labels(spark):
    words = corpus.prose(1, 85).split()
    boundary_texts = [
        corpus.prose(2, 20),
        " ".join(words + words[:15]),
        corpus.make_low_quality_text(3, 30),
    ]
    failing_texts = [corpus.prose(2, 19), " ".join(words + words[:16]), None, ""]
    texts = boundary_texts * 2 + failing_texts
    docs_df = corpus.documents(
        spark, texts, [1, 2, None] * 2 + [4] * 4, lang=[None] * 10
    )
    docs_df = corpus.with_conflicting_columns(docs_df).selectExpr(
        "*", "0 AS kept", "0 AS signals"
    )
    labels_df = corpus.labels(spark, [(1, None), (None, 0), (2, 0), (2, 1)])
    filtered_df = quality_rules.filter_by_quality(docs_df, labels_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "text") == sorted(zip(boundary_texts * 2))


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [], lang=[])
    assert (
        quality_rules.filter_by_quality(empty_df, corpus.labels(spark, [])).collect()
        == []
    )


def test_quality_verdicts_query_matches_reference_counts_and_meets_risk_limit(
    spark, larger_export
):
    result_df = queries.quality_verdicts(spark, larger_export)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    results_by_id = corpus.by_id(result_df)
    for doc_id, text in corpus.read_column_by_key(
        larger_export, "documents", "text"
    ).items():
        row = results_by_id[doc_id]
        counts = compute_reference_counts(text)
        assert counts.items() <= row.items()
        is_repetitive = 100 * counts["n_repeat_words"] > 30 * counts["n_words"]
        assert row["base_failed"] == (counts["n_words"] < 20 or is_repetitive)
        assert row["kept"] == (not row["base_failed"] and not row["failed_rules"])
    labels = corpus.read_column_by_key(larger_export, "labels", "quality")
    rejected_labels = [
        label
        for doc_id, label in labels.items()
        if results_by_id[doc_id]["failed_rules"]
    ]
    assert rejected_labels and sum(rejected_labels) <= 0.05 * sum(labels.values())
