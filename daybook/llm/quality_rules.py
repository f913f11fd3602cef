"""Quality rules whose cutoffs come with a guarantee on the good documents that they reject.

The procedure is "learn then test" (Angelopoulos et al., 2021), in built-in expressions alone:

1. A third of the labelled documents proposes one cutoff per rule.
2. These cutoffs are loosened together, in 100 steps, until they reject nothing.
3. For each stratum, the other labelled documents choose the strictest step for which an exact
   binomial test shows that the false rejection rate is within the limit.

Looser steps reject subsets of stricter ones, so a stratum's tests form a fixed sequence and need
no correction among themselves. Across strata the level is divided by their number (Bonferroni).
With the stated confidence, the limit thus holds in all strata at once, provided that the labelled
documents are an independent sample of their stratum.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from daybook.llm.frames import wrap_in_struct, release, row_key, stage
from daybook.llm.labels import with_labels
from daybook.llm.text_signals import junk_ratios, with_signals
from daybook.operators.joins import lookup_join
from daybook.runtime import measure, pin

# The base rules are fixed, and stand outside the guarantee.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

LEVELS = 1000
SLACK_STEPS = 100
FOLDS = 3


@dataclass(frozen=True)
class RiskLimit:
    """At most the share `false_rejection` of a stratum's good documents fails the learned rules."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "false_rejection and confidence must lie strictly between 0 and 1"
            )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    *,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that pass the base rules and the cutoffs learned from `labels`, unchanged.

    This is `with_signals`, `calibrate` and `apply_cutoffs` in one, measuring each text once. A row
    is judged by its text and stratum alone, so repeated rows share their fate. Null and empty texts
    fail the base rules, long ones are measured whole, and a null stratum is one like any other.
    Without labels only the base rules apply. Other columns may have any name. A share that ties
    with its cutoff passes. An empty table gives no rows.
    """
    document = row_key(id_col, text_col, stratum_col)
    inputs = docs.select(document, id_col, stratum_col, text_col)
    measured = with_signals(inputs.toDF("document", "key", "stratum", "text"))
    measured = stage(measured.drop("text"), "signals")
    labels = labels.select(col(id_col).alias("key"), "quality")
    cutoffs = calibrate(measured, labels, limit, stratum_col="stratum", id_col="key")
    judged = apply_cutoffs(measured, cutoffs, stratum_col="stratum")
    rejected = judged.filter("NOT kept").select("document").distinct().hint("merge")
    return release(
        wrap_in_struct(docs, document=document).join(rejected, "document", "left_anti")
    )


def fails_base_rules(signals: Column) -> Column:
    repetitive = 100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    return (signals.n_words < MIN_WORDS) | repetitive


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    limit: RiskLimit = RiskLimit(),
    *,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
) -> DataFrame:
    """Choose each stratum's cutoffs from all labelled documents that pass the base rules.

    `measured` has `signals`, and `labels` marks documents with `quality` 1 or 0. There is one row
    per `stratum` with good documents in the holdout: their number `n_good`, the `n_rejected` of
    them, the most that the test allows in `n_allowed` (-1 if they are too few for any guarantee),
    the `slack` chosen, and `cutoffs`, the highest share in thousandths that each rule lets pass.
    """
    signals = col("signals")
    narrow = measured.filter(~fails_base_rules(signals)).select(
        col(id_col).alias("key"),
        col(stratum_col).alias("stratum"),
        struct(
            *[level.alias(rule) for rule, level in _quantize_signals(signals).items()]
        ).alias("levels"),
    )
    labelled = stage(with_labels(narrow, labels, id_col, "quality"), "labelled")
    proposes = pmod(xxhash64("key"), lit(FOLDS)) == 0
    proposal = _propose_cutoffs(labelled.filter(proposes))
    return _certify_cutoffs(
        labelled.filter(~proposes & (col("label") == 1)), proposal, limit
    )


def apply_cutoffs(
    measured: DataFrame, cutoffs: DataFrame, *, stratum_col: str = "lang"
) -> DataFrame:
    """Add `base_failed`, the learned `failed_rules`, and `kept` if neither holds anything.

    A share that equals its cutoff passes. A stratum without cutoffs has no guarantee, so only the
    base rules apply to it; null is a stratum like any other. Every row is kept, repeated ones too,
    and other columns pass through unless they have an output's name.
    """
    rows = wrap_in_struct(measured, stratum=col(stratum_col), signals=col("signals"))
    by_stratum = cutoffs.select("stratum", "cutoffs")
    limited = lookup_join(
        rows, by_stratum, ["stratum"], col("row").cast("string"), "left"
    )
    signals = col("signals")
    verdicts = [
        when(level > col("cutoffs")[rule], rule)
        for rule, level in _quantize_signals(signals).items()
    ]
    failed = array_compact(array(*verdicts))
    base_failed = fails_base_rules(signals)
    kept = ~base_failed & (size(failed) == 0)
    return release(limited, base_failed=base_failed, failed_rules=failed, kept=kept)


def max_allowed_failures(trials: Column, rate: float, level: float) -> Column:
    """The largest k with P(Binomial(trials, rate) <= k) <= level, or -1 if there is none.

    The probabilities are summed term by term, each found from the last in logarithms.
    """

    def state(log_mass: Column, tail: Column, most: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), tail.alias("tail"), most.alias("most")
        )

    def add_term(sums: Column, k: Column) -> Column:
        tail = sums.tail + exp(sums.log_mass)
        growth = log((trials - k) / (k + 1)) + math.log(rate / (1 - rate))
        return state(
            sums.log_mass + growth, tail, when(tail <= level, k).otherwise(sums.most)
        )

    start = state(trials * math.log1p(-rate), lit(0.0), lit(-1).cast("long"))
    # Beyond the mean the tail is over a half, which no useful level reaches.
    last = floor(trials * rate) if level < 0.5 else trials
    return aggregate(sequence(lit(0), last), start, add_term, lambda sums: sums.most)


def _quantize_signals(signals: Column) -> dict[str, Column]:
    return {rule: ceil(share * LEVELS) for rule, share in junk_ratios(signals).items()}


def _propose_cutoffs(labelled: DataFrame) -> dict[str, int]:
    """Give the rules their cutoffs one by one, each for the junk that the earlier ones leave.

    A rule that adds nothing lets everything pass, since it could only reject good documents.
    """
    unused = labelled.schema["levels"].dataType.fieldNames()
    proposal = dict.fromkeys(unused, LEVELS)
    while unused and (best := _find_best_cutoff(labelled, unused)):
        proposal[best.rule] = best.cutoff
        unused.remove(best.rule)
        labelled = labelled.filter(col("levels")[best.rule] <= best.cutoff)
    return proposal


def _find_best_cutoff(labelled: DataFrame, rules: list[str]) -> Row | None:
    """The `rule` and `cutoff` above which bad documents outnumber good ones by most, if by any.

    A cutoff lies halfway between two observed levels, and the widest such gap breaks a tie.
    """
    histogram = (
        labelled.select("label", "levels.*")
        .unpivot("label", rules, "rule", "level")
        .groupBy("rule", "level")
        .agg(F.sum(1 - 2 * col("label")).alias("surplus"))
    )
    downwards = Window.partitionBy("rule").orderBy(desc("level"))
    below = lead("level").over(downwards)
    options = histogram.select(
        "rule",
        F.sum("surplus").over(downwards).alias("gain"),
        (col("level") - below).alias("gap"),
        floor((col("level") + below) / 2).alias("cutoff"),
    )
    useful = options.filter("gain > 0 AND gap > 0")
    return useful.orderBy(desc("gain"), desc("gap"), desc("cutoff"), "rule").first()


def _certify_cutoffs(
    good: DataFrame, proposal: Mapping[str, int], limit: RiskLimit
) -> DataFrame:
    steps_to_pass = [
        ceil((col("levels")[rule] - cutoff) * SLACK_STEPS / max(LEVELS - cutoff, 1))
        for rule, cutoff in proposal.items()
    ]
    strata = measure(
        good.groupBy("stratum", greatest(lit(0), *steps_to_pass).alias("needs"))
        .agg(count("*").alias("n"))
        .groupBy("stratum")
        .agg(
            F.sum("n").alias("n_good"), collect_list(struct("needs", "n")).alias("bins")
        )
    )

    def rejected(slack: Column) -> Column:
        failing = F.filter("bins", lambda group: group.needs > slack)
        return aggregate(
            failing, lit(0).cast("long"), lambda total, group: total + group.n
        )

    level = (1 - limit.confidence) / max(strata.count, 1)
    allowed = max_allowed_failures(col("n_good"), limit.false_rejection, level)
    proven = F.filter(
        sequence(lit(0), lit(SLACK_STEPS)),
        lambda step: rejected(step) <= col("n_allowed"),
    )
    chosen = strata.rows.withColumn("n_allowed", allowed).withColumn(
        "slack", coalesce(array_min(proven), lit(SLACK_STEPS))
    )
    cutoffs = [
        expr(f"{cutoff} + slack * {LEVELS - cutoff} div {SLACK_STEPS}").alias(rule)
        for rule, cutoff in proposal.items()
    ]
    return pin(chosen).select(
        "stratum",
        "n_good",
        rejected(col("slack")).alias("n_rejected"),
        "n_allowed",
        "slack",
        struct(*cutoffs).alias("cutoffs"),
    )
