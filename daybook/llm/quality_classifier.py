"""Score text quality from surface features with an interpretable, table-based additive model.

`with_features` extracts features in the JVM, `train` fits the model on a bounded sample of the
labelled rows, and `with_scores` sums lookup table entries in batches. Only training shuffles data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    log1p,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from daybook.llm.additive_model import AdditiveModel, BoostingParams, fit
from daybook.llm.frames import wrap_in_struct, release, stage
from daybook.llm.labels import with_labels
from daybook.llm.text_signals import junk_ratios, share, with_signals

MAX_TRAINING_ROWS = 100_000


def with_features(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add a `features` struct computed solely from each document's full text.

    All rows are preserved. Null text is treated as empty, so all its features are 0. Other columns
    pass through unless they are named `features`. Empty input returns no rows.
    """
    signals_df = with_signals(wrap_in_struct(docs, text=col(text_col)))
    features = [
        value.alias(name) for name, value in _feature_columns(col("signals")).items()
    ]
    return release(signals_df, features=struct(*features))


def train(
    features_df: DataFrame,
    labels: DataFrame,
    boosting_params: BoostingParams = BoostingParams(),
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> AdditiveModel:
    """Fit a model on up to `max_training_rows` labelled rows, sampled by lowest key hash.

    Rows are deduplicated, and null or conflicting labels are ignored. With no labels, the model
    scores every row 0.5.
    """
    rows = features_df.select(col(id_col).alias("key"), "features")
    labelled = stage(with_labels(rows, labels, id_col, label_col), "labelled")
    # Downsample to about twice the limit first, so each task does not send a full limit of rows.
    sample_hash = shiftrightunsigned(xxhash64("key"), 11) / 2**53
    downsampled = labelled.filter(
        sample_hash < (2 * max_training_rows + 100) / max(labelled.count(), 1)
    )
    sample = (
        downsampled.orderBy(sample_hash, "features").limit(max_training_rows).toArrow()
    )
    features = sample["features"].combine_chunks()
    return fit(
        features.type.names,
        _to_feature_matrix(features),
        sample["label"].to_numpy(),
        boosting_params,
    )


def with_scores(features_df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a non-null `score`, the probability of label 1. Identical texts get identical scores."""

    @arrow_udf("double")
    def score_batch(features: pa.Array) -> pa.Array:
        return pa.array(model.score(_to_feature_matrix(features)))

    ordered_features = struct(
        *[col("features")[name].alias(name) for name in model.features]
    )
    return features_df.withColumn("score", score_batch(ordered_features))


def _feature_columns(signals: Column) -> dict[str, Column]:
    return junk_ratios(signals) | {
        "log_words": log1p(signals.n_words),
        "digits": share(signals.n_digits, signals.word_chars),
        "distinct_words": share(signals.n_distinct_words, signals.n_words),
        "words_per_line": share(signals.n_words, signals.n_lines),
    }


def _to_feature_matrix(features: pa.StructArray) -> np.ndarray:
    return np.column_stack(
        [field.to_numpy(zero_copy_only=False) for field in features.flatten()]
    )
