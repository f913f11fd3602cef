from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from daybook.llm import additive_model, quality_classifier, queries
from daybook.llm.additive_model import AdditiveModel, BoostingParams
from tests.compare import rows
from tests.llm import corpus


def test_model_learns_calibrated_nonlinear_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (30_000, 2))
    probabilities = 1 / (1 + np.exp(-3 * np.cos(4 * features[:, 0])))
    labels = rng.random(len(probabilities)) < probabilities
    model = additive_model.fit(["curved", "noise"], features[:20_000], labels[:20_000])
    assert np.abs(model.score(features[20_000:]) - probabilities[20_000:]).mean() < 0.03
    assert np.ptp(model.tables[1,]) < 0.2 * np.ptp(model.tables[0,])


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (6_000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)

    def fit_and_evaluate(n_pairs: int) -> tuple[AdditiveModel, float]:
        model = additive_model.fit(
            "abcd", features[:4_000], labels[:4_000], BoostingParams(pairs=n_pairs)
        )
        return model, np.mean((model.score(features[4_000:]) > 0.5) == labels[4_000:])

    assert fit_and_evaluate(0)[1] < 0.6
    model, accuracy = fit_and_evaluate(1)
    assert accuracy > 0.97 and (1, 3) in model.tables
    restored_model = AdditiveModel.from_json(model.to_json())
    assert np.array_equal(restored_model.score(features), model.score(features))


def test_model_trained_on_capped_sample_scores_edge_case_long_and_duplicate_rows(
    spark, monkeypatch
):
    sample_sizes = []
    original_fit = quality_classifier.fit
    monkeypatch.setattr(
        quality_classifier,
        "fit",
        lambda *args: sample_sizes.append(len(args[1])) or original_fit(*args),
    )
    texts = [
        corpus.prose(n, 30 + n % 90) if n % 4 else corpus.make_low_quality_text(n, 60)
        for n in range(900)
    ]
    edge_cases = [*corpus.EDGE_CASE_TEXTS * 2, corpus.prose(0, 100_000)]
    docs_df = corpus.documents(
        spark, texts + edge_cases, [*range(900), *[None] * len(edge_cases)]
    )
    features_df = quality_classifier.with_features(
        corpus.with_conflicting_columns(docs_df)
    )
    train_labels = [(n, int(n % 4 > 0)) for n in range(600)]
    labels_df = corpus.labels(spark, [*train_labels, (None, 1), (601, None)])
    model = quality_classifier.train(features_df, labels_df, max_training_rows=200)
    assert sample_sizes == [200]

    scored_rows = corpus.records(quality_classifier.with_scores(features_df, model))
    assert len(scored_rows) == len(texts + edge_cases)
    assert all(
        0 <= row["score"] <= 1 and corpus.has_clashing_columns(row)
        for row in scored_rows
    )
    assert (
        len({(row["text"] or "", row["score"]) for row in scored_rows})
        == len(set(texts + edge_cases)) - 1
    )
    holdout_rows = [row for row in scored_rows if (row["doc_id"] or 0) >= 600]
    assert (
        np.mean(
            [(row["score"] > 0.5) == (row["doc_id"] % 4 > 0) for row in holdout_rows]
        )
        > 0.97
    )


def test_empty_training_set_scores_one_half_and_empty_input_returns_no_rows(spark):
    empty_df, single_row_df = (
        quality_classifier.with_features(corpus.documents(spark, t))
        for t in ([], ["a"])
    )
    model = quality_classifier.train(empty_df, corpus.labels(spark, []))
    assert quality_classifier.with_scores(empty_df, model).collect() == []
    assert quality_classifier.with_scores(single_row_df, model).first().score == 0.5


def test_quality_scores_query_is_accurate_on_holdout_without_label_leakage(
    spark, larger_export, tmp_path
):
    scores = queries.quality_scores(spark, larger_export).toArrow()
    labels = corpus.read_column_by_key(larger_export, "labels", "quality")
    is_correct = []
    for row in scores.to_pylist():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
        if row["held_out"] and row["doc_id"] in labels:
            is_correct.append(row["predicted"] == labels[row["doc_id"]])
            labels[row["doc_id"]] = 1 - labels[row["doc_id"]]
    assert np.mean(is_correct) > 0.95

    flipped_labels = pa.table(
        {"doc_id": list(labels), "quality": list(labels.values())}
    )
    pq.write_table(flipped_labels, tmp_path / "labels.parquet")
    docs = pq.read_table(
        f"{larger_export}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == rows(scores)
