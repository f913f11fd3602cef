from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.compare import rows
from tests.failures import losing_shuffle_output
from tests.llm import corpus
from tests.llm.brute_force import packed, token_ids

# Dummy test value, not a real credential.
SECRET = "madeup-madeup-madeup"


def write_corpus(spark, output_dir, texts, labels, doc_ids=None) -> str:
    docs_df = corpus.documents(
        spark, texts, doc_ids, lang=["en"] * len(texts), source=[None] * len(texts)
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    corpus.labels(spark, labels).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_pipeline_cleans_and_packs_documents_despite_executor_loss(
    spark, tmp_path, default_tokenizer
):
    texts = [
        corpus.prose(n, 60 + n) if n % 4 else corpus.make_low_quality_text(n, 60)
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(280)]
    expected = {n: text for n, text in enumerate(texts) if n % 4}
    long_text = corpus.prose("long", 3_000)
    unique_text = corpus.prose("own", 200)
    cases = [
        (long_text, long_text),
        (long_text + " more", None),
        (texts[1], None),
        (f"{unique_text} {texts[2]}", f"{unique_text} "),
        (f"{texts[3]} {texts[5]}", None),
        (
            f"{unique_text[::-1]} password: {SECRET}",
            f"{unique_text[::-1]} password: [REDACTED]",
        ),
        (None, None),
    ]
    for text, expected_text in cases:
        expected |= {len(texts): expected_text} if expected_text else {}
        texts.append(text)

    corpus_dir = write_corpus(spark, tmp_path, texts, labels)
    with losing_shuffle_output(spark, times=20, pause=1):
        packed_df = corpus_pipeline.run(spark, corpus_dir)
    actual = {}
    for doc_id, _, ids in rows(packed_df, "doc_id", "start", "token_ids"):
        actual[doc_id] = actual.get(doc_id, b"") + ids
    assert actual == {
        n: packed(token_ids(default_tokenizer, t) + [1]) for n, t in expected.items()
    }


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    texts = [
        None,
        "",
        *[corpus.prose(2, 80)] * 2,
        corpus.prose(3, 100_000),
        corpus.prose(4, 80),
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), texts, [], [0, 1, 2, 2, 3, None]
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [2, 2, 3, None]),
        ("simhash_near_dedup", [0, 2, 3, None]),
        ("substring_dedup", [2, 2, 3, None]),
        ("secret_scan", [0, 1, 2, 2, 3, None]),
        ("packing", [0, 1, 2, 2, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, odd_corpus, name, kept):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    docs_df = corpus.with_conflicting_columns(
        docs_df.withColumn("lang", lit(None).cast("string"))
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(rows(result_df)) <= Counter(rows(docs_df))
    assert rows(result_df, "doc_id") == list(zip(kept))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
