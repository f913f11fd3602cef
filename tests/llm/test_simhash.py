from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from daybook.llm import queries, simhash
from daybook.llm.simhash import SimHashConfig
from tests.compare import rows
from tests.llm import brute_force, corpus
from tests.llm.brute_force import find_connected_components

UINT64_MASK = (1 << 64) - 1


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    unsigned = {key: value & UINT64_MASK for key, value in fingerprints.items()}
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (unsigned[a] ^ unsigned[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, width):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a tie of two",
        "same " * 1_000,
        corpus.prose(0, 60_000),
    ]
    fingerprints_df = corpus.documents(spark, texts).withColumn(
        "bits", simhash.fingerprint("text", width)
    )
    for row in corpus.records(fingerprints_df):
        assert row["bits"] & UINT64_MASK == brute_force.simhash(row["text"], width)


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 4096), (3, 3), (0, 4096), (1, 4096), (2, 5), (5, 40)]
)
def test_hamming_edge_components_match_brute_force(spark, distance, bucket_size):
    rng = random.Random(distance)
    values = [0, UINT64_MASK, *[rng.getrandbits(64) for _ in range(4)]]
    for _ in range(500):
        bit_range = rng.choice([range(64), range(56, 64)])
        bits_to_flip = rng.sample(bit_range, rng.randint(1, distance + 2))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    fingerprints = {value - (value >> 63 << 64) for value in values}
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = rows(
        simhash.find_hamming_edges(
            fingerprints_df, SimHashConfig(3, distance, bucket_size)
        )
    )
    assert find_connected_components(fingerprints, edges) == cluster_fingerprints(
        dict(zip(fingerprints, fingerprints)), distance
    )


def test_dedup_keeps_one_row_per_group_with_nulls_ties_and_duplicates(spark):
    text, second_text, third_text = (corpus.prose(seed, 2_000) for seed in range(3))
    cases = [
        (9, text, 4),
        (4, text + " more", 4),
        (4, text + " more", 4),
        (None, text, 4),
        (None, second_text, None),
        (9, third_text, 9),
        (7, None, 6),
        (6, " ", 6),
        (8, "", 6),
    ]
    doc_ids, texts, component_ids = zip(*cases)
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts, doc_ids))
    actual = rows(simhash.near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert Counter(actual) == Counter(zip(doc_ids, component_ids))

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(4, text + " more"), (6, " "), (9, third_text), (None, second_text)]
    assert rows(deduplicated_df, "doc_id", "text") == expected


def test_large_duplicate_group_does_not_cause_partition_skew(spark, many_partitions):
    texts = [corpus.prose(n % 3 and n, 30) for n in range(9_000)]
    groups_df = simhash.near_duplicate_groups(corpus.documents(spark, texts))
    actual = rows(groups_df.select("component_size", spark_partition_id()))
    assert Counter(size for size, _ in actual) == {1: 6_000, 3_000: 3_000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 2_500


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert simhash.near_duplicate_groups(empty_df).collect() == []
    assert simhash.drop_near_duplicates(empty_df).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, larger_export):
    texts = corpus.read_column_by_key(larger_export, "documents", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in cluster_fingerprints(fingerprints).items()
    ]
    groups_df = queries.simhash_groups(spark, larger_export)
    assert rows(groups_df, "doc_id", "fingerprint", "component_id") == sorted(expected)
