from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from daybook.llm import cutting_stock, gap_filling, packing, queries
from tests.compare import rows
from tests.llm import corpus
from tests.llm.brute_force import packed, token_ids


def get_validated_sequence_lengths(chunks: list[dict], max_length: int) -> list[int]:
    """Return the token count of each sequence, asserting that none has gaps or overflows."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    assert max(lengths.values()) <= max_length
    return list(lengths.values())


def make_chunks_df(spark, lengths):
    return spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        "doc_id long, start long, length long",
    )


def assert_covered_once(
    chunks: list[dict], tokens_by_doc: dict[int, list[int]]
) -> None:
    """Assert that chunks cover each document exactly once and have correct token checksums."""
    next_start = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids, start = tokens_by_doc[chunk["doc_id"]], chunk["start"]
        assert start == next_start[chunk["doc_id"]] and chunk["length"] > 0
        assert chunk["ids_crc32"] == zlib.crc32(
            packed(ids[start : start + chunk["length"]])
        )
        assert chunk["doc_tokens"] == len(ids)
        next_start[chunk["doc_id"]] += chunk["length"]
    assert next_start == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}


@pytest.mark.parametrize("seed", range(20))
def test_solve_knapsack_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice(np.arange(3, 21), 4, replace=False)
    prices = rng.normal(0.4, 0.4, 4)
    feasible = [
        counts
        for counts in itertools.product(range(7), repeat=4)
        if counts @ sizes <= 20
    ]
    best_value, pattern = cutting_stock.solve_knapsack(sizes, prices, 20)
    assert best_value == pytest.approx(max(counts @ prices for counts in feasible))
    assert pattern @ sizes <= 20 and pattern @ prices == pytest.approx(best_value)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_plan_patterns_preserves_item_counts_within_capacity(histogram):
    planned_counts = Counter()
    for pattern, n_bins in cutting_stock.plan_patterns(histogram, 40).items():
        assert 0 < sum(pattern) <= 40 and n_bins > 0
        for size in pattern:
            planned_counts[size] += n_bins
    assert planned_counts == Counter(histogram)


def test_plan_patterns_is_optimal_on_first_fit_decreasing_worst_case():
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert cutting_stock.plan_patterns(histogram, 100) == {
        (51, 26, 23): 6_000,
        (27, 27, 23, 23): 3_000,
    }


def test_sequences_preserve_edge_case_long_and_duplicate_documents(
    spark, tokenizer, tokenizer_path
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(1, 20_000),
        "a" + " a" * 62,
        "twice",
        "twice",
        "x",
    ]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts, doc_ids))
    chunks_df = packing.tokenize_and_chunk(
        docs_df, tokenizer_path, end_id=1, sequence_length=64
    )
    packed_df = packing.assign_sequences(corpus.with_conflicting_columns(chunks_df), 64)
    assert all(
        map(corpus.has_clashing_columns, packed_chunks := corpus.records(packed_df))
    )
    get_validated_sequence_lengths(packed_chunks, 64)

    actual = Counter()
    for sequence in corpus.records(
        packing.build_sequences(packed_df, pad_id=7, sequence_length=64)
    ):
        tokens = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        assert tokens[sequence["n_tokens"] :] == [7] * (64 - sequence["n_tokens"])
        for segment in sequence["segments"]:
            segment_tokens = tokens[segment["offset"] :][: segment["length"]]
            actual[segment["doc_id"], segment["start"], *segment_tokens] += 1
    tokenized_docs = [token_ids(tokenizer, text) + [1] for text in texts]
    assert actual == Counter(
        (doc_id, start, *tokens[start : start + 64])
        for doc_id, tokens in zip(doc_ids, tokenized_docs)
        for start in range(0, len(tokens), 64)
    )


def test_packing_pads_under_one_percent_and_is_independent_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    chunk_lengths = [
        1 + int(rng.lognormvariate(6.4, 0.9)) % 2048 for _ in range(20_000)
    ]
    chunks_df = make_chunks_df(spark, chunk_lengths)
    packed_df = packing.assign_sequences(chunks_df)
    sequence_lengths = get_validated_sequence_lengths(corpus.records(packed_df), 2048)
    assert sum(sequence_lengths) / (2048 * len(sequence_lengths)) > 0.99
    assert rows(packed_df) == rows(packing.assign_sequences(chunks_df.repartition(5)))


def test_ranking_equal_length_chunks_avoids_partition_skew(spark, many_partitions):
    chunks_df = spark.range(8_000).selectExpr(
        "id AS doc_id",
        "0 AS start",
        "20 AS length",
        "3L AS size",
        "shiftrightunsigned(xxhash64(id), 32) AS lot",
    )
    ranked_df = packing._rank_by_size(chunks_df, {3: 8_000}).select(
        "rank", spark_partition_id()
    )
    ranks, partition_ids = zip(*rows(ranked_df))
    assert ranks == tuple(range(8_000))
    assert max(Counter(partition_ids).values()) < 2_500


def test_no_overflow_when_sequence_length_is_not_a_multiple_of_length_classes(spark):
    packed_df = packing.assign_sequences(
        make_chunks_df(spark, range(1, 1001)), 1000, length_classes=64
    )
    assert sum(get_validated_sequence_lengths(corpus.records(packed_df), 1000)) == sum(
        range(1001)
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_assign_sequences_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        packing.assign_sequences(make_chunks_df(spark, [5, length]))


@pytest.mark.parametrize("place", [packing.assign_sequences, packing.pack_tightly])
def test_empty_input_returns_no_sequences(spark, place):
    packed_df = place(packing.tokenize_and_chunk(corpus.documents(spark, []), end_id=1))
    assert packing.build_sequences(packed_df, pad_id=0).collect() == []


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)), st.integers(1, 24))
def test_plan_moves_assigns_each_unit_once_and_fills_large_gaps(histogram, min_gap):
    moves = gap_filling.plan_moves(histogram, 24, min_gap)
    units, bins = [], defaultdict(list)
    for move in moves:
        for unit in range(move.first, move.end):
            bin_offset, unit_offset = divmod(unit - move.origin, move.width)
            bins[move.first_bin + bin_offset].append(move.base + unit_offset)
            units.append((move.size, unit))
    sizes = sorted(histogram)
    assert sorted(units) == [
        (size, n) for size in sizes for n in range(size * histogram[size])
    ]
    assert sorted(bins) == list(range(len(bins)))
    assert all(
        sorted(offsets) == list(range(24))[: len(offsets)] for offsets in bins.values()
    )
    assert (
        sum(gap for offsets in bins.values() if (gap := 24 - len(offsets)) >= min_gap)
        < 24
    )
    assert len(moves) <= 3 * len(histogram)


@pytest.mark.parametrize("lengths", [[1025, 1100, 1500, 2000], [1, 1, 9, 17, 100]])
def test_pack_tightly_splits_chunks_to_reduce_padding(spark, many_partitions, lengths):
    tokens_by_doc = {
        n: list(range(n, n + lengths[n % len(lengths)])) for n in range(2_000)
    }
    chunks_df = spark.createDataFrame(
        [(n, 0, len(ids), packed(ids), len(ids)) for n, ids in tokens_by_doc.items()],
        "doc_id long, start long, length long, token_ids binary, doc_tokens long",
    )
    packed_chunks = corpus.records(packing.pack_tightly(chunks_df))
    assert_covered_once(packed_chunks, tokens_by_doc)
    assert all(
        zlib.crc32(chunk["token_ids"]) == chunk["ids_crc32"] for chunk in packed_chunks
    )
    sequence_lengths = get_validated_sequence_lengths(packed_chunks, 2048)
    assert (
        2048 * len(sequence_lengths) - sum(sequence_lengths)
        < packing.MIN_GAP * len(sequence_lengths) + 2048
    )
    baseline_lengths = get_validated_sequence_lengths(
        corpus.records(packing.assign_sequences(chunks_df)), 2048
    )
    assert len(sequence_lengths) < 0.85 * len(baseline_lengths)


def test_split_chunks_preserve_tokens_and_columns_of_edge_case_and_duplicate_rows(
    spark, default_tokenizer
):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.prose(1, 5_000), *["a" + " a" * 38] * 40]
    doc_ids = [*range(len(texts) - 40), *[99, None] * 20]
    chunks_df = packing.tokenize_and_chunk(
        corpus.documents(spark, texts, doc_ids), end_id=1, sequence_length=64
    )
    chunks_df = corpus.with_conflicting_columns(chunks_df).withColumn(
        "skip", lit("own")
    )
    packed_df = packing.pack_tightly(chunks_df, 64, min_gap=1)
    packed_chunks = corpus.records(packed_df)
    assert all(
        corpus.has_clashing_columns(chunk) and chunk["skip"] == "own"
        for chunk in packed_chunks
    )
    assert len(packed_chunks) > chunks_df.count()

    expected = Counter(
        (doc_id, *indexed_token)
        for doc_id, text in zip(doc_ids, texts)
        for indexed_token in enumerate(token_ids(default_tokenizer, text) + [1])
    )
    assert expected == Counter(
        (chunk["doc_id"], *indexed_token)
        for chunk in packed_chunks
        for indexed_token in enumerate(
            np.frombuffer(chunk["token_ids"], "<u4").tolist(), chunk["start"]
        )
    )
    assert len(get_validated_sequence_lengths(packed_chunks, 64)) == -(
        -expected.total() // 64
    )
    repacked_df = packing.pack_tightly(
        chunks_df.repartition(5), 64, min_gap=1, keep_tokens=False
    )
    assert "token_ids" not in repacked_df.columns
    assert rows(repacked_df, *queries.MANIFEST) == rows(packed_df, *queries.MANIFEST)


def test_packed_pieces_query_assigns_each_token_once(
    spark, larger_export, default_tokenizer
):
    packed_chunks = queries.packed_pieces(spark, larger_export).toArrow().to_pylist()
    texts = corpus.read_column_by_key(larger_export, "documents", "text")
    tokens_by_doc = {
        doc_id: token_ids(default_tokenizer, text) + [1]
        for doc_id, text in texts.items()
    }
    assert_covered_once(packed_chunks, tokens_by_doc)
    gap_split_doc_ids = {
        chunk["doc_id"] for chunk in packed_chunks if chunk["start"] % 2048
    }
    assert len(gap_split_doc_ids) < 0.05 * len(tokens_by_doc)
    sequence_lengths = get_validated_sequence_lengths(packed_chunks, 2048)
    assert sum(sequence_lengths) / (2048 * len(sequence_lengths)) > 0.99
