from __future__ import annotations

import hashlib
import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from daybook.llm import batches, bpe, queries
from daybook.llm import tokenizer as word_encoding
from tests.compare import get_physical_plan
from tests.llm import corpus
from tests.llm.brute_force import packed, token_ids

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", "'s", "é", "à", "the", "!.", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def codec(tokenizer_path) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(Path(tokenizer_path).read_text())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True, max_size=25),
)
def test_merge_symbols_merges_leftmost_lowest_rank_pair_first(symbols, pairs):
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = [3 + rank % 4 for rank in range(len(pairs))]
    expected = list(symbols)
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(expected)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [merged_ids[rank]]
    assert bpe.merge_symbols(symbols, ranks, merged_ids) == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=4) | FRAGMENTS, max_size=12).map("".join), max_size=4
    )
)
def test_codec_matches_reference_tokenizer(codec, tokenizer, texts):
    expected_ids = [token_ids(tokenizer, text) for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(packed, expected_ids))
    expected_texts = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert codec.decode(encoded).to_pylist() == expected_texts


def test_encode_handles_edge_case_long_and_duplicate_rows(
    spark, tokenizer, tokenizer_path
):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(1, 400_000),
        "lo" * 50_000,
        "one",
        "one",
    ]
    doc_ids = [None, *[7] * (len(texts) - 1)]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, texts, doc_ids))
    result_df = bpe.encode(
        docs_df.selectExpr("*", "'old' AS N_TOKENS"), tokenizer_path, round_trip=True
    )
    assert result_df.columns == [*docs_df.columns, "n_tokens", "token_ids", "decoded"]
    records = corpus.records(result_df)
    assert len(records) == len(texts)
    for row in records:
        expected = token_ids(tokenizer, row["text"])
        assert (row["token_ids"], row["n_tokens"]) == (packed(expected), len(expected))
        assert row["decoded"] == tokenizer.decode(expected, skip_special_tokens=False)
        assert corpus.has_clashing_columns(row)


def test_byte_level_round_trip_is_lossless(spark, tokenizer_folder):
    path = f"file://{tokenizer_folder}/byte_bpe_50k.json"
    decoded_df = bpe.decode(
        bpe.encode(corpus.documents(spark, corpus.EDGE_CASE_TEXTS), path), path
    )
    assert all(
        row["decoded"] == (row["text"] or "") for row in corpus.records(decoded_df)
    )


def test_readable_decode_replaces_end_of_word_markers_with_spaces(spark):
    encoded_df = bpe.encode(corpus.documents(spark, ["Héllo,  WORLD<|endoftext|>"]))
    assert (
        bpe.decode(encoded_df, readable=True).first().decoded
        == "héllo , world <|endoftext|>"
    )


def test_decode_matches_reference_for_unknown_ids_and_invalid_utf8(codec, tokenizer):
    sequences = [[], [4_000_000_000], [500, 999_999, 501], [127], [158, 224, 65]]
    decoded = codec.decode(pa.array([None, *map(packed, sequences)], pa.binary()))
    assert decoded.to_pylist() == [
        "",
        *[tokenizer.decode(ids, False) for ids in sequences],
    ]


def test_empty_input_returns_no_rows(spark):
    assert bpe.decode(bpe.encode(corpus.documents(spark, []))).collect() == []


def test_full_word_cache_stays_bounded_and_encodes_correctly(
    monkeypatch, tokenizer, tokenizer_path
):
    monkeypatch.setattr(word_encoding, "CACHED_WORDS", 50)
    encoder = word_encoding.library_encoder(Path(tokenizer_path).read_text())
    for text in [corpus.prose(seed % 2, 300) for seed in range(4)]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            packed(token_ids(tokenizer, text))
        ]
        assert len(encoder._known) <= 50


@pytest.fixture(scope="module")
def word_encoder(tokenizer_path):
    return word_encoding.library_encoder(Path(tokenizer_path).read_text())


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text(st.characters(categories=["L"], max_codepoint=0x131), min_size=1))
)
def test_plain_word_fast_path_matches_reference_tokenizer(
    tokenizer, word_encoder, words
):
    text = " ".join(words)
    assert word_encoder.encode(pa.array([text])).to_pylist() == [
        packed(token_ids(tokenizer, text))
    ]


@pytest.mark.parametrize("change", ["added word", "joined letters", "cut at capitals"])
def test_plain_word_fast_path_is_disabled_for_incompatible_tokenizers(
    tokenizer_path, change
):
    custom_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert word_encoding.plain_word_char_map(custom_tokenizer)
    if change == "added word":
        custom_tokenizer.add_tokens(["esa"])
    elif change == "joined letters":
        custom_tokenizer.normalizer = normalizers.Replace("ae", "e")
    else:
        camel_case_splitter = pre_tokenizers.Split(
            Regex("(?<=[a-z])[A-Z]"), "merged_with_next"
        )
        custom_tokenizer.normalizer = normalizers.NFC()
        custom_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [camel_case_splitter, custom_tokenizer.pre_tokenizer]
        )
    assert word_encoding.plain_word_char_map(custom_tokenizer) is None
    text = "a caesar in camelCase"
    encoder = word_encoding.library_encoder(custom_tokenizer.to_str())
    assert encoder.encode(pa.array([text])).to_pylist() == [
        packed(token_ids(custom_tokenizer, text))
    ]


def test_batch_slices_cover_each_row_once(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["skipped", "a", None, "bbbbbbbbb", "", "cc", "dd", "e"])[1:]
    assert [(span.start, span.stop) for span in batches.iter_batch_slices(texts)] == [
        (0, 3),
        (3, 6),
        (6, 7),
    ]


@pytest.mark.parametrize(
    "part, option, value, complaint",
    [
        ("model", "dropout", 0.1, "dropout"),
        ("pre_tokenizer", "add_prefix_space", True, "white space"),
    ],
)
def test_codec_rejects_unsupported_tokenizer_config(
    tokenizer_folder, part, option, value, complaint
):
    config = json.loads(Path(tokenizer_folder, "byte_bpe_50k.json").read_text())
    config[part][option] = value
    with pytest.raises(ValueError, match=complaint):
        bpe.BytePairCodec(json.dumps(config))


def test_round_trip_query_hashes_all_documents_without_shuffle(
    spark, larger_export, default_tokenizer
):
    result_df = queries.bpe_round_trip(spark, larger_export)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = {}
    for doc_id, text in corpus.read_column_by_key(
        larger_export, "documents", "text"
    ).items():
        ids = token_ids(default_tokenizer, text)
        decoded = default_tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }
    assert corpus.by_id(result_df) == expected
