"""Byte-pair encoding (BPE) and decoding of a corpus, using a segment tree to select merges.

Both operations are narrow transformations: there is no shuffle, and each task holds only a few
megabytes of text at a time. The normalizer and pre-tokenizer configured in the tokenizer file are
run by the `tokenizers` library, so Unicode is classified exactly as it was during training. Added
tokens, merging and decoding are implemented in this module.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from daybook.llm.batches import byte_view, iter_batch_slices
from daybook.llm.frames import wrap_in_struct, release
from daybook.llm.tokenizer import (
    TOKEN,
    WordEncoder,
    load_tokenizer,
    pack_ids,
    broadcast_with_worker_cache,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, adding the packed `token_ids` and the token count `n_tokens`.

    The ids match the `tokenizers` library's output without special tokens, truncation or padding.
    If `round_trip` is set, the ids are also decoded in the same pass into a `decoded` column.

    Every row is kept and encoded independently, including duplicates. Null or empty text yields no
    ids. Texts are never truncated, and a word of n characters takes O(n log n). Ties between pairs
    are merged leftmost first. Other columns pass through unless an output column overwrites them.
    Empty input returns no rows.
    """
    get_codec = broadcast_with_worker_cache(
        docs_df.sparkSession, tokenizer_path, BytePairCodec
    )

    @arrow_udf("token_ids binary, decoded string")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                ids = get_codec().encode(texts[batch_slice])
                decoded = get_codec().decode(ids) if round_trip else pa.nulls(len(ids))
                fields = [ids.cast(pa.binary()), decoded.cast(pa.string())]
                yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    ids = col("result.token_ids")
    output_cols = {
        "token_ids": ids,
        "n_tokens": (length(ids) / TOKEN.itemsize).cast("long"),
    }
    if round_trip:
        output_cols["decoded"] = col("result.decoded")
    return release(
        wrap_in_struct(docs_df, result=encode_texts(text_col)), **output_cols
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    ids_col: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Decode packed token ids into a `decoded` text column, including special tokens.

    As in the `tokenizers` library, a tokenizer file with no decoder yields the raw vocabulary
    tokens joined by spaces. `readable` converts those back to bytes, replacing each end-of-word
    suffix with a space. Null decodes to an empty string, unknown ids are skipped, and invalid
    UTF-8 becomes replacement characters. Rows and columns pass through as in `encode`.
    """
    get_codec = broadcast_with_worker_cache(
        encoded_df.sparkSession, tokenizer_path, BytePairCodec
    )

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in iter_batch_slices(ids):
                yield get_codec().decode(ids[batch_slice], readable).cast(pa.string())

    return encoded_df.withColumn("decoded", decode_ids(ids_col))


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge a pre-token's adjacent symbols, lowest rank first, until no merge applies.

    Leaf i of a segment tree represents the pair starting at symbol i and stores
    `rank * n_leaves + i`. Each internal node stores the minimum of its subtree, so the root
    identifies the leftmost lowest-ranked pair. A merge updates three leaves, each in O(log n).
    """
    n_symbols = len(symbols)
    if n_symbols < 2:
        return symbols
    n_leaves = 1 << (n_symbols - 1).bit_length()
    no_rank = len(merged_ids)
    no_pair = no_rank * n_leaves
    # One sentinel terminates both ends of the list, since index -1 also points to it.
    symbols = [*symbols, None]
    next_pos = list(range(1, n_symbols + 2))
    prev_pos = list(range(-1, n_symbols))

    tree = [no_pair] * (2 * n_leaves)
    for pos, pair in enumerate(pairwise(symbols)):
        tree[n_leaves + pos] = ranks.get(pair, no_rank) * n_leaves + pos
    for node in range(n_leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] < no_pair:
        rank, first = divmod(tree[1], n_leaves)
        second = next_pos[first]
        symbols[first], symbols[second] = merged_ids[rank], None
        next_pos[first] = next_pos[second]
        prev_pos[next_pos[second]] = first
        for pos in (second, prev_pos[first], first) if first else (second, first):
            value = (
                ranks.get((symbols[pos], symbols[next_pos[pos]]), no_rank) * n_leaves
                + pos
            )
            node = n_leaves + pos
            while node and tree[node] != value:
                tree[node] = value
                if tree[node ^ 1] < value:
                    value = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in symbols if symbol is not None]


class BytePairCodec:
    """BPE encoder and decoder built from the vocabulary and merges of a tokenizer file."""

    def __init__(self, file: str):
        config = json.loads(file)
        _validate_tokenizer_options(config)
        model = config["model"]
        tokenizer = load_tokenizer(file)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._has_decoder = config["decoder"] is not None
        self._word_end = model["end_of_word_suffix"] or ""

        self._ids = vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        self._spellings = pa.array(tokens, pa.large_binary())
        token_bytes = [token and self._bytes_of(token) for token in tokens]
        self._bytes = pa.array(token_bytes, pa.large_binary())
        self.encode = WordEncoder(
            lambda words: list(map(self._encode_word, words))
        ).encode

    def _encode_word(self, word: str) -> bytes:
        ids = []
        for part in self._added_pattern.split(word):
            if part in self._added:
                ids.append(self._added[part])
                continue
            if self._normalizer:
                part = self._normalizer.normalize_str(part)
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part):
                chars = [*pre_token[:-1], pre_token[-1] + self._word_end]
                symbols = [
                    symbol for symbol in map(self._ids.get, chars) if symbol is not None
                ]
                ids += merge_symbols(symbols, self._ranks, self._merged)
        return pack_ids(ids)

    def decode(self, packed_ids: pa.Array, readable: bool = False) -> pa.Array:
        as_bytes = readable or self._has_decoder
        lookup, separator = (self._bytes, b"") if as_bytes else (self._spellings, b" ")
        data, offsets = byte_view(packed_ids)
        tokens = lookup.take(np.minimum(data.view(TOKEN), len(lookup) - 1))
        offsets = offsets // TOKEN.itemsize
        if tokens.null_count:
            offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(token_lists, pa.scalar(separator, pa.large_binary()))
        if not as_bytes:
            return joined.view(pa.large_string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], "string"
        )

    def _bytes_of(self, token: str) -> bytes:
        if token in self._added:
            return token.encode()
        stem = token.removesuffix(self._word_end)
        stem_bytes = b"".join(_BYTE_DECODER.get(char) or char.encode() for char in stem)
        return stem_bytes if stem == token else stem_bytes + b" "


def _build_byte_decoder() -> dict[str, bytes]:
    """Build the character-to-byte mapping for byte-level vocabularies.

    Visible bytes keep their own code point; the rest are assigned code points from U+0100 up.
    """
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    remapped = sorted(set(range(0x100)) - set(printable))
    code_points = [*printable, *range(0x100, 0x100 + len(remapped))]
    return {
        chr(code): bytes([byte])
        for code, byte in zip(code_points, printable + remapped)
    }


_BYTE_DECODER = _build_byte_decoder()


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    if (
        model["type"] != "BPE"
        or not config["pre_tokenizer"]
        or decoder["type"] != "ByteLevel"
    ):
        raise ValueError(
            "expected a BPE model with a pre-tokenizer and no or a byte-level decoder"
        )
    options = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        options += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token.get(option)
        ]
    if options:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(options)))}"
        )
