"""Tokenizer loading, and batch encoding that tokenizes only the distinct words.

Token ids are *packed* into bytes as little-endian unsigned 32-bit integers. Training data loaders
memory-map this format, and Spark transfers it as a single value instead of an array.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from itertools import product
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from daybook.llm.batches import byte_view, from_bytes
from daybook.sources import storage

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_FILE = "word_bpe_49k.json"

TOKEN = np.dtype("<u4")
CACHED_WORDS = 800_000
LONGEST_CACHED_WORD = 48

_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_CLOSING_MARK = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_TAIL = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])

# A plain word is a single space followed by one or more Latin-1 letters.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" [{_PLAIN_LETTERS}]+")

# Synthetic text for detecting tokenizers that merge across word boundaries.
_PROBE = "It's the  end.\n\nOf 12 345\tlines,\r\n(café) at example.com, e.g. \n "

Tool = TypeVar("Tool")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer's JSON file as text. Only the driver needs access to the file.

    `path` is a local path or a URL that Spark can read. It defaults to `DEFAULT_FILE` in the
    directory given by the `TOKENIZER_DIR` environment variable.
    """
    if path is None:
        if FOLDER_VARIABLE not in os.environ:
            raise ValueError(
                f"pass a tokenizer file, or set {FOLDER_VARIABLE} to its folder"
            )
        path = os.path.join(os.environ[FOLDER_VARIABLE], DEFAULT_FILE)
    return (
        storage.read_text(spark, path)
        if "://" in path
        else Path(path).read_text("utf-8")
    )


def broadcast_with_worker_cache(
    spark: SparkSession, path: str | None, build: Callable[[str], Tool]
) -> Callable[[], Tool]:
    """Broadcast a tokenizer file; return a getter that caches `build`'s result per Python worker."""
    broadcast = spark.sparkContext.broadcast({"file": read_tokenizer(spark, path)})

    def get_or_build() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = build(broadcast.value["file"])
        return broadcast.value["tool"]

    return get_or_build


def load_tokenizer(file: str) -> Tokenizer:
    """Parse tokenizer JSON, disabling truncation and padding. Defaults to one thread per task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE + " ".join(map(str, tokenizer.get_added_tokens_decoder().values()))
    words, _ = split_words(pa.array([probe]))
    full_encoding, *word_encodings = tokenizer.encode_batch(
        [probe, *words.to_pylist()], add_special_tokens=False
    )
    if full_encoding.ids != [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            "the tokenizer must end a pre-token at white space and marks after a word"
        )
    return tokenizer


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows a word or closing punctuation follows a letter.

    Both are always pre-token boundaries. Return a flat array of all words and the offset of each
    text's first word. Words keep their leading whitespace, so the split is lossless.
    """
    data, offsets = byte_view(texts)
    candidates = np.flatnonzero(data <= ord("?"))
    prev_byte = data.take(candidates - 1, mode="clip")
    prev2_byte = data.take(candidates - 2, mode="clip")
    after_space = (
        _ASCII_SPACE[prev_byte] | (prev_byte >= 0x80) & _WIDE_SPACE_TAIL[prev2_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[_ASCII_SPACE[data[candidates]] & ~after_space]] = True
    is_boundary[
        candidates[_CLOSING_MARK[data[candidates]] & _ASCII_LETTER[prev_byte]]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class WordEncoder:
    """Encodes texts word by word, using a bounded cache.

    `encode_new` takes a list of uncached words and returns the packed ids of each.
    """

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self._encode_new = encode_new
        self._known: dict[str, bytes] = {}

    def encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_new([unique_words[i] for i in cache_misses])
        ):
            packed[i] = ids
            if len(unique_words[i]) <= LONGEST_CACHED_WORD:
                self._known[unique_words[i]] = ids
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            while len(self._known) > CACHED_WORDS * 7 // 8:
                self._known.popitem()
        return pa.array(packed, pa.large_binary()).take(dict_encoded.indices)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token ids of each text. Null text produces no ids."""
        words, word_offsets = split_words(texts)
        data, offsets = byte_view(self.encode_words(words))
        return from_bytes(data, offsets[word_offsets])


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def library_encoder(file: str) -> WordEncoder:
    """Build a `WordEncoder` backed by the `tokenizers` library.

    Normalizing and pre-tokenizing a word is slower than applying the merges, so plain words go
    directly to the model when `plain_word_char_map` can reproduce those two steps.
    """
    tokenizer = load_tokenizer(file)
    char_map = plain_word_char_map(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        if char_map and _PLAIN_WORD.fullmatch(word):
            return pack_ids([token.id for token in tokenize(word.translate(char_map))])
        return pack_ids(
            tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
        )

    return WordEncoder(lambda words: list(map(encode, words)))


def plain_word_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each plain-word character to its normalized, pre-tokenized form.

    Return None unless a plain word is always a single pre-token. This is tested on a word
    containing every pair of letters, and requires that no added token can occur in a plain word.
    """
    added_tokens = [
        str(token) for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        token.replace(" ", "a").isalpha() for token in added_tokens
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    char_map = {ord(char): "".join(pre_tokenize(char)) for char in " " + _PLAIN_LETTERS}
    probe = " " + "".join(map("".join, product(_PLAIN_LETTERS, repeat=2)))
    return char_map if pre_tokenize(probe) == [probe.translate(char_map)] else None
