"""Incremental token counts, updated after edits without re-encoding whole documents.

`index_tokens` stores a small segment tree with each text. Each leaf covers consecutive whole
pre-tokens, and each node stores its subtree's character and token counts, so the root has the
totals. `apply_edits` finds the leaves affected by an edit, re-encodes only those and updates their
ancestors. Neither step requires a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from daybook.llm.batches import lengths_to_offsets, iter_batch_slices
from daybook.llm.frames import wrap_in_struct, release
from daybook.llm.tokenizer import (
    TOKEN,
    WordEncoder,
    library_encoder,
    broadcast_with_worker_cache,
    split_words,
)

LEAF_WORDS = 16
MAX_LEAF_WORDS = 4 * LEAF_WORDS
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_CHARS, _TOKENS = 0, 1
_SUM_DTYPE = np.dtype("<i4")
_INDEX_RESULT_TYPE = pa.struct({"token_tree": pa.binary(), "n_tokens": pa.int64()})
_EDIT_RESULT_TYPE = pa.struct(
    [
        *_INDEX_RESULT_TYPE,
        ("n_edits", pa.int64()),
        ("reencoded_chars", pa.int64()),
        ("text", pa.string()),
    ]
)

Edit = tuple[int, int | None, str | None]


def index_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Add each text's `n_tokens`, and the `token_tree` required by `apply_edits`.

    All rows, including duplicates, are kept and counted independently. Null or empty text has 0
    tokens, and long text is not truncated. Other columns pass through unless an output column
    overwrites them. Empty input returns no rows.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, tokenizer_path, library_encoder
    )

    @arrow_udf(from_arrow_type(_INDEX_RESULT_TYPE))
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_batch_slices(texts):
                trees = _build_trees(get_encoder(), texts[rows])
                yield pa.array(
                    [(tree.to_bytes(), tree.tokens) for tree in trees],
                    _INDEX_RESULT_TYPE,
                )

    indexed = wrap_in_struct(docs, result=build_trees(text_col))
    return release(
        indexed, **{name: col("result")[name] for name in _INDEX_RESULT_TYPE.names}
    )


def apply_edits(
    indexed: DataFrame,
    edits: Column | str,
    tokenizer_path: str | None = None,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Apply edits to indexed texts, updating `n_tokens` and `token_tree`.

    `edits` is an array of `(start, end, replacement)`, applied in order. Each replaces a half-open
    range of code points in the result of the previous edits. With the same tokenizer, the counts
    match running `index_tokens` on the new texts, and the result can be edited again. `n_edits` and
    `reencoded_chars` report the amount of work done.

    Ranges are clamped to the text, a null `end` inserts at `start`, a null `replacement` deletes,
    and an edit that is null or has no `start` is skipped. Texts without edits are unchanged,
    including nulls; otherwise null is treated as an empty string. A tree is rebuilt if it is null
    or its length does not match the text. Rows and columns pass through as in `index_tokens`.
    """

    def get_valid_edits(text: str, edits: list[dict | None] | None) -> list[Edit]:
        return [
            tuple(edit.values())
            for edit in edits or ()
            if edit and edit["start"] is not None
        ]

    edits = (col(edits) if isinstance(edits, str) else edits).cast(EDITS_TYPE)
    return _apply_edit_function(
        indexed, get_valid_edits, [edits], tokenizer_path, text_col
    )


def replace_matches(
    indexed: DataFrame,
    replacements: Mapping[str, str],
    tokenizer_path: str | None = None,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Replace regex matches with literal strings, updating token counts as in `apply_edits`.

    If several patterns match at the same position, the first takes precedence.
    """
    replacement_by_group = {
        f"mask{i}": value for i, value in enumerate(replacements.values())
    }
    named_groups = [
        f"(?P<{name}>{pattern})"
        for name, pattern in zip(replacement_by_group, replacements)
    ]
    regex = re.compile("|".join(named_groups) or "(?!)")

    def get_reversed_edits(text: str) -> list[Edit]:
        return [
            (*match.span(), replacement_by_group[match.lastgroup])
            for match in regex.finditer(text)
        ][::-1]

    return _apply_edit_function(
        indexed, get_reversed_edits, [], tokenizer_path, text_col
    )


def _apply_edit_function(
    indexed: DataFrame,
    get_edits: Callable[..., list[Edit]],
    extra_cols: list[Column],
    tokenizer_path: str | None,
    text_col: str,
) -> DataFrame:
    """Apply the edits that `get_edits` returns for each row's text and `extra_cols` values."""
    get_encoder = broadcast_with_worker_cache(
        indexed.sparkSession, tokenizer_path, library_encoder
    )

    def edit_row(text: str | None, tree_bytes: bytes | None, *args: object) -> tuple:
        return _edit_text(
            get_encoder(), text or "", tree_bytes, get_edits(text or "", *args)
        )

    @arrow_udf(from_arrow_type(_EDIT_RESULT_TYPE))
    def edit_texts(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for rows in iter_batch_slices(columns[0]):
                values = [column[rows].to_pylist() for column in columns]
                yield pa.array(list(map(edit_row, *values)), _EDIT_RESULT_TYPE)

    edited = wrap_in_struct(
        indexed, result=edit_texts(text_col, "token_tree", *extra_cols)
    )
    outputs = {name: col("result")[name] for name in _EDIT_RESULT_TYPE.names}
    outputs[text_col] = coalesce(outputs.pop("text"), col("row")[text_col])
    return release(edited, **outputs)


class TokenTree:
    """Segment tree of character and token counts. The root is node 1; n has children 2n, 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self._sums, self._size = sums, len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> TokenTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = np.zeros((2 * width, 2), _SUM_DTYPE)
        sums[width : width + len(leaves)] = leaves
        while width > 1:
            sums[width // 2 : width] = (
                sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
            )
            width //= 2
        return cls(sums)

    @classmethod
    def from_bytes(cls, data: bytes) -> TokenTree:
        return cls(np.frombuffer(data, _SUM_DTYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def chars(self) -> int:
        return int(self._sums[1, _CHARS])

    @property
    def tokens(self) -> int:
        return int(self._sums[1, _TOKENS])

    @property
    def leaves(self) -> np.ndarray:
        return self._sums[self._size :]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at, or nearest to, a character position."""
        position = min(max(position, 0), self.chars - 1)
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if position >= (end := start + int(self._sums[node, _CHARS])):
                node, start = node + 1, end
        return node - self._size, start

    def update(self, first: int, leaves: np.ndarray) -> None:
        """Overwrite consecutive leaves and recompute only their ancestors' sums."""
        low = self._size + first
        high = self._size + first + len(leaves)
        self._sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self._sums[2 * low : 2 * high]
            self._sums[low:high] = children[::2] + children[1::2]


def _prefix_sums(
    encoder: WordEncoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character and token counts before each word, and each text's first word index."""
    words, word_offsets = split_words(texts)
    char_counts = pc.utf8_length(words).to_numpy()
    token_counts = (
        pc.binary_length(encoder.encode_words(words)).to_numpy() // TOKEN.itemsize
    )
    return (
        np.column_stack(
            [lengths_to_offsets(char_counts), lengths_to_offsets(token_counts)]
        ),
        word_offsets,
    )


def _build_trees(encoder: WordEncoder, texts: pa.Array) -> Iterator[TokenTree]:
    prefix_sums, word_offsets = _prefix_sums(encoder, texts)
    for first, end in pairwise(word_offsets.tolist()):
        boundaries = prefix_sums[[*range(first, end, LEAF_WORDS), end]]
        yield TokenTree.over(boundaries[1:] - boundaries[:-1])


def _edit_text(
    encoder: WordEncoder, text: str, tree_bytes: bytes | None, edits: list[Edit]
) -> tuple:
    """Apply edits and return the `_EDIT_RESULT_TYPE` fields; text is null if there are no edits."""
    tree = tree_bytes and TokenTree.from_bytes(tree_bytes)
    reencoded_chars = 0
    if not tree or tree.chars != len(text):
        tree = next(_build_trees(encoder, pa.array([text])))
        reencoded_chars = len(text)
    if not edits:
        return tree.to_bytes(), tree.tokens, 0, reencoded_chars, None

    last_used_leaf, _ = tree.leaf_at(len(text))
    leaf_texts = _split_by_leaves(text, tree.leaves[: last_used_leaf + 1])
    for start, end, replacement in edits:
        start = min(max(start, 0), tree.chars)
        end = min(max(end or 0, start), tree.chars)
        # A pre-token boundary depends on the characters on either side of it. Including one
        # character of context at each end of the edit keeps these leaves' outer boundaries valid.
        (first, offset), (last, _) = tree.leaf_at(start - 1), tree.leaf_at(end)
        region = "".join(leaf_texts[first : last + 1])
        region = region[: start - offset] + (replacement or "") + region[end - offset :]
        leaves = _encode_region(encoder, region, last + 1 - first)
        if len(leaves) == last + 1 - first:
            tree.update(first, leaves)
        else:
            old_leaves = tree.leaves[: len(leaf_texts)]
            tree = TokenTree.over(
                np.vstack([old_leaves[:first], leaves, old_leaves[last + 1 :]])
            )
        leaf_texts[first : last + 1] = _split_by_leaves(region, leaves)
        reencoded_chars += len(region)
    return (
        tree.to_bytes(),
        tree.tokens,
        len(edits),
        reencoded_chars,
        "".join(leaf_texts),
    )


def _encode_region(encoder: WordEncoder, region: str, n_leaves: int) -> np.ndarray:
    """Encode a region into `n_leaves` leaves, or more if a leaf would exceed `MAX_LEAF_WORDS`."""
    prefix_sums, _ = _prefix_sums(encoder, pa.array([region]))
    n_words = len(prefix_sums) - 1
    if n_words > n_leaves * MAX_LEAF_WORDS:
        n_leaves = n_words // LEAF_WORDS
    return np.diff(prefix_sums[np.arange(n_leaves + 1) * n_words // n_leaves], axis=0)


def _split_by_leaves(text: str, leaves: np.ndarray) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise(lengths_to_offsets(leaves[:, _CHARS]).tolist())
    ]
