from __future__ import annotations

import random
import re

import numpy as np

from daybook.llm import queries, token_counts
from daybook.llm.token_counts import EDITS_TYPE, TokenTree
from tests.llm import corpus
from tests.llm.brute_force import token_ids

INSERTS = [
    "",
    " ",
    "\n ",
    "x",
    ".",
    "'s",
    "́",
    " ",
    "<|endoftext|>",
    corpus.prose(0, 300),
]


def make_edits_df(spark, cases):
    return spark.createDataFrame(
        [(doc_id, *case) for doc_id, case in enumerate(cases)],
        f"doc_id long, text string, edits {EDITS_TYPE}",
    )


def make_random_edits(
    rng: random.Random, text: str, count: int
) -> tuple[list[tuple], str]:
    edits = []
    for _ in range(count):
        start = rng.choice([0, len(text), *rng.choices(range(len(text) + 1), k=8)])
        end = min(start + rng.choice([0, 0, 1, 1, 5, 400]), len(text))
        edits.append((start, end, rng.choice(INSERTS)))
        text = text[:start] + edits[-1][2] + text[end:]
    return edits, text


def test_updated_tree_matches_rebuilt_tree():
    leaves = np.array([[3, 1], [0, 0], [5, 2], [2, 4], [1, 1]])
    tree = TokenTree.over(leaves)
    assert [tree.leaf_at(offset) for offset in (-1, 2, 3, 10, 99)] == [
        (0, 0),
        (0, 0),
        (2, 3),
        (4, 10),
        (4, 10),
    ]
    leaves[1:4] = [[4, 9], [0, 0], [7, 3]]
    tree.update(1, leaves[1:4])
    assert tree.to_bytes() == TokenTree.over(leaves).to_bytes()
    assert (tree.chars, tree.tokens) == (15, 14)


def test_counts_match_full_tokenization_across_two_persisted_edit_batches(
    spark, tmp_path, tokenizer, tokenizer_path
):
    rng = random.Random(0)
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS] + [
        corpus.prose(n, 3 * n) for n in range(100)
    ]
    indexed = token_counts.index_tokens(corpus.documents(spark, texts), tokenizer_path)
    for batch in ("first", "second"):
        edits, texts = zip(*[make_random_edits(rng, text, 25) for text in texts])
        with_edits = indexed.join(
            make_edits_df(spark, zip(texts, edits)).drop("text"), "doc_id"
        )
        edited = token_counts.apply_edits(with_edits, "edits", tokenizer_path).drop(
            "edits"
        )
        edited.write.parquet(str(tmp_path / batch))
        indexed = spark.read.parquet(str(tmp_path / batch))
        actual = corpus.by_id(indexed)
        assert [
            (row["text"], row["n_tokens"]) for _, row in sorted(actual.items())
        ] == [(text, len(token_ids(tokenizer, text))) for text in texts]


def test_small_edit_in_long_text_reencodes_only_nearby_characters(
    spark, default_tokenizer
):
    text = corpus.prose(1, 400_000)
    edit = (1_000_000, 1_000_003, "new")
    indexed = token_counts.index_tokens(make_edits_df(spark, [(text, [edit])]))
    (row,) = corpus.records(token_counts.apply_edits(indexed, "edits"))
    assert row["text"] == text[:1_000_000] + "new" + text[1_000_003:]
    assert row["n_tokens"] == len(token_ids(default_tokenizer, row["text"]))
    assert row["reencoded_chars"] < 400


def test_apply_edits_handles_edge_cases(spark, default_tokenizer):
    cases = [
        (None, None, None),
        (None, [(0, 0, "from nothing")], "from nothing"),
        ("", [], ""),
        ("one two", [None, (None, 3, "x")], "one two"),
        ("one two", [(3, None, "s")], "ones two"),
        ("one two", [(3, 4, None)], "onetwo"),
        ("one two", [(-5, 99, "")], ""),
        ("one two", [(50, 2, "!"), (0, 0, "a"), (0, 0, "b")], "baone two!"),
    ]
    docs = corpus.with_conflicting_columns(
        make_edits_df(spark, [case[:2] for case in cases])
    )
    indexed = token_counts.index_tokens(docs.union(docs))
    actual = corpus.records(token_counts.apply_edits(indexed, "edits"))
    assert len(actual) == 2 * len(cases)
    for row in actual:
        assert row["text"] == cases[row["doc_id"]][2]
        assert row["n_tokens"] == len(token_ids(default_tokenizer, row["text"]))
        assert corpus.has_clashing_columns(row)


def test_rebuilds_missing_or_stale_tree(spark):
    indexed = token_counts.index_tokens(
        make_edits_df(spark, [("one", None), ("one", None)])
    )
    stale = indexed.selectExpr(
        "'one two' AS text", "if(doc_id = 0, token_tree, NULL) AS token_tree", "edits"
    )
    recounted = token_counts.apply_edits(stale, "edits").select(
        "n_tokens", "reencoded_chars"
    )
    assert recounted.collect() == [(2, 7), (2, 7)]


def test_empty_input_returns_no_rows(spark):
    indexed = token_counts.index_tokens(make_edits_df(spark, []))
    assert token_counts.apply_edits(indexed, "edits").collect() == []


def test_query_counts_tokens_before_and_after_masking(
    spark, larger_export, default_tokenizer
):
    actual = corpus.by_id(queries.masked_token_counts(spark, larger_export))
    texts = corpus.read_column_by_key(larger_export, "documents", "text")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert actual[doc_id]["n_tokens"] == len(token_ids(default_tokenizer, text))
        for pattern, mask in queries.MASKS.items():
            text = re.sub(pattern, mask, text or "")
        assert actual[doc_id]["n_tokens_masked"] == len(
            token_ids(default_tokenizer, text)
        )
    assert any(row["n_edits"] for row in actual.values())
