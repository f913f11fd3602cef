from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from daybook.llm import queries, substring_dedup
from daybook.llm.compact_windows import compact_windows
from tests.compare import rows
from tests.llm import corpus
from tests.llm.brute_force import jaccard, get_ngrams, split_words


def deduplicate_substrings(docs, **options):
    return substring_dedup.remove_duplicate_passages(
        docs, substring_dedup.find_duplicate_passages(docs), **options
    )


def get_removed_word_positions(row: dict) -> set[int]:
    return {pos for span in row["removed"] for pos in range(span["start"], span["end"])}


def find_exact_repeats(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Return each text's word positions covered by a 50-gram found in a text with a lower ID."""
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(texts.items()):
        ngram_hashes = list(map(hash, get_ngrams(split_words(text), 50)))
        starts = [
            start for start, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen
        ]
        duplicate_positions[doc_id] = {
            start + offset for start in starts for offset in range(50)
        }
        seen.update(ngram_hashes)
    return duplicate_positions


def make_numbered_words(prefix: object, count: int) -> str:
    return " ".join(f"{prefix}.{i}" for i in range(count))


def changed(words: list[str], *positions: int) -> list[str]:
    return [f"{word}'" if pos in positions else word for pos, word in enumerate(words)]


@pytest.mark.parametrize("distinct_hashes", [1, 3, 1 << 32])
def test_each_sequence_is_in_one_compact_window_centred_on_its_min_hash(
    distinct_hashes,
):
    lengths, width = np.array([300, 0, 6, 7, 90]), 7
    ends = np.cumsum(lengths)
    hashes = (
        np.random.default_rng(0).integers(0, distinct_hashes, ends[-1], np.uint64) << 32
    )
    positions = np.concatenate(
        [np.arange(length, dtype=np.uint64) for length in lengths]
    )
    windows = compact_windows(hashes, positions, ends - lengths, ends, width)
    starts = []
    for centre, first, last in zip(*windows):
        for start in range(first, last + 1):
            assert start <= centre < start + width
            assert hashes[centre] == hashes[start : start + width].min()
            starts.append(start)
    valid_starts = [
        range(end - length, end - width + 1) for length, end in zip(lengths, ends)
    ]
    assert sorted(starts) == [
        start for doc_starts in valid_starts for start in doc_starts
    ]


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_interval_join_matches_brute_force_overlap_counts(spark, at_least):
    rng = random.Random(0)
    intervals = [
        (n % 9, pos := rng.randrange(30), pos + rng.randrange(5)) for n in range(120)
    ]
    depth = Counter(
        (key, pos) for key, first, last in intervals for pos in range(first, last + 1)
    )
    intervals_df = spark.createDataFrame(intervals, "key int, first int, last int")
    overlaps = rows(substring_dedup.find_overlaps(intervals_df, ["key"], at_least))
    points = [
        (key, pos) for key, first, last in overlaps for pos in range(first, last + 1)
    ]
    assert points == sorted(
        point for point, count in depth.items() if count >= at_least
    )
    assert all(depth[key, last + 1] < at_least for key, _, last in overlaps)


def test_removes_only_later_duplicates_of_at_least_fifty_words(spark):
    passages = [
        make_numbered_words(f"p{length}", length)
        for length in (49, 50, 51, 70, 400)
        for _ in "abc"
    ]
    texts = [
        f"{make_numbered_words(n, n * 7)}\n{passage}  {make_numbered_words(-n, n % 4)}"
        for n, passage in enumerate(passages)
    ]
    actual = corpus.by_id(
        deduplicate_substrings(corpus.documents(spark, texts), report=True)
    )
    assert {
        doc_id: get_removed_word_positions(row) for doc_id, row in actual.items()
    } == find_exact_repeats(dict(enumerate(texts)))
    assert [actual[n]["text"] for n in range(4)] == texts[:4]
    assert actual[5]["text"] == f"{make_numbered_words(5, 35)}\n-5.0"
    assert actual[5]["n_removed_words"] == 50


def test_detects_duplicate_when_earlier_fragments_share_every_signature(spark):
    words = make_numbered_words("shared", 50).split()
    fragments = [
        f"{' '.join(words[i : i + 8])} {make_numbered_words(i, 42)}" for i in range(43)
    ]
    actual = corpus.by_id(
        deduplicate_substrings(
            corpus.documents(spark, fragments + [" ".join(words)] * 2)
        )
    )
    assert [actual[n]["text"] for n in range(45)] == [*fragments, " ".join(words), ""]


def test_removes_near_duplicates_by_similarity_without_exact_fifty_word_match(spark):
    def edit_words(words: list[str], step: int, kind: int) -> list[str]:
        edit_fns = [
            lambda word: ["other"],
            lambda word: [word, "extra"],
            lambda word: [],
        ]
        parts = [
            edit_fns[kind](w) if n % step == step - 1 else [w]
            for n, w in enumerate(words)
        ]
        return [word for part in parts for word in part]

    sources = [make_numbered_words(f"s{i}", 190).split() for i in range(60)]
    copies = [
        edit_words(words, 48 if n < 45 else 12, n % 3)
        for n, words in enumerate(sources)
    ]
    padded_copies = [
        " ".join([make_numbered_words(n, 30), *copy, make_numbered_words(~n, 30)])
        for n, copy in enumerate(copies)
    ]
    texts = [*map(" ".join, sources), *padded_copies]
    assert not any(find_exact_repeats(dict(enumerate(texts))).values())

    docs = corpus.documents(spark, texts)
    duplicates = substring_dedup.find_duplicate_passages(docs)
    for passage in corpus.records(duplicates):
        assert passage["source_doc_id"] == passage["doc_id"] - 60
        assert 0.8 <= passage["similarity"] < 1
    actual = corpus.by_id(
        substring_dedup.remove_duplicate_passages(docs, duplicates, report=True)
    )
    for i, (source, copy) in enumerate(zip(sources, copies)):
        removed = get_removed_word_positions(actual[60 + i])
        assert removed <= set(range(30, 30 + len(copy)))
        assert (
            len(removed) > 0.9 * len(copy)
            if jaccard(source, copy) >= 0.8
            else not removed
        )


def test_detects_near_duplicate_despite_earlier_low_similarity_variant(spark):
    texts = []
    for i in range(100):
        first = make_numbered_words(f"v{i}", 50).split()
        second = changed(first, 10, 25)
        third = changed(second, 40)
        assert (
            jaccard(first, third)
            < jaccard(first, second)
            < 0.8
            <= jaccard(second, third)
        )
        texts += map(" ".join, (first, second, third))
    duplicates = substring_dedup.find_duplicate_passages(corpus.documents(spark, texts))
    actual = rows(duplicates, "doc_id", "start", "end", "source_doc_id")
    assert set(actual) <= {(doc_id, 0, 50, doc_id - 1) for doc_id in range(2, 300, 3)}
    assert len(set(actual)) >= 97


def test_matches_near_duplicates_among_many_low_similarity_variants(
    spark, many_partitions
):
    template = make_numbered_words("form", 60).split()
    variants = [
        [
            f"{word}/{i}" if pos in (10, 25) else word
            for pos, word in enumerate(template)
        ]
        for i in range(600)
    ]
    texts = [
        *map(" ".join, variants),
        *[" ".join(changed(words, 50)) for words in variants],
    ]
    actual = corpus.by_id(deduplicate_substrings(corpus.documents(spark, texts)))
    assert [actual[i]["text"] for i in range(1_200)] == texts[:600] + [""] * 600


@pytest.mark.parametrize("inserted", [True, False])
def test_dedup_with_insertions_or_deletions_depends_only_on_similarity(spark, inserted):
    cases = [(25, 1, 25), (49, 11, 49), (49, 14, 49), (49, 15, 49), (400, 80, 30)]
    pairs = []
    for i, (n_prefix, n_extra, n_suffix) in enumerate(cases * 100):
        short = make_numbered_words(f"g{i}", n_prefix + n_suffix).split()
        long = (
            short[:n_prefix]
            + make_numbered_words(f"x{i}", n_extra).split()
            + short[n_prefix:]
        )
        pairs.append((short, long) if inserted else (long, short))
    texts = [" ".join(words) for pair in pairs for words in pair]
    actual = corpus.by_id(deduplicate_substrings(corpus.documents(spark, texts)))
    for case_index in range(len(cases)):
        copy_ids = range(2 * case_index + 1, len(texts), 2 * len(cases))
        if jaccard(*pairs[case_index]) >= 0.8:
            assert sum(actual[i]["text"] == "" for i in copy_ids) >= 97
        else:
            assert all(actual[i]["text"] == texts[i] for i in copy_ids)


def test_detects_duplicate_with_insertion_copied_from_same_passage(spark):
    words = make_numbered_words("quoted", 98).split()
    texts = [" ".join(words), " ".join(words[:49] + words[10:21] + words[49:])]
    assert rows(deduplicate_substrings(corpus.documents(spark, texts))) == [
        (0, texts[0]),
        (1, ""),
    ]


def test_keeps_only_first_occurrence_of_frequent_passage(spark, many_partitions):
    notice = make_numbered_words("notice", 60)
    texts = [
        (
            f"{make_numbered_words(n, 5)} {notice}"
            if n % 3 == 1
            else make_numbered_words(n, 60)
        )
        for n in range(3_000)
    ]
    duplicates = substring_dedup.find_duplicate_passages(corpus.documents(spark, texts))
    expected = [(doc_id, 5, 65, 1) for doc_id in range(4, 3_000, 3)]
    assert rows(duplicates, "doc_id", "start", "end", "source_doc_id") == expected


def test_hot_signature_resolves_to_first_occurrence_across_shards(
    spark, many_partitions
):
    occurrences = spark.range(6_000).selectExpr(
        "if(id % 3 = 2, -1, id) AS signature", "id AS doc"
    )
    matches = substring_dedup._with_source_doc(
        occurrences, occurrences.sample(0.1, seed=0)
    )
    sources = matches.selectExpr("doc", "source.doc AS source")
    assert rows(sources) == [(doc, 2) for doc in range(2, 6_000, 3)]


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    passage = make_numbered_words("p", 60)
    long_text = corpus.prose(0, 200_000)
    cases = [
        (None, passage, passage),
        (-5, f"{passage} {passage}", f"{passage} {passage}"),
        (-4, f" {passage} tail", "tail"),
        (-4, f" {passage} tail", "tail"),
        (-4, make_numbered_words("own", 70), make_numbered_words("own", 70)),
        (-3, long_text, long_text),
        (-2, f"head {long_text}", "head "),
        *[(doc_id, text, text) for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)],
        (99, "echo " * 20_000, ""),
    ]
    ids, texts, expected = zip(*cases)
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts, ids))
    result = deduplicate_substrings(docs)
    assert result.dtypes == docs.dtypes
    assert Counter(rows(result, "doc_id", "text")) == Counter(zip(ids, expected))


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_empty_or_null_input_is_unchanged(spark, texts):
    assert rows(deduplicate_substrings(corpus.documents(spark, texts))) == list(
        enumerate(texts)
    )


def test_query_removes_all_cross_document_fifty_word_duplicates(spark, larger_export):
    texts = corpus.read_column_by_key(larger_export, "documents", "text")
    actual = corpus.by_id(queries.passages_removed(spark, larger_export))
    assert actual.keys() == texts.keys()
    assert any(find_exact_repeats(texts).values())
    assert not any(
        find_exact_repeats({key: row["text"] for key, row in actual.items()}).values()
    )

    seen_shingles = set()
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        for span in actual[doc_id]["removed"]:
            shingles = get_ngrams(words[span["start"] : span["end"]], 5)
            assert sum(shingle in seen_shingles for shingle in shingles) >= 0.8 * len(
                shingles
            )
        assert actual[doc_id]["removed"] or actual[doc_id]["text"] == text
        seen_shingles.update(get_ngrams(words, 5))
