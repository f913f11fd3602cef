"""Exact and near-duplicate passage detection across documents, using MinHash compact windows.

1. Compute the compact windows of every text under each of several hash functions.
2. Group windows by signature. Initially pair each window only with the first one in its group,
   so a passage shared by a million documents produces only a million pairs.
3. Use an interval join to find the runs of words where enough hash functions point to the same
   position in the same earlier document. Fetch both spans and verify their similarity.
4. Run an exact comparison on runs whose signatures all occur elsewhere and that no verified
   passage covers, because a group's first window may share the signature but not the passage.
5. Co-locate the spans around all occurrences of a signature, and compare each span that still has
   uncovered words with all earlier ones. A shingle index prunes those that cannot reach the
   similarity threshold.

Step 4 guarantees full recall for exact duplicates. A near duplicate is found if enough of its
min-hashes match its source's, regardless of how many other texts share them. With the default
settings, recall is 97% for the shortest and least similar passages.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    first,
    inline,
    last,
    lead,
    lit,
    regexp_extract_all,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm import compact_windows as cw
from daybook.llm.batches import lengths_to_offsets, iter_batch_slices
from daybook.llm.frames import (
    SPACE,
    WORD,
    wrap_in_struct,
    release,
    replace_ranges,
    stage,
)
from daybook.operators.joins import (
    HOT_KEY_SAMPLE,
    salted_join,
    estimate_hot_keys,
    with_shard,
)

_WINDOWS_SCHEMA = "signature bigint, doc bigint, centre int, first int, last int"
_VERIFICATION_SCHEMA = (
    "doc bigint, text_hash bigint, "
    "passages array<struct<start: int, end: int, source_doc: bigint, similarity: double>>, "
    "open_starts array<int>, open_hashes array<bigint>"
)
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_doc": pa.int64(),
        "similarity": pa.float64(),
    }
)
_DUPLICATES_SCHEMA = pa.schema(
    [("doc", pa.int64()), ("text_hash", pa.int64()), *_PASSAGE_TYPE]
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Thresholds and search parameters for duplicate passage detection.

    A duplicate passage has at least `min_words` words, and its shingles of `shingle_words` words
    have a Jaccard similarity of at least `similarity` with its source's, regardless of the length
    of any single edit. A position is verified if at least `min_agreeing` of the `hash_functions`
    point to it, not necessarily at the same shift.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hash_functions: int = 4
    min_agreeing: int = 2

    def __post_init__(self):
        valid_ranges = (
            1 <= self.shingle_words <= self.min_words and 0 < self.similarity <= 1
        )
        if not valid_ranges or not 1 <= self.min_agreeing <= self.hash_functions:
            raise ValueError(f"impossible settings: {self}")

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def find_duplicate_passages(
    docs: DataFrame,
    settings: SubstringDedupConfig = SubstringDedupConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a lower integer id.

    `doc_id` and `text_hash` identify the text, and `start` and `end` are word offsets, end
    exclusive. `source_doc_id` and `similarity` describe the match. Passages in the same text may
    overlap. Words are split on ASCII whitespace and compared exactly, by hash.

    Texts are never truncated. Null, empty and short texts produce no passages. Texts with the same
    id are never compared, so duplicate rows and repetition within a text are not reported. Rows
    with a null id cannot be ordered and are excluded. Other columns are ignored. Empty input
    returns no rows.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc"),
        col(text_col).cast("binary").alias("text"),
    ).dropna()

    def build_windows(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_compute_windows, settings=settings), _WINDOWS_SCHEMA
        )

    shared_windows = _with_source_doc(
        build_windows(texts), build_windows(texts.sample(HOT_KEY_SAMPLE, seed=0))
    )
    requests = stage(_build_span_requests(shared_windows, settings), "requests")
    spans_by_doc = (
        _fetch_words(requests, texts).repartition("doc").sortWithinPartitions("doc")
    )
    verify = partial(_verify_batches, settings=settings)
    results = stage(spans_by_doc.mapInArrow(verify, _VERIFICATION_SCHEMA), "verdicts")

    verified = results.select("doc", "text_hash", inline("passages"))
    passages = stage(
        verified.unionByName(_find_exact_duplicates(results, settings)), "passages"
    )
    additional = stage(
        _find_additional_duplicates(shared_windows, passages, texts, settings),
        "further-passages",
    )
    renames = {"doc": "doc_id", "source_doc": "source_doc_id"}
    return passages.unionByName(additional).withColumnsRenamed(renames)


def remove_duplicate_passages(
    docs: DataFrame,
    duplicates: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    report: bool = False,
) -> DataFrame:
    """Remove the passages found by `find_duplicate_passages`, keeping each first occurrence.

    Each word is removed with its trailing whitespace. All rows are kept, even if the text becomes
    empty, and texts without duplicates, including nulls, are unchanged. If `report` is set, add
    `n_removed_words` and the disjoint word ranges `removed`, overwriting columns with those names.
    """
    word_ranges = duplicates.selectExpr(
        "doc_id AS doc", "text_hash", "start AS first", "end - 1 AS last"
    )
    spans = (
        find_overlaps(word_ranges, ["doc", "text_hash"], 1)
        .groupBy("doc", "text_hash")
        .agg(
            expr(
                "sort_array(collect_list(struct(first AS start, last + 1 AS end))) AS removed"
            ),
            expr("sum(last + 1 - first) AS n_removed_words"),
        )
    )
    wrapped = wrap_in_struct(
        docs, doc=col(id_col).cast("long"), text_hash=xxhash64(text_col)
    )
    text = col("row")[text_col]
    removed = col("removed")
    words = regexp_extract_all(text, lit(f"{SPACE}*+{WORD}{SPACE}*"), 0)
    deduped_text = replace_ranges(words, removed.start, removed.end)
    outputs = {text_col: when(removed.isNull(), text).otherwise(deduped_text)}
    if report:
        outputs["n_removed_words"] = coalesce("n_removed_words", lit(0))
        outputs["removed"] = coalesce(removed, F.array())
    return release(wrapped.join(spans, ["doc", "text_hash"], "left"), **outputs)


def find_overlaps(
    intervals: DataFrame, keys: Sequence[str], min_depth: int
) -> DataFrame:
    """Return the maximal `first` to `last` ranges covered by at least `min_depth` intervals per key.

    A single sweep over the endpoints handles any number of intervals without a pairwise join.
    """
    endpoints = "inline(array(struct(first AS at, 1 AS step), struct(last + 1 AS at, -1 AS step)))"
    sweep_window = Window.partitionBy(*keys).orderBy("at", desc("step"))
    depth = F.sum("step").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        intervals.selectExpr(*keys, endpoints)
        .withColumn("depth", depth)
        .where(f"depth = if(step = 1, {min_depth}, {min_depth - 1})")
        .withColumn("last", lead("at").over(sweep_window) - 1)
        .where("step = 1 AND last >= at")
        .selectExpr(*keys, "at AS first", "last")
    )


def _with_source_doc(occurrences: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep rows whose `signature` is in multiple documents, adding the first occurrence as `source`.

    The input is shuffled once. Signatures that are hot keys in the sample are salted, and their
    per-shard first occurrences are merged afterwards; there are few enough to broadcast.
    """
    location_cols = [
        "doc",
        *[name for name in occurrences.columns if name not in ("doc", "signature")],
    ]
    hot_keys = estimate_hot_keys(sample, ["signature"])
    shard_window = (
        Window.partitionBy("signature", "_shard")
        .orderBy(*location_cols)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bounds = {
        "source": first(struct(*location_cols)).over(shard_window),
        "last_doc": last("doc").over(shard_window),
    }
    grouped = stage(
        with_shard(occurrences, ["signature"], hot_keys, struct(*location_cols))
        .withColumns(bounds)
        .where("_shards > 1 OR source.doc < last_doc"),
        "shared",
    )
    hot_key_bounds = (
        grouped.where("_shards > 1")
        .groupBy("signature")
        .agg(
            F.min("source").alias("hot_source"), F.max("last_doc").alias("hot_last_doc")
        )
    )
    return (
        grouped.join(broadcast(hot_key_bounds), "signature", "left")
        .withColumn("source", coalesce("hot_source", "source"))
        .where("source.doc < coalesce(hot_last_doc, last_doc)")
        .select(*location_cols, "source")
    )


def _build_span_requests(
    shared_windows: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Return the word ranges (`start` to `end` in document `holder`) needed to verify each `doc`.

    Runs are identified by their first word's offset. A candidate is a range of runs that may
    duplicate those `shift` words later in `source_doc`, and needs words from both documents. A
    request without a source is a range of runs whose signatures all occur in other documents.
    """
    aligned = (
        shared_windows.where("source.doc < doc")
        .withColumn("shift", expr("source.centre - centre"))
        .selectExpr(
            "doc",
            "source.doc AS source_doc",
            "shift",
            "greatest(first, source.first - shift) AS first",
            "least(last, source.last - shift) AS last",
        )
        .where("first <= last")
    )
    margin = settings.min_words // 2
    sides = "array(struct(doc AS holder, 0 AS moved), struct(source_doc AS holder, shift AS moved))"
    candidates = (
        find_overlaps(aligned, ["doc", "source_doc", "shift"], settings.min_agreeing)
        .selectExpr("*", f"inline({sides})")
        .selectExpr(
            "doc",
            "source_doc",
            "shift",
            "first",
            "holder",
            f"greatest(first + moved - {margin}, 0) AS start",
            f"last + moved + {settings.min_words + margin} AS end",
        )
    )
    exact_candidates = find_overlaps(
        shared_windows, ["doc"], settings.hash_functions
    ).selectExpr(
        "doc",
        "first",
        "doc AS holder",
        "first AS start",
        f"last + {settings.min_words} AS end",
    )
    return candidates.unionByName(exact_candidates, allowMissingColumns=True)


def _fetch_words(requests: DataFrame, texts: DataFrame) -> DataFrame:
    @arrow_udf("array<int>")
    def hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_batch_slices(batch):
                hashes = [
                    cw.word_hashes(text).view(np.int32)
                    for text in batch[rows].to_pylist()
                ]
                yield _to_list_array(hashes)

    hashed = texts.select(
        col("doc").alias("holder"),
        xxhash64("text").alias("text_hash"),
        hash_words("text").alias("words"),
    )
    return salted_join(requests, hashed, ["holder"], struct("doc", "first")).withColumn(
        "words", expr("slice(words, start + 1, end - start)")
    )


def _find_exact_duplicates(
    results: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    def explode_runs(df: DataFrame) -> DataFrame:
        pairs = "inline(arrays_zip(open_starts, open_hashes)) AS (first, signature)"
        return df.selectExpr("doc", "text_hash", pairs)

    duplicate_runs = (
        _with_source_doc(
            explode_runs(results), explode_runs(results.sample(HOT_KEY_SAMPLE, seed=0))
        )
        .where("source.doc < doc")
        .selectExpr(
            "*", "source.doc AS source_doc", f"first + {settings.min_words - 1} AS last"
        )
    )
    return find_overlaps(
        duplicate_runs, ["doc", "text_hash", "source_doc"], 1
    ).selectExpr(
        "doc",
        "text_hash",
        "first AS start",
        "last + 1 AS end",
        "source_doc",
        "1D AS similarity",
    )


def _find_additional_duplicates(
    shared_windows: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    settings: SubstringDedupConfig,
) -> DataFrame:
    """Find additional passages by comparing against every earlier occurrence of a signature.

    A skewed family is split into buckets (`lane`), and each pair of buckets is compared in its own
    `cell`. This covers every pair of spans without any task having to load the whole family.
    """
    passages_by_doc = passages.groupBy("doc").agg(
        expr("collect_set(struct(text_hash, start, end)) AS found")
    )
    requests = stage(
        _build_family_spans(shared_windows, settings)
        .join(passages_by_doc.hint("merge"), "doc", "left")
        .withColumn(
            "found", expr("filter(found, it -> it.start < end AND it.end > start)")
        ),
        "families",
    )
    hot_keys = estimate_hot_keys(requests.sample(HOT_KEY_SAMPLE, seed=0), ["family"])
    cells = (
        with_shard(
            _fetch_words(requests, texts), ["family"], hot_keys, struct("doc", "start")
        )
        .withColumn("lanes", ceil(sqrt("_shards")))
        .selectExpr(
            "*", "_shard % lanes AS lane", "explode(sequence(0L, lanes - 1)) AS other"
        )
        .withColumn("cell", expr("least(lane, other) * lanes + greatest(lane, other)"))
        .select("family", "cell", "doc", "text_hash", "start", "found", "words")
        .repartition("family", "cell")
        .sortWithinPartitions("family", "cell", "doc", "text_hash", "start")
    )
    search = partial(_search_cells, settings=settings)
    return cells.mapInArrow(search, from_arrow_schema(_DUPLICATES_SCHEMA)).distinct()


def _build_family_spans(
    shared_windows: DataFrame, settings: SubstringDedupConfig
) -> DataFrame:
    """Return the word ranges around each document's shared windows, per signature `family`.

    A family is the set of signatures that first occur in the same document. Grouping by family
    shuffles a span once per family instead of once per signature. Ranges are merged regardless of
    shift, then padded by the longest edit that a passage of their length can contain.
    """
    if settings.min_agreeing > 1:
        doc_window = Window.partitionBy("doc").orderBy("first")
        prev_max_last = F.max("last").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        has_overlap = (prev_max_last >= col("first")) | (
            lead("first").over(doc_window) <= col("last")
        )
        shared_windows = shared_windows.withColumn("seconded", has_overlap).where(
            "seconded"
        )
    margin = settings.min_words // 2
    word_ranges = shared_windows.selectExpr(
        "doc",
        "source.doc AS family",
        f"first - {margin} AS first",
        f"last + {settings.min_words - 1 + margin} AS last",
    )
    max_edit = f"ceil((last + 1 - first) * {1 / settings.similarity - 1}D)"
    padded = find_overlaps(word_ranges, ["doc", "family"], 1).selectExpr(
        "doc",
        "family",
        f"int(first - {max_edit}) AS first",
        f"int(last + {max_edit}) AS last",
    )
    return find_overlaps(padded, ["doc", "family"], 1).selectExpr(
        "doc",
        "family",
        "first",
        "doc AS holder",
        "greatest(first, 0) AS start",
        "last + 1 AS end",
    )


def _to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def _compute_windows(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            words = [cw.word_hashes(text) for text in batch["text"][rows].to_pylist()]
            offsets = lengths_to_offsets([len(text) for text in words])
            shingles = cw.shingle_hashes(np.concatenate(words), settings.shingle_words)
            doc_indices = np.repeat(np.arange(len(words)), np.diff(offsets))[
                : len(shingles)
            ]
            positions = (np.arange(len(shingles)) - offsets[doc_indices]).astype(
                np.uint64
            )
            spans = offsets[:-1], offsets[1:] - settings.shingle_words + 1
            for seed in range(settings.hash_functions):
                hashes = cw.rehash(shingles, seed)
                windows = cw.compact_windows(
                    hashes, positions, *spans, settings.min_shingles
                )
                centres = windows[0]
                columns = [
                    hashes[centres].view(np.int64),
                    batch["doc"][rows].take(doc_indices[centres]),
                ]
                columns += [positions[indices].astype(np.int32) for indices in windows]
                yield pa.record_batch(
                    columns, ["signature", "doc", "centre", "first", "last"]
                )


def _with_shingles(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupConfig
) -> Iterator[dict]:
    width = settings.shingle_words
    for chunk in (
        batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)
    ):
        words = chunk["words"]
        shingles = cw.shingle_hashes(words.flatten().to_numpy().view(np.uint32), width)
        offsets = lengths_to_offsets(words.value_lengths().to_numpy()).tolist()
        for row, start, end in zip(
            chunk.drop_columns("words").to_pylist(), offsets, offsets[1:]
        ):
            yield row | {"shingles": shingles[start : max(start, end - width + 1)]}


def _verify_batches(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    results = (
        (doc, *result)
        for doc, requests in groupby(
            _with_shingles(batches, settings), itemgetter("doc")
        )
        for result in _verify_document(requests, settings)
    )
    for chunk in batched(results, 256):
        docs, text_hashes, passages, unresolved_starts, unresolved_hashes = zip(*chunk)
        yield pa.record_batch(
            {
                "doc": pa.array(docs, pa.int64()),
                "text_hash": pa.array(text_hashes, pa.int64()),
                "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
                "open_starts": _to_list_array(unresolved_starts),
                "open_hashes": _to_list_array(unresolved_hashes),
            }
        )


def _verify_document(
    requests: Iterable[dict], settings: SubstringDedupConfig
) -> Iterator[tuple]:
    """Yield the verified passages and unresolved candidate runs for each text with this id."""
    candidate_key = itemgetter("source_doc", "shift", "first")
    targets = defaultdict(dict)
    sources = defaultdict(dict)
    for request in requests:
        if request["holder"] == request["doc"]:
            targets[request["text_hash"]][candidate_key(request)] = request
        else:
            sources[candidate_key(request)][request["text_hash"]] = request

    for text_hash, spans in targets.items():
        passages = {
            passage
            for key, span in spans.items()
            for source in sources[key].values()
            for passage in _compare_spans(span, source, settings)
        }
        exact_candidates = [
            span for span in spans.values() if span["source_doc"] is None
        ]
        yield text_hash, sorted(passages), *_find_unresolved_runs(
            exact_candidates, sorted(passages), settings
        )


def _compare_spans(
    target: dict, source: dict, settings: SubstringDedupConfig
) -> Iterator[tuple[int, int, int, float]]:
    offset = target["start"]
    extra_words = settings.shingle_words - 1
    for start, end, similarity in cw.find_similar_spans(
        target["shingles"],
        source["shingles"],
        offset + target["shift"] - source["start"],
        settings.min_shingles,
        settings.similarity,
    ):
        yield offset + start, offset + end + extra_words, target[
            "source_doc"
        ], similarity


def _find_unresolved_runs(
    candidates: Sequence[dict],
    passages: Sequence[tuple],
    settings: SubstringDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and hashes of candidate runs not contained in any of the sorted passages."""
    hashes = [
        cw.run_hashes(span["shingles"], settings.min_shingles) for span in candidates
    ]
    starts = [
        span["start"] + np.arange(len(runs)) for span, runs in zip(candidates, hashes)
    ]
    starts = np.concatenate([np.empty(0, np.int64), *starts])
    hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
    max_ends = np.maximum.accumulate([0, *[passage[1] for passage in passages]])
    n_started = np.searchsorted(
        [passage[0] for passage in passages], starts, side="right"
    )
    uncovered = starts + settings.min_words > max_ends[n_started]
    return starts[uncovered].astype(np.int32), hashes[uncovered].view(np.int64)


def _search_cells(
    batches: Iterator[pa.RecordBatch], settings: SubstringDedupConfig
) -> Iterator[pa.RecordBatch]:
    cells = groupby(_with_shingles(batches, settings), itemgetter("family", "cell"))
    duplicates = (
        row for _, cell in cells for row in _search_cell(list(cell), settings)
    )
    for chunk in batched(duplicates, 4096):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_DUPLICATES_SCHEMA)


def _search_cell(
    spans: Sequence[dict], settings: SubstringDedupConfig
) -> Iterator[tuple]:
    """Yield new passages from spans sorted by id. Among identical spans, the first is the source."""
    unique_spans = {}
    for span in spans:
        unique_spans.setdefault(span["shingles"].tobytes(), span)
    sources = list(unique_spans.values())
    index = cw.ShingleIndex([source["shingles"] for source in sources])
    for target in spans:
        n_earlier = bisect_left(sources, target["doc"], key=itemgetter("doc"))
        if n_earlier and len(target["shingles"]) >= settings.min_shingles:
            for passage in _find_new_passages(
                target, sources, index, n_earlier, settings
            ):
                yield target["doc"], target["text_hash"], *passage


def _find_new_passages(
    target: dict,
    sources: Sequence[dict],
    index: cw.ShingleIndex,
    n_earlier: int,
    settings: SubstringDedupConfig,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield matches against the first `n_earlier` sources that each cover at least one new word."""
    shingles = target["shingles"]
    offset = target["start"]
    width = settings.min_shingles
    threshold = settings.similarity
    min_matches = int(threshold * width)
    seen_earlier = index.first_holders(shingles) < n_earlier
    if np.count_nonzero(seen_earlier) < min_matches:
        return
    uncovered = np.ones(len(shingles) + settings.shingle_words - 1, bool)
    for passage in target["found"] or ():
        if passage["text_hash"] == target["text_hash"]:
            uncovered[max(passage["start"] - offset, 0) : passage["end"] - offset] = (
                False
            )
    if not uncovered.any():
        return
    is_first_occurrence = np.zeros(len(shingles), bool)
    is_first_occurrence[np.unique(shingles, return_index=True)[1]] = True

    def may_add_passage(
        matched: np.ndarray, positions: np.ndarray | None = None
    ) -> np.ndarray:
        has_uncovered_word = np.convolve(
            uncovered, np.ones(settings.shingle_words, bool), "valid"
        )
        return cw.may_repeat(
            matched,
            has_uncovered_word,
            is_first_occurrence,
            width,
            threshold,
            positions,
        )

    if not may_add_passage(seen_earlier):
        return
    for source_indices, positions in index.holders(shingles, n_earlier, min_matches):
        matched = positions[..., 0] >= 0
        rows = np.flatnonzero(may_add_passage(matched, positions))
        while len(rows):
            source = sources[source_indices[rows[0]]]
            rows = rows[1:]
            shift = (
                source["start"]
                - offset
                + cw.estimate_shift(shingles, source["shingles"])
            )
            candidate = target | {"source_doc": source["doc"], "shift": shift}
            for start, end, *match_info in _compare_spans(candidate, source, settings):
                if uncovered[start - offset : end - offset].any():
                    uncovered[start - offset : end - offset] = False
                    yield start, end, *match_info
                    if not may_add_passage(seen_earlier):
                        return
                    rows = rows[may_add_passage(matched[rows], positions[rows])]
