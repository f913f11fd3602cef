"""Near-duplicate detection with SimHash, using multi-index hashing for exact Hamming search.

Fingerprints are split into enough segments that any two within the maximum distance must differ by
at most one bit in some segment (Norouzi, Punjani and Fleet, 2012). Each segment is the key of a
hash table. A fingerprint probes each table with the Hamming ball around its own segment, and the
resulting candidates are verified using the full Hamming distance.

Three measures bound the work on skewed data. Fingerprints are deduplicated first, so duplicates add
no search cost. Oversized buckets are recursively indexed on their remaining bits instead of being
scanned. Each task reduces its verified edges to a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from daybook.llm.batches import spanning_edges
from daybook.llm.frames import (
    wrap_in_struct,
    nulls_last_sort_key,
    release,
    row_key,
    stage,
    text_or_empty,
)
from daybook.operators.components import connected_components
from daybook.operators.joins import find_hot_keys, salted_join
from daybook.runtime import pin, run_with_metrics

BITS = 64
HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their fingerprints differ by at most `max_distance` bits.

    `bucket_size` caps the number of fingerprints compared per probe. It does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    bucket_size: int = 4096

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.bucket_size < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError(f"impossible settings: {self}")


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle is joined with spaces,
    hashed with XXH64 and weighted by its frequency. A text with fewer than `shingle_words` words
    forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row of `docs`.

    Each group is a connected component of the near-duplicate graph, identified by its lowest id.
    Null texts and texts without words share fingerprint 0 and therefore a component. Long texts are
    not truncated. Duplicate rows are each counted and returned. Rows with a null id are matched
    normally, but `component_id` is null only if all ids in the component are null. Other columns
    are ignored. Empty input returns no rows.
    """
    fingerprints = _fingerprints(docs, settings, id_col, text_col)
    members, groups = _find_components(fingerprints, settings)
    components = groups.selectExpr(
        "component", "first.id AS component_id", "n_rows AS component_size"
    )
    component_lookup = salted_join(
        members.select("fingerprint", "component"),
        components,
        ["component"],
        "fingerprint",
        hot=find_hot_keys(groups, ["component"]),
    )
    hot_keys = find_hot_keys(members, ["fingerprint"])
    return salted_join(
        fingerprints, component_lookup, ["fingerprint"], "document", hot=hot_keys
    ).selectExpr(
        "document.id AS doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per component of `near_duplicate_groups`.

    The row with the lowest id is kept, with ties broken by hash. Other columns may have any
    name.
    """
    _, groups = _find_components(
        _fingerprints(docs, settings, id_col, text_col), settings
    )
    doc_window = Window.partitionBy("document").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        wrap_in_struct(docs, document=row_key(id_col, text_col))
        .withColumn("copy", row_number().over(doc_window))
        .filter("copy = 1")
    )
    representatives = groups.selectExpr("first.key AS document").hint("merge")
    return release(deduplicated.join(representatives, "document"))


def find_hamming_edges(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (`node`, `other`) edges spanning each near-duplicate component of distinct fingerprints.

    A bucket holds the fingerprints where `fingerprint & mask` equals its `key`. The search starts
    with a single bucket and repeatedly splits oversized ones. Each level adds bits to the mask, so
    the search terminates: with default settings, after at most three levels and usually after one.
    """
    bucket_cols = ["mask", "key"]
    probes = fingerprints.selectExpr("fingerprint", "0L AS flipped", "0L AS mask")
    oversized_masks, edges = [0], []
    while oversized_masks:
        index = _expand_segments(
            probes.filter("flipped = 0"), oversized_masks, settings
        )
        index = index.selectExpr("mask", "fingerprint & mask AS key", "fingerprint")
        probes = _expand_hamming_balls(
            _expand_segments(probes, oversized_masks, settings), settings
        )
        sizes = (
            index.groupBy(*bucket_cols)
            .count()
            .filter(col("count") > settings.bucket_size)
        )
        oversized, metrics = run_with_metrics(
            sizes.select(*bucket_cols), pin, masks="collect_set(mask)"
        )
        if oversized_masks := list(metrics["masks"]):
            index = salted_join(
                index, oversized, bucket_cols, "fingerprint", "left_anti"
            )
        buckets = index.groupBy(*bucket_cols).agg(
            collect_list("fingerprint").alias("members")
        )
        edges.append(
            _verify_candidates(
                salted_join(probes, buckets, bucket_cols, "fingerprint"), settings
            )
        )
        if oversized_masks:
            probes = stage(
                salted_join(probes, oversized, bucket_cols, "fingerprint"), "probes"
            )
    return stage(reduce(DataFrame.union, edges), "links")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    # Sum at most 255 hashes at a time so the one-byte counters (eight per uint64) cannot overflow.
    while digests := b"".join(islice(hashes, 255)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8))
        bit_counts += bits.view(np.uint64).reshape(-1, 8).sum(axis=0).view(np.uint8)
    majority = np.packbits(2 * bit_counts > len(words) - width + 1)
    return int.from_bytes(majority.tobytes(), "big", signed=True)


def _fingerprints(
    docs: DataFrame, settings: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    fingerprints = docs.select(
        nulls_last_sort_key(id_col, row_key(id_col, text_col).alias("key")).alias(
            "document"
        ),
        fingerprint(text_col, settings.shingle_words).alias("fingerprint"),
    )
    return stage(fingerprints, "fingerprints")


def _find_components(
    fingerprints: DataFrame, settings: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct fingerprints and the components, each with its `first` row and `n_rows`."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("n_rows")
        ),
        "distinct",
    )
    labels = connected_components(find_hamming_edges(distinct, settings))
    labels = labels.withColumnRenamed("node", "fingerprint").hint("merge")
    members = pin(
        distinct.join(labels, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("n_rows")
    )
    return members, pin(groups)


def _segment_count(settings: SimHashConfig) -> int:
    return settings.max_distance // 2 + 1


def _expand_segments(
    probes: DataFrame, masks: Sequence[int], settings: SimHashConfig
) -> DataFrame:
    """Emit one row per probe and segment of its unmasked bits, adding that segment to the mask."""

    def build_segments(mask: int) -> Column:
        free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
        segments = np.array_split(
            np.left_shift(1, free_bits), min(_segment_count(settings), len(free_bits))
        )
        return array(
            *[
                struct(
                    lit(mask | int(bits.sum())).cast("long").alias("mask"),
                    lit(bits.tolist()).cast("array<long>").alias("bits"),
                    lit(len(segments)).alias("n_segments"),
                )
                for bits in segments
            ]
        )

    mask_cases = [when(col("mask") == mask, build_segments(mask)) for mask in masks]
    return probes.select("fingerprint", "flipped", inline(coalesce(*mask_cases)))


def _expand_hamming_balls(probes: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Emit one row per probe and key in the Hamming ball around its segment.

    The radius is 1 if the probe's remaining distance budget is at least the segment count, else 0.
    To avoid finding a pair from both sides, a probe's first flip can only clear a bit.
    """
    can_flip = f"{settings.max_distance} - bit_count(flipped) >= n_segments"
    return (
        probes.selectExpr(
            "*", f"explode(if({can_flip}, bits || array(0L), array(0L))) AS flip"
        )
        .filter("flipped <> 0 OR fingerprint & flip = flip")
        .selectExpr("fingerprint", "flipped | flip AS flipped", "mask")
        .selectExpr("*", "(fingerprint ^ flipped) & mask AS key")
    )


def _verify_candidates(candidates: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Keep edges within `max_distance`, emitting mutual matches from the higher fingerprint only."""
    within_distance = f"bit_count(member ^ fingerprint) <= {settings.max_distance}"
    neighbors_expr = f"filter(members, member -> (flipped <> 0 OR member < fingerprint) AND {within_distance})"
    matched = candidates.selectExpr("fingerprint", f"{neighbors_expr} AS near").filter(
        "size(near) > 0"
    )
    return matched.mapInArrow(_spanning_forest, "node bigint, other bigint")


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbors = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbors.value_lengths().to_numpy()
        )
        nodes, others = spanning_edges(sources, neighbors.flatten().to_numpy())
        yield pa.record_batch({"node": nodes, "other": others})
