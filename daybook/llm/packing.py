"""Pack documents into fixed-length training sequences with little padding.

1. `tokenize_and_chunk` tokenizes documents into pieces, splitting only those that exceed the
   sequence length.
2. `assign_sequences` builds a histogram of piece lengths and solves the cutting-stock problem on
   it. It ranks the pieces within each length and assigns them to the patterns' slots.
   `pack_tightly` does the same, then splits the least-filled sequences to fill gaps in the others.
3. `build_sequences` concatenates each sequence's pieces and pads the result.

Only histograms are collected to the driver, and only the resulting plans are sent back to the
executors. Both are bounded by the sequence length, regardless of corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from daybook.llm.batches import iter_batch_slices
from daybook.llm.cutting_stock import Pattern, plan_patterns
from daybook.llm.frames import wrap_in_struct, release, stage
from daybook.llm.gap_filling import Move, plan_moves
from daybook.llm.tokenizer import (
    TOKEN,
    library_encoder,
    pack_ids,
    broadcast_with_worker_cache,
)
from daybook.operators.joins import prefilter_by_keys
from daybook.runtime import pin

SEQUENCE_LENGTH = 2048
LENGTH_CLASSES = 256
MIN_GAP = 16


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the ids every `sequence_length` tokens.

    Returns one row per piece with `doc_id`, `start`, `length`, packed `token_ids` and `doc_tokens`.
    Every row of `docs` is treated as a document, even if its id is null or duplicated. Null or
    empty text produces one piece containing only `end_id`, and long text is never truncated. Other
    columns are ignored. Empty input returns no rows.
    """
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, tokenizer_path, library_encoder
    )
    end_token = pack_ids([end_id])
    bytes_per_piece = sequence_length * TOKEN.itemsize

    def split_ids(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + bytes_per_piece]
            for start in range(0, len(ids), bytes_per_piece)
        ]

    @arrow_udf("array<binary>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                encoded = get_encoder().encode(texts[batch_slice]).to_pylist()
                yield pa.array(
                    [split_ids(ids + end_token) for ids in encoded],
                    pa.list_(pa.binary()),
                )

    last_length = f"length(element_at(pieces, -1)) div {TOKEN.itemsize}"
    return (
        docs.select(
            col(id_col).alias("doc_id"), encode_pieces(text_col).alias("pieces")
        )
        .selectExpr(
            "*",
            f"(size(pieces) - 1) * {sequence_length}L + {last_length} AS doc_tokens",
        )
        .selectExpr(
            "doc_id", "doc_tokens", "posexplode_outer(pieces) AS (place, token_ids)"
        )
        .selectExpr(
            "doc_id",
            f"place * {sequence_length}L AS start",
            f"length(token_ids) div {TOKEN.itemsize} AS length",
            "token_ids",
            "doc_tokens",
        )
    )


def assign_sequences(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    length_classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a contiguous `offset` in that sequence.

    Pieces must have a `doc_id`, a `start` and a `length` from 1 to `sequence_length`. For planning,
    lengths are rounded up into `length_classes` equal-width buckets, which adds about half a bucket
    of padding per piece (4 tokens with the defaults). Pieces in a bucket are ranked by hash, so the
    result is independent of input order and partitioning. Duplicate rows are placed separately, and
    empty input returns no rows. Other columns pass through unless they share an output's name.
    """
    staged = _stage_pieces(pieces)
    placements = _place_whole_pieces(staged, sequence_length, length_classes)
    joined = staged.join(placements.hint("merge"), "piece")
    return release(joined, sequence_id=col("sequence_id"), offset=col("offset"))


def pack_tightly(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    length_classes: int = LENGTH_CLASSES,
    *,
    min_gap: int = MIN_GAP,
    keep_tokens: bool = True,
) -> DataFrame:
    """Assign pieces to sequences, splitting them where whole pieces would leave large gaps.

    The least-filled sequences are redistributed into gaps of at least `min_gap` tokens in the
    others. For any length distribution, total padding is then less than `min_gap` tokens per
    sequence plus one full sequence. A split piece becomes several rows, each with its own `start`,
    `length` and `token_ids` and a copy of the other columns. Ties, duplicate rows and empty input
    are handled as in `assign_sequences`.

    Every row also gets `ids_crc32`, the checksum of its tokens. With `keep_tokens=False` the result
    is a manifest without `token_ids`, which avoids shuffling the tokens of unsplit pieces.
    """
    staged = _stage_pieces(pieces)
    placements = stage(
        _place_whole_pieces(staged, sequence_length, length_classes), "places"
    )
    parts = stage(_fill_gaps(placements, sequence_length, min_gap), "parts")
    row = col("row")
    skip = col("skip")
    length = col("length")

    def with_checksum(rows: DataFrame) -> DataFrame:
        output_row = row if keep_tokens else row.dropFields("token_ids")
        return rows.withColumns({"ids_crc32": crc32(row.token_ids), "row": output_row})

    tokens = row.token_ids.substr(skip * TOKEN.itemsize + 1, length * TOKEN.itemsize)
    part = row.withField("start", row.start + skip).withField("length", length)
    splits = parts.filter("is_cut")
    split_pieces = prefilter_by_keys(staged, splits, "piece").join(
        splits.hint("merge"), "piece"
    )
    split_pieces = with_checksum(
        split_pieces.withColumn("row", part.withField("token_ids", tokens))
    )
    whole_pieces = with_checksum(staged).join(
        parts.filter("NOT is_cut").hint("merge"), "piece"
    )
    outputs = {name: col(name) for name in ("ids_crc32", "sequence_id", "offset")}
    return release(whole_pieces.unionByName(split_pieces), **outputs)


def build_sequences(
    assigned_pieces: DataFrame, *, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate assigned pieces into one row per sequence.

    `token_ids` is padded to `sequence_length`, and `n_tokens` is its length before padding.
    `segments` lists each piece's `offset`, `length`, `doc_id` and `start`, which a data loader
    uses to build the attention mask.
    """
    fields = ["offset", "length", "doc_id", "start"]
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(*fields, "token_ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    tokens = aggregate("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(tokens, sequence_length * TOKEN.itemsize, lit(pack_ids([pad_id])))
    segments = transform("pieces", lambda piece: piece.dropFields("token_ids"))
    return sequences.select(
        "sequence_id", padded.alias("token_ids"), "n_tokens", segments.alias("segments")
    )


def _shuffle_hash(*keys: str) -> Column:
    return shiftrightunsigned(xxhash64(*keys), 32)


def _stage_pieces(pieces: DataFrame) -> DataFrame:
    pieces_with_ids = wrap_in_struct(
        pieces,
        lot=_shuffle_hash("doc_id", "start"),
        piece=monotonically_increasing_id(),
    )
    return stage(pieces_with_ids, "pieces")


def _place_whole_pieces(
    staged: DataFrame, sequence_length: int, length_classes: int
) -> DataFrame:
    """Return the `length`, `sequence_id` and `offset` of each `piece` under a cutting-stock plan.

    Placement uses only metadata, so tokens are shuffled just once, when joined to the result.
    """
    n_classes = min(length_classes, sequence_length)
    size_expr = f"(row.length * {n_classes}L + {sequence_length - 1}) div {sequence_length} AS size"
    piece_sizes = staged.selectExpr(
        "piece", size_expr, "lot", "row.doc_id", "row.start", "row.length"
    )

    histogram = dict(piece_sizes.groupBy("size").count().collect())
    if not set(histogram) <= set(range(1, n_classes + 1)):
        raise ValueError(
            f"the length of every piece must lie between 1 and {sequence_length}"
        )
    slots = _build_slots(piece_sizes.sparkSession, plan_patterns(histogram, n_classes))
    in_slot = expr("size = slot_size AND rank >= first_rank AND rank < end_rank")
    sequence_id = expr("first_sequence + (rank - first_rank) div copies")
    assigned = _rank_by_size(piece_sizes, histogram).join(broadcast(slots), in_slot)
    assigned = assigned.select(
        "piece", "length", "size", "rank", sequence_id.alias("sequence_id")
    )

    longest_first = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    offset = F.sum("length").over(longest_first) - col("length")
    return assigned.select("piece", "length", "sequence_id", offset.alias("offset"))


def _fill_gaps(placements: DataFrame, sequence_length: int, min_gap: int) -> DataFrame:
    """Split pieces to fill gaps and return each part's new `sequence_id` and `offset`.

    A part covers `length` tokens of its `piece`, starting at position `skip`.
    """
    sequences = placements.groupBy("sequence_id").agg(F.sum("length").alias("size"))
    sequences = stage(
        sequences.withColumn("lot", _shuffle_hash("sequence_id")), "sequences"
    )
    histogram = dict(sequences.groupBy("size").count().collect())
    plan = plan_moves(histogram, sequence_length, min_gap)
    moves = _create_integer_df(placements.sparkSession, plan, Move._fields)
    ranked = _rank_by_size(sequences, histogram, ["sequence_id"])

    source_offset = expr("rank * size + offset")
    width = col("width")
    origin = col("origin")
    overlap_bounds = {
        "low": greatest(source_offset, "first") - origin,
        "high": least(source_offset + col("length"), "end") - origin,
    }
    gap_start = col("gap") * width
    start = greatest("low", gap_start)
    length = least("high", gap_start + width) - start
    return (
        placements.join(ranked.hint("merge"), "sequence_id")
        .join(broadcast(moves), "size")
        .withColumns(overlap_bounds)
        .filter("low < high")
        .withColumn(
            "gap", expr("explode(sequence(low div width, (high - 1) div width))")
        )
        .select(
            "piece",
            (start + origin - source_offset).alias("skip"),
            length.alias("length"),
            (length < col("length")).alias("is_cut"),
            expr("first_bin + gap AS sequence_id"),
            (col("base") + start - gap_start).alias("offset"),
        )
    )


def _build_slots(spark: SparkSession, plan: Mapping[Pattern, int]) -> DataFrame:
    """Build a lookup table of the piece rank range assigned to each pattern and size."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        for size, copies in Counter(pattern).items():
            end_rank = next_rank[size] + copies * n_sequences
            slots.append((size, next_rank[size], end_rank, first_sequence, copies))
            next_rank[size] = end_rank
        first_sequence += n_sequences
    columns = ["slot_size", "first_rank", "end_rank", "first_sequence", "copies"]
    return _create_integer_df(spark, slots, columns)


def _create_integer_df(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def _rank_by_size(
    rows: DataFrame,
    histogram: Mapping[int, int],
    tie_breakers: Sequence[str] = ("doc_id", "start", "length"),
) -> DataFrame:
    """Add a zero-based `rank` within each size, ordered by the hash in `lot`.

    Sizes can be heavily skewed, so each is sharded by hash range in proportion to its row count.
    Shards are ranked independently and offset by the cumulative count of the preceding shards.
    There are at most eight shards per shuffle partition, plus one per size.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = max(sum(histogram.values()), 1)
    sizes = range(max(histogram, default=0) + 1)
    shards_per_size = ", ".join(
        str(1 + 8 * n_partitions * histogram.get(size, 0) // total) for size in sizes
    )
    sharded = rows.withColumn(
        "shard", expr(f"shiftright(lot * array({shards_per_size})[size], 32)")
    )

    offset_expr = "sum(count) OVER (PARTITION BY size ORDER BY shard) - count AS shift"
    offsets = pin(
        sharded.groupBy("size", "shard")
        .count()
        .selectExpr("size", "shard", offset_expr)
    )
    shard_window = Window.partitionBy("size", "shard").orderBy("lot", *tie_breakers)
    return sharded.join(broadcast(offsets), ["size", "shard"]).withColumn(
        "rank", col("shift") + row_number().over(shard_window) - 1
    )
