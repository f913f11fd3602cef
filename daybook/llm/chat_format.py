"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user
    First question<|im_sep|>and an afterthought<|im_end|>
    <|im_start|>assistant
    The answer<|im_end|>

Consecutive turns with the same role are merged into one block, delimited by a separator. Within a
text, `<` followed by zero or more backslashes and `|` is escaped with one extra backslash, so text
cannot inject a marker and `parse_turns` restores every text exactly. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from daybook.llm.frames import let, nulls_last_sort_key, text_or_empty
from daybook.operators.joins import broadcast_if_small, join_null_safe

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
SEGMENT_TURNS = 1024

_BLOCKS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def format_chats(
    turns_df: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` as chats, with a single shuffle.

    `turn` is a row's sequence number in its conversation. To avoid collecting an unbounded
    conversation in one task, each range of `segment_turns` turn numbers forms a self-contained
    `segment`; most conversations have only segment 0. Returns one row per `conv_id` and `segment`,
    with `n_turns`, `n_blocks`, the `formatted` text, and `loss_spans`: the `start` and `end`
    offsets, in code points, of each text whose role is in `loss_roles`.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Rows with a null `turn` come last, in a null segment. Ties on `turn` are broken by role and
    text, and duplicates are kept. Texts are never truncated. Other columns are ignored. Empty
    input returns no rows.
    """
    turn_struct = nulls_last_sort_key(
        "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    segment = floor(col("turn") / segment_turns).alias("segment")
    grouped_df = (
        turns_df.select("conv_id", segment, turn_struct.alias("turn"))
        .groupBy("conv_id", "segment")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .withColumn("blocks", _merge_same_roles(col("turns")))
    )
    return grouped_df.select(
        "conv_id",
        "segment",
        size("turns").cast("long").alias("n_turns"),
        size("blocks").cast("long").alias("n_blocks"),
        array_join(transform("blocks", _render_block), "").alias("formatted"),
        _loss_spans(col("blocks"), loss_roles).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted chat into an array of turns, each with its `role` and original `text`."""

    def parse_block(block: Column) -> Column:
        def build_turns(parts: Column) -> Column:
            role = url_decode(replace(parts[0], lit(START))).alias("role")
            texts = split(parts[1], re.escape(SEPARATOR))
            return transform(
                texts, lambda text: struct(role, unescape(text).alias("text"))
            )

        return let(split(block, "\n", 2), build_turns)

    blocks = array_remove(split(formatted, re.escape(END)), "")
    return flatten(transform(blocks, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the original texts covered by the loss mask, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def digest_chats(chats_df: DataFrame) -> DataFrame:
    """Compute reconciliation counts and checksums from formatted chats, one row per conversation.

    `n_turns` and `turns_sha256` cover each turn's role and text, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the text in the loss spans. All four can be reconciled
    against the same metrics computed from the source rows. Hashing is sequential, so conversations
    with multiple segments, and only those, are shuffled to bring their segments together.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    segment_struct = nulls_last_sort_key(
        "segment",
        array_join(lines, "").alias("turns"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias("loss"),
    )

    def summarize_segments(segments_df: DataFrame) -> DataFrame:
        return segments_df.withColumn("turns", parse_turns(formatted)).select(
            "conv_id",
            size("turns").alias("n_turns"),
            length(formatted).alias("formatted_chars"),
            array(segment_struct).alias("parts"),
        )

    segmented_ids_df = broadcast_if_small(
        chats_df.filter("NOT segment <=> 0").select("conv_id").distinct()
    )
    grouped_df = (
        summarize_segments(
            join_null_safe(chats_df, segmented_ids_df, ["conv_id"], "left_semi")
        )
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns"),
            F.sum("formatted_chars"),
            sort_array(flatten(collect_list("parts"))),
        )
    )
    conversations_df = summarize_segments(
        join_null_safe(chats_df, segmented_ids_df, ["conv_id"], "left_anti")
    ).union(grouped_df)
    loss_text = array_join("parts.loss", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _merge_same_roles(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        same_role = last_block.role == turn.role
        prev_blocks = when(same_role, F.slice(blocks, 1, size(blocks) - 1)).otherwise(
            blocks
        )
        texts = when(same_role, last_block.texts).otherwise(array())
        texts = array_append(texts, escape(turn.text))
        return concat(
            prev_blocks, array(struct(turn.role.alias("role"), texts.alias("texts")))
        )

    return aggregate(turns, array().cast(_BLOCKS_TYPE), append_turn)


def _render_header(block: Column) -> Column:
    return concat(lit(START), url_encode(block.role), lit("\n"))


def _render_block(block: Column) -> Column:
    return concat(_render_header(block), array_join(block.texts, SEPARATOR), lit(END))


def _loss_spans(blocks: Column, loss_roles: Sequence[str]) -> Column:
    """Compute the offsets of the `loss_roles` texts, mirroring the layout of `_render_block`."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def scan_block(chat_acc: Column, block: Column) -> Column:
        def scan_text(acc: Column, text: Column) -> Column:
            end = acc.at + length(text)
            span = array(struct(acc.at.alias("start"), end.alias("end")))
            spans = when(block.role.isin(*loss_roles), concat(acc.spans, span))
            return make_state(end + len(SEPARATOR), spans.otherwise(acc.spans))

        return aggregate(
            block.texts,
            make_state(chat_acc.at + length(_render_header(block)), chat_acc.spans),
            scan_text,
            lambda acc: make_state(acc.at - len(SEPARATOR) + len(END), acc.spans),
        )

    initial_state = make_state(lit(0).cast("long"), array().cast(_SPANS_TYPE))
    return aggregate(blocks, initial_state, scan_block, lambda acc: acc.spans)
