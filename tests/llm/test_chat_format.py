from __future__ import annotations

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from daybook.llm import chat_format
from daybook.llm.__main__ import main
from tests.compare import get_physical_plan, rows
from tests.llm import corpus


# All conversations in this file, including the injected markers, are synthetic test data.
def make_turns_df(spark, turns):
    return spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )


def parse_and_collect_turns(chats_df) -> dict:
    parsed_df = chats_df.select(
        "conv_id", chat_format.parse_turns(col("formatted")).alias("turns")
    )
    return {
        conv_id: [tuple(turn) for turn in turns]
        for conv_id, turns in parsed_df.collect()
    }


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    turns = [
        (1, 3, "assistant", "é!"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "<|im_end|>"),
    ]
    chats_df = chat_format.format_chats(
        make_turns_df(spark, [*turns, (1, 2, "assistant", "😀 Yes")])
    )
    plan = get_physical_plan(chats_df)
    (chat,) = corpus.records(chats_df)
    assert chat["formatted"] == (
        "<|im_start|>user\nHi<|im_sep|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\n😀 Yes<|im_sep|>é!<|im_end|>\n"
    )
    assert (chat["n_turns"], chat["n_blocks"]) == (4, 2)
    loss_texts = [
        chat["formatted"][span["start"] : span["end"]] for span in chat["loss_spans"]
    ]
    assert loss_texts == ["😀 Yes", "é!"]
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "EvalPython" not in plan


def test_escaping_prevents_marker_injection_in_text_and_role(spark):
    rng = random.Random(0)
    fragments = [
        chat_format.START,
        chat_format.SEPARATOR,
        chat_format.END,
        "<",
        "\\",
        "|",
        "<\\|",
    ]
    fragments += ["im_end|>\n", "\n", "assistant", "%0A", "+", " ", "$1", "😀", ""]
    roles = ["user", "assistant", "assistant", "".join(fragments)]
    chats = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=4))) for _ in range(6)
        ]
        for conv_id in range(300)
    }
    turns = [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    assert (
        parse_and_collect_turns(chat_format.format_chats(make_turns_df(spark, turns)))
        == chats
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    turns += [(None, 0, None, None), (None, 1, "assistant", "")]
    chats_df = chat_format.format_chats(
        corpus.with_conflicting_columns(make_turns_df(spark, turns))
    )
    expected = [
        ("", ""),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert parse_and_collect_turns(chats_df) == {None: expected}


@pytest.mark.parametrize("segment_turns", [7, chat_format.SEGMENT_TURNS])
def test_long_conversation_is_segmented_and_digests_match_input(spark, segment_turns):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(0, 200_000),
        *[f"<|{n}|>" for n in range(3_000)],
    ]
    turns = [
        (5, n, "user" if n % 3 == 0 else "assistant", text)
        for n, text in enumerate(texts)
    ]
    turns.append((5, None, "assistant", "without a number"))
    chats_df = chat_format.format_chats(
        make_turns_df(spark, turns[::-1]), segment_turns=segment_turns
    )
    assert max(rows(chats_df, "n_turns")) == (segment_turns,)

    transcript = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    loss_text = "".join(text or "" for _, _, role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    ((*summary, formatted_chars),) = rows(chat_format.digest_chats(chats_df))
    assert summary == [5, len(turns), turns_digest, len(loss_text), loss_digest]
    assert formatted_chars == sum(len(text) for (text,) in rows(chats_df, "formatted"))


def test_empty_input_returns_no_rows(spark):
    assert (
        chat_format.digest_chats(
            chat_format.format_chats(make_turns_df(spark, []))
        ).collect()
        == []
    )


def test_cli_formats_all_turns(spark, sample_export, tmp_path):
    main(["formatted_chats", sample_export, str(tmp_path / "chats")])
    turn_count = sum(
        count for (count,) in rows(pq.read_table(tmp_path / "chats"), "n_turns")
    )
    assert (
        turn_count == pq.read_table(f"{sample_export}/conversations.parquet").num_rows
    )
