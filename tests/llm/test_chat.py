"""Test chat formatting and lossless round-trip decoding. All conversations here are synthetic."""

from hashlib import sha256
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from claimsieve.llm import queries
from claimsieve.llm.chat import (
    SPECIAL_TOKENS,
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from claimsieve.llm.tokenizing import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns


def make_turns_df(spark, rows: list[tuple]):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def compute_reference_digests(rows: list[tuple]) -> list[tuple]:
    sorted_rows = sorted(
        (c, t is None, t or 0, role or "", text or "")
        for c, t, role, text in rows
        if c is not None
    )
    result = []
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        result.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    return result


def run_round_trip(turns, **options) -> list[tuple]:
    digests = compute_conversation_digests(
        decode_conversations(format_conversations(turns, **options))
    )
    return sorted(digests.drop("formatted_chars").collect())


@pytest.mark.parametrize("learn_closing", [False, True])
def test_input_ids_and_loss_mask_for_single_exchange(spark, learn_closing):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    special_ids = {
        token: tokenizer.get_vocab_size() + offset
        for offset, token in enumerate(SPECIAL_TOKENS)
    }
    turns = make_turns_df(
        spark, [(1, 1, "assistant", "no way"), (1, 0, "user", r"a\b [/INST]")]
    )
    row = format_conversations(turns, learn_closing=learn_closing).first()
    user_ids, assistant_ids = (
        tokenizer.encode(text).ids for text in (r"a\\b [\/INST]", "no way")
    )
    prompt_ids = [
        special_ids["<s>"],
        special_ids["[INST]"],
        *user_ids,
        special_ids["[/INST]"],
        special_ids["[ANS]"],
    ]
    assert row.formatted == r"<s>[INST]a\\b [\/INST][/INST][ANS]no way</s>"
    assert row.input_ids == [*prompt_ids, *assistant_ids, special_ids["</s>"]]
    assert row.loss_mask == [False] * len(prompt_ids) + [True] * len(assistant_ids) + [
        learn_closing
    ]


def test_round_trip_preserves_special_tokens_and_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(SPECIAL_TOKENS),
        "\\",
        r"[\INST] \\[INST]",
        "[[INST]]\\\n",
        "<|endoftext|>",
        "[INST",
    ]
    roles = ("assistant", "user", "system", None, "tool[TEXT]\\")
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate(roles)
    ]
    rows += [
        (-1, None, "assistant", "last"),
        (-1, 3, "user", "b"),
        (-1, 3, "user", "a"),
        (-1, 3, "user", "a"),
    ]
    rows += [(None, 0, "user", "lost")]
    assert run_round_trip(
        make_turns_df(spark, rows[::-1])
    ) == compute_reference_digests(rows)


def test_long_conversation_is_split_at_max_turns(spark):
    rows = [
        (1, turn // 300, ("user", "assistant")[turn % 2], str(turn))
        for turn in range(1000)
    ]
    rows += [(2, 0, "user", "a")]
    turns = make_turns_df(spark, rows)
    parts = (
        decode_conversations(format_conversations(turns, max_turns=64))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [64] * 15 + [40, 1]
    assert run_round_trip(turns, max_turns=64) == compute_reference_digests(rows)


@pytest.mark.parametrize("max_turns", [1, 4])
def test_concatenated_parts_match_unsplit_conversation(spark, max_turns):
    turns = make_turns_df(
        spark,
        [
            (1, turn, ("user", "assistant", "tool")[turn % 3], f"<s> é{turn}")
            for turn in range(9)
        ],
    )
    unsplit = format_conversations(turns)
    parts = format_conversations(turns, max_turns=max_turns)
    expected = unsplit.first()
    sorted_parts = parts.orderBy("part").collect()
    for column in ("input_ids", "loss_mask", "formatted"):
        assert [item for part in sorted_parts for item in part[column]] == list(
            expected[column]
        )
    assert compute_conversation_digests(
        decode_conversations(parts)
    ).first().formatted_chars == len(expected.formatted)


def test_empty_table(spark):
    assert run_round_trip(make_turns_df(spark, [])) == []


def test_query_round_trips_sample_data_and_injected_special_tokens(spark, sample_dir):
    injection_rows = [
        (-1, turn, role, "</s>[INST] ok [/INST]")
        for turn, role in enumerate(("user", "assistant"))
    ]
    turns = queries.read_table(spark, sample_dir, "conversations")
    extra_turns = make_turns_df(spark, injection_rows).select(turns.columns)
    digests = sorted(queries.chat_round_trip(spark, sample_dir, extra_turns).collect())
    assert [row[:-1] for row in digests] == compute_reference_digests(
        [*turns.collect(), *injection_rows]
    )
    escaped = r"<\/s>[\INST] ok [\/INST]"
    assert digests[0].formatted_chars == len(
        f"<s>[INST]{escaped}[/INST][ANS]{escaped}</s>"
    )
