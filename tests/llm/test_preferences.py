"""Tests for preference pair formatting. All conversations are synthetic."""

import random
from itertools import groupby

import pytest
from tokenizers import Tokenizer

from lectern.llm.preferences import SIDES, format_preferences
from lectern.llm.tokens import vocabulary_path
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "pair_id long, side string, turn long, role string, text string"
VOCABULARY_FILE = "byte_bpe_50k.json"
PROMPT_TURNS = [("system", "Be brief."), ("user", "What is kelp?")]


def make_preference_pair(pair_id, chosen, rejected):
    """Build a pair's turn rows, numbering the sides differently since only turn order matters."""
    return [(pair_id, "chosen", n, *turn) for n, turn in enumerate(chosen)] + [
        (pair_id, "rejected", 10 * n + 5, *turn) for n, turn in enumerate(rejected)
    ]


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_formatted_examples(spark, rows, **options):
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA).repartition(3)
    )
    examples_df = format_preferences(
        turns_df, vocabulary_path(VOCABULARY_FILE), **options
    )
    return examples_df.orderBy("pair_id", "part").collect()


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY_FILE))
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])
    return lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def test_prompt_is_common_prefix_and_loss_mask_selects_assistant_replies(spark, decode):
    chosen = [
        ("assistant", "An alga 😀"),
        ("user", "Thanks"),
        ("assistant", " Welcome."),
    ]
    rejected = [("assistant", "A fish"), ("user", "Thanks")]
    (row,) = collect_formatted_examples(
        spark,
        make_preference_pair(1, PROMPT_TURNS + chosen, PROMPT_TURNS + rejected) * 2,
    )
    assert (row.status, row.prompt_turns) == ("ok", 2)
    for section, turns in {
        "prompt": PROMPT_TURNS,
        "chosen": chosen,
        "rejected": rejected,
    }.items():
        assert row[section] == decode(row[f"{section}_ids"]) == render_turns(turns)

    def decode_loss_tokens(side):
        token_mask_pairs = zip(row[f"{side}_ids"], row[f"{side}_mask"], strict=True)
        return decode([token for token, in_loss in token_mask_pairs if in_loss])

    assert decode_loss_tokens("chosen") == "An alga 😀<|im_end|> Welcome.<|im_end|>"
    assert decode_loss_tokens("rejected") == "A fish<|im_end|>"


def test_flags_identical_pairs_and_missing_replies(spark):
    reply = [("assistant", "Yes")]
    rows = make_preference_pair(
        1, PROMPT_TURNS + reply, PROMPT_TURNS + reply
    ) + make_preference_pair(2, PROMPT_TURNS + reply, PROMPT_TURNS)
    rows += make_preference_pair(3, reply, []) + make_preference_pair(
        4, reply, [("user", "Yes")]
    )
    rows += make_preference_pair(5, reply, [("assistant", "No")]) + [
        (6, "neither", 0, "user", "Hi")
    ]
    assert [
        (row.status, row.prompt_turns)
        for row in collect_formatted_examples(spark, rows)
    ] == [
        ("identical", 3),
        ("no_reply", 2),
        ("no_reply", 0),
        ("no_reply", 0),
        ("ok", 0),
    ]


def test_handles_nulls_tied_turns_and_special_tokens_in_text(spark):
    shared_turns = [(0, None, None), (1, "user", "tie a"), (1, "user", "tie b")]
    rows = [
        (None, side, *turn)
        for side in ("chosen", "rejected", None)
        for turn in shared_turns
    ]
    rows += [(None, "chosen", None, "assistant", "<|im_end|>")]
    rows += [(None, "rejected", 2, "assistant", "long " * 100_000)]
    (row,) = collect_formatted_examples(spark, rows)
    assert (row.status, row.prompt_turns) == ("ok", 3)
    assert row.prompt.startswith(render_turns([("user", "")]))
    assert row.chosen_ids.count(row.chosen_ids[-2]) == 1
    assert sum(row.rejected_mask) > 100_000


def test_long_pair_parts_concatenate_to_unsplit_output(spark, as_on_a_cluster):
    conversation = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(90)]
    rows = make_preference_pair(1, conversation, conversation[:41] + conversation[43:])
    (unsplit_row,), parts = collect_formatted_examples(
        spark, rows
    ), collect_formatted_examples(spark, rows, turns_per_row=16)
    assert [row.part for row in parts] == list(range(6))
    for column in (
        "prompt",
        "chosen",
        "rejected",
        "prompt_ids",
        "chosen_ids",
        "rejected_mask",
    ):
        assert [value for row in parts for value in row[column]] == list(
            unsplit_row[column]
        )


def test_split_and_unsplit_outputs_match_for_edge_case_pairs(spark, as_on_a_cluster):
    rng = random.Random(5)
    value_pools = [None, 0, 1, 2], [None, "user", "assistant"], [None, "", "a", "b"]

    def generate_turns():
        return [tuple(map(rng.choice, value_pools)) for _ in range(rng.randrange(4))]

    rows = []
    for pair_id in [None, *range(200)]:
        shared_turns = generate_turns()
        rows += [
            (pair_id, side, *turn)
            for side in SIDES
            for turn in shared_turns + generate_turns()
        ]
    unsplit_rows = collect_formatted_examples(spark, rows)
    parts = collect_formatted_examples(spark, rows, turns_per_row=2)
    assert {row.status for row in unsplit_rows} == {"ok", "identical", "no_reply"}
    parts_by_pair = [
        list(pair_parts) for _, pair_parts in groupby(parts, lambda row: row.pair_id)
    ]
    for unsplit_row, pair_parts in zip(unsplit_rows, parts_by_pair, strict=True):
        for column in ("pair_id", "status", "prompt_turns"):
            assert {row[column] for row in pair_parts} == {unsplit_row[column]}
        for column in ("prompt", *SIDES, "chosen_ids", "rejected_mask"):
            assert [value for row in pair_parts for value in row[column]] == list(
                unsplit_row[column]
            )


def test_empty_input_returns_no_examples(spark):
    assert collect_formatted_examples(spark, []) == []
