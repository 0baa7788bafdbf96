"""Tests for reply tree path selection and chat template formatting. All messages are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.llm import chat
from reelmill.llm.chat_audit import compute_conversation_digests
from reelmill.llm.reply_trees import select_best_paths, turns_to_messages
from tests.llm.brute_force import sha256
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    collect_tuples,
)

LINKS_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"
MESSAGES_SCHEMA = f"{LINKS_SCHEMA}, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def ranked_paths(links, branches):
    expected = []
    for conv_id in {link[0] for link in links}:
        nodes = {
            key: (parent, score)
            for conv, key, parent, score in links
            if conv == conv_id
        }
        paths = [
            [leaf] for leaf in nodes.keys() - {parent for parent, _ in nodes.values()}
        ]
        for path in paths:
            while nodes[path[0]][0] in nodes:
                path.insert(0, nodes[path[0]][0])
        scored = sorted(
            (-sum(nodes[key][1] or 0.0 for key in path), -len(path), path[-1], path)
            for path in paths
        )
        for branch, (neg_score, _, _, path) in enumerate(scored[:branches], 1):
            expected += [
                (conv_id, branch, -neg_score, len(path), depth, key)
                for depth, key in enumerate(path)
            ]
    return expected


def test_selects_best_paths_in_branching_deep_and_skewed_trees(spark, at_both_sizes):
    rng = random.Random(2)
    scores = [None, -1.0, 0.0, 1.0, 2.0]
    links = [
        (conv_id, key, rng.randint(-1, key - 1), rng.choice(scores))
        for conv_id in (None, 1, 2)
        for key in range(40)
    ]
    links += [(3, key, key - 1 if key else None, 1.0) for key in range(33)]
    links += [(4, key, 0 if key else None, float(key % 7)) for key in range(100)]
    messages = with_conflicting_columns(
        create_df(spark, links, LINKS_SCHEMA), "up", "length", "branch", "depth"
    )
    assert_rows_equal(select_best_paths(messages, branches=3), ranked_paths(links, 3))


def test_excludes_cycles_and_counts_duplicate_and_null_ids_once(spark):
    cyclic_links = [
        (1, 1, 2, 9.0),
        (1, 2, 3, 9.0),
        (1, 3, 1, 9.0),
        (1, 4, 3, 9.0),
        (1, 5, 5, 9.0),
    ]
    acyclic_links = [
        (1, 6, None, float("nan")),
        (1, 7, 6, 1.0),
        (1, 7, 6, 1.0),
        (1, 7, 6, 5.0),
        (1, None, 7, 1.0),
    ]
    paths = select_best_paths(
        create_df(spark, cyclic_links + acyclic_links, LINKS_SCHEMA), branches=9
    )
    assert_rows_equal(
        paths, [(1, 1, 2.0, 3, 0, 6), (1, 1, 2.0, 3, 1, 7), (1, 1, 2.0, 3, 2, None)]
    )
    with pytest.raises(ValueError):
        select_best_paths(paths, branches=0)


def test_formats_each_branch_with_its_own_loss_mask(spark):
    messages = [
        (1, 1, None, 0.0, "user", "Hé 🎬"),
        (1, 2, 1, 1.0, "assistant", "fine"),
        (1, 3, 1, 3.0, "assistant", "<|b"),
        (1, 4, 1, -1.0, "assistant", "poor"),
    ]
    best, second = (
        chat.format_conversations(
            create_df(spark, messages, MESSAGES_SCHEMA), branches=2
        )
        .orderBy("branch")
        .collect()
    )
    assert (
        best.formatted
        == "<|im_start|>user\nHé 🎬<|im_end|>\n<|im_start|>assistant\n<\\|b<|im_end|>\n"
    )
    [span] = second.loss_spans
    assert second.formatted[span.start : span.end] == "fine"
    assert second.formatted.encode()[span.start_byte : span.end_byte] == b"fine"


def test_edge_case_roles_and_texts_round_trip(spark):
    fragments = ["<", "|", "\\", "\n", chat.TURN_START, chat.TURN_END, "$1"]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 100_000,
        *map("".join, itertools.product(fragments, repeat=3)),
    ]
    roles = ["assistant", "user", "assistant", None, "a b+\n<|im_end|>%"]
    turns = [
        (index // 8, index, *turn)
        for index, turn in enumerate(zip(itertools.cycle(roles), texts))
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, turns, TURNS_SCHEMA), "block", "message_id", "score"
    )
    formatted = chat.format_conversations(
        with_conflicting_columns(turns_to_messages(turns_df), "head", "message")
    )
    text = F.col("formatted")
    parsed_df = formatted.select(
        "conv_id",
        text,
        chat.parse_turns(text),
        chat.extract_loss_text(text, F.col("loss_spans")),
    )
    actual = collect_tuples(parsed_df)
    assert len(actual) == turns[-1][0] + 1
    for conv_id, formatted_text, parsed_turns, loss_text in actual:
        expected_turns = [
            {"role": role or "", "text": text or ""}
            for conv, _, role, text in turns
            if conv == conv_id
        ]
        assert parsed_turns == expected_turns
        assert loss_text == "".join(
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        )
        assert (
            formatted_text.count(chat.TURN_START)
            == formatted_text.count(chat.TURN_END)
            == len(expected_turns)
        )


def test_keeps_duplicate_and_null_turns_in_deterministic_order(spark):
    turns = [
        (None, None, "user", "d"),
        (None, 5, "user", "b"),
        (None, 5, "assistant", "c"),
        *[(None, 2, "x", "a")] * 2,
    ]
    formatted = chat.format_conversations(
        turns_to_messages(create_df(spark, turns, TURNS_SCHEMA))
    )
    assert collect_tuples(
        formatted.select("conv_id", chat.parse_turns(F.col("formatted"))["text"])
    ) == [(None, list("aacbd"))]


def test_orders_consecutive_sparse_duplicate_and_extreme_turn_numbers(
    spark, at_both_sizes
):
    turn_numbers = {
        1: [0, 1, 2],
        2: [7, 8, 9],
        3: [0, 0, 2],
        4: [-1, 0, 1],
        5: [-(2**63), 5, 2**63 - 1],
        None: [1, 2, None],
    }
    turns = [
        (conv_id, turn, "user", text)
        for conv_id, numbers in turn_numbers.items()
        for turn, text in zip(numbers, "abc")
    ]
    formatted = chat.format_conversations(
        turns_to_messages(create_df(spark, turns[::-1], TURNS_SCHEMA))
    )
    texts = formatted.select("conv_id", chat.parse_turns(F.col("formatted"))["text"])
    assert_rows_equal(texts, [(conv_id, list("abc")) for conv_id in turn_numbers])


def test_branches_are_independent_of_part_size(spark, at_both_sizes):
    star_tree = [
        (None, key, 0 if key else None, float(key), "assistant", f"reply {key}")
        for key in range(9)
    ]
    messages = create_df(
        spark,
        [*star_tree, *star_tree[:3], (1, 0, None, 0.0, "user", "alone")],
        MESSAGES_SCHEMA,
    )
    expected = collect_tuples(
        compute_conversation_digests(chat.format_conversations(messages, branches=3))
    )
    assert len(expected) == 4
    assert_rows_equal(
        compute_conversation_digests(
            chat.format_conversations(messages, branches=3, turns_per_part=2)
        ),
        expected,
    )


def test_short_conversations_scan_text_once_without_shuffling_by_part(
    spark, tiny_tables
):
    conversations = spark.read.parquet(f"{tiny_tables}/conversations.parquet")
    plan = get_executed_plan(
        chat.format_conversations(turns_to_messages(conversations))
    ).splitlines()
    assert sum("FileScan" in node and "text#" in node for node in plan) == 1
    assert not any("Exchange" in node and "part#" in node for node in plan)


def test_skewed_conversation_is_split_into_parts_and_reassembled(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    turns = [
        (max(turn - 29, 0), turn, ["user", "assistant"][turn % 2], f"<|é {turn}")
        for turn in range(33)
    ]
    formatted = materialize(
        chat.format_conversations(
            turns_to_messages(create_df(spark, turns, TURNS_SCHEMA)), turns_per_part=7
        )
    )
    assert_rows_equal(
        formatted.filter("conv_id = 0").select("part", "parts"),
        [(part, 5) for part in range(5)],
    )
    expected = []
    for conv_id, conv_turns in itertools.groupby(turns, lambda turn: turn[0]):
        conv_turns = [turn[2:] for turn in conv_turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        formatted_length = len(transcript) + len(conv_turns) * len(
            chat.TURN_START + "\\" + chat.TURN_END
        )
        expected.append(
            (
                conv_id,
                1,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
                formatted_length,
            )
        )
    assert_rows_equal(compute_conversation_digests(formatted), expected)
