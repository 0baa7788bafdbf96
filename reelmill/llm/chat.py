"""Format the best paths through reply trees as ChatML conversations with a loss mask.

Each turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent marker
injection, text is escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes.
Roles are URL-encoded. ``parse_turns`` reverses both.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.folders import materialize
from reelmill.functions.expressions import bind_once, build_aliased_columns
from reelmill.llm.corpus import sanitized_text
from reelmill.llm.reply_trees import select_best_paths
from reelmill.operators.joins import lookup_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 1_000


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each reply tree, one conversation per path.

    ``messages`` has ``conv_id, message_id, parent_id, score, role, text``; other columns are ignored. See
    ``select_best_paths`` for path ranking and the handling of null or duplicate ids. Remaining ties between message
    versions are broken by the smallest role and text. A null role or text is treated as empty, text is never truncated,
    and empty input returns an empty DataFrame.

    Returns ``conv_id, branch, part, parts, score, formatted, loss_spans``. Each conversation is one row unless it
    exceeds ``turns_per_part`` turns, in which case it is split into ``parts`` consecutive rows, numbered from 0, so no
    task holds all of it. Each ``trained_role`` turn has one span covering its text: ``start, end`` in code points and
    ``start_byte, end_byte`` in UTF-8 bytes. Offsets are relative to the row and end-exclusive.

    Text in trees of at most ``turns_per_part`` rows is shuffled once, by conversation. Text in larger trees is shuffled
    by message and then by part.
    """
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
        "role"
    )
    message = F.struct("parent_id", "score", role, sanitized_text()).alias("message")
    path_position = F.struct("branch", "score", "length", "depth").alias("place")
    positions_df = select_best_paths(messages, branches).select(
        "conv_id", "message_id", path_position
    )
    contents_df = messages.select("conv_id", "message_id", message)
    large_tree_counts = materialize(
        messages.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )

    def format_small_trees(df: DataFrame) -> DataFrame:
        # Making ``parts`` a literal lets Catalyst prune these trees when a query selects only multipart conversations.
        return _format_paths(
            df.repartition("conv_id"), trained_role, turns_per_part
        ).withColumn("parts", F.expr("1L"))

    if large_tree_counts.isEmpty():
        return format_small_trees(
            contents_df.unionByName(positions_df, allowMissingColumns=True)
        )
    combined_df = contents_df.unionByName(
        materialize(positions_df), allowMissingColumns=True
    )
    small_trees_df, large_trees_df = (
        lookup_join(
            combined_df,
            large_tree_counts,
            "conv_id",
            how,
            match_nulls=True,
            key_counts=large_tree_counts,
        )
        for how in ("anti", "semi")
    )
    return format_small_trees(small_trees_df).union(
        _format_paths(large_trees_df, trained_role, turns_per_part)
    )


def _format_paths(df: DataFrame, trained_role: str, turns_per_part: int) -> DataFrame:
    """Format rows that hold either a ``message`` version or its position (``place``) on a selected path."""
    turn_cols = {
        "trained": F.col("message.role") == trained_role,
        "head": F.concat(F.lit(TURN_START), F.url_encode("message.role"), F.lit("\n")),
        "body": escape(F.col("message.text")),
    }
    part_exprs = {
        "part": f"depth DIV {turns_per_part}",
        "parts": f"(length - 1) DIV {turns_per_part} + 1",
    }
    # Unlike a join, an aggregation can reuse a partitioning on a subset of its keys.
    turns_df = (
        df.groupBy("conv_id", "message_id")
        .agg(F.min("message").alias("message"), F.collect_list("place").alias("places"))
        .withColumns(turn_cols)
        .select("conv_id", *turn_cols, F.inline("places"))
        .select("*", *build_aliased_columns(part_exprs))
    )
    key_cols = ["conv_id", "branch", "part"]
    suffix = TURN_END + "\n"
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_cols = []
    for length_fn, unit in ((F.length, ""), (F.octet_length, "_byte")):
        end = F.sum(length_fn("head") + length_fn("body") + len(suffix)).over(
            running_window
        ) - len(suffix)
        span_cols += [
            (end - length_fn("body")).alias(f"start{unit}"),
            end.alias(f"end{unit}"),
        ]
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct("depth", F.concat("head", "body", F.lit(suffix)).alias("turn"))
        )
    )
    return (
        turns_df.withColumn("span", F.when(F.col("trained"), F.struct(*span_cols)))
        .groupBy(*key_cols)
        .agg(
            F.max("parts").alias("parts"),
            F.max("score").alias("score"),
            F.array_join(sorted_turns["turn"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}\n"

    def parse_turn(turn: Column) -> Column:
        role = F.url_decode(F.substring_index(turn, "\n", 1))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("text"),
        )

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 1), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            F.substr(
                data, span["start_byte"] + 1, span["end_byte"] - span["start_byte"]
            ).cast("string")
        )

    span_texts = bind_once(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )
    return F.array_join(span_texts, "")
