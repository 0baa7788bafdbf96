"""Extract root-to-leaf paths from reply trees using pointer jumping (binary lifting) with self-joins.

A tree of depth d needs log2(d) upward joins to compute each message's depth and path score, and as many downward joins
to expand the selected leaves into paths. Only ids and numbers are joined, and no tree is collected into a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelmill.folders import materialize
from reelmill.operators.joins import lookup_join
from reelmill.operators.numbering import number_rows
from reelmill.operators.sizing import will_be_broadcast

# Up to this rank, Spark pushes down the window group limit, so each task shuffles only its top branches per tree.
MAX_BRANCHES = 1_000


def turns_to_messages(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id, turn, role, text`` to messages, each with the previous turn as its parent.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role, then text.

    Consecutive turn numbers are reused as message ids, so only irregular conversations are sorted. If there are too
    many of those to broadcast, sorting all rows is cheaper than filtering for them.
    """
    turns = conversations.select(
        "conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")
    )
    if not isinstance(turns.schema["turn"].dataType, IntegralType):
        turns = _renumber_turns(turns)
    elif not (irregular := _find_irregular_conversations(turns)).isEmpty():
        if will_be_broadcast(irregular):
            valid, invalid = (
                lookup_join(turns, irregular, "conv_id", how, match_nulls=True)
                for how in ("anti", "semi")
            )
            turns = valid.unionByName(_renumber_turns(invalid))
        else:
            turns = _renumber_turns(turns)
    # The first turn may reference a parent that is not in its conversation, which is treated as having no parent.
    link_exprs = (
        "bigint(turn) AS message_id",
        "if(turn > 0, turn - 1L, NULL) AS parent_id",
        "0D AS score",
    )
    return turns.selectExpr("conv_id", *link_exprs, "role", "text")


def _find_irregular_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation with a null, negative, duplicate or missing turn number."""
    is_regular = "min(turn) >= 0 AND count(DISTINCT turn) = count(*) AND try_subtract(max(turn), min(turn)) < count(*)"
    flagged = turns.groupBy("conv_id").agg(F.expr(is_regular).alias("regular"))
    return materialize(flagged.filter("regular IS NOT TRUE").select("conv_id"))


def _renumber_turns(turns: DataFrame) -> DataFrame:
    # The input partition id is the last sort key, so range partitioning can split a heavily duplicated row.
    with_origin = turns.withColumn("origin", F.spark_partition_id())
    numbered = number_rows(
        with_origin, [F.asc_nulls_last(name) for name in with_origin.columns]
    )
    return numbered.withColumn("turn", F.col("position")).select(*turns.columns)


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return each conversation's top root-to-leaf paths as ``conv_id, branch, score, length, depth, message_id``.

    ``messages`` has ``conv_id, message_id, parent_id, score``; other columns are ignored. A path's score is the sum of
    its message scores, with null and NaN treated as 0. ``branch`` ranks paths from 1 by highest score, then greatest
    length, then smallest leaf id. ``depth`` is 0 at the root.

    A message whose parent is null or not in its conversation is a root. Null is a valid ``conv_id`` or ``message_id``.
    Messages are deduplicated by id, keeping the smallest ``(parent_id, score)``. Messages in a cycle and their
    descendants are excluded.
    """
    if not 1 <= branches <= MAX_BRANCHES:
        raise ValueError(f"branches must be from 1 to {MAX_BRANCHES}")
    score = F.coalesce(
        F.nanvl(F.col("link.score").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    edges = materialize(
        messages.groupBy("conv_id", "message_id")
        .agg(F.min(F.struct("parent_id", "score")).alias("link"))
        .select(
            "conv_id",
            "message_id",
            F.col("link.parent_id").alias("up"),
            score.alias("score"),
        )
        .withColumn("length", F.lit(1).cast("bigint"))
    )
    ancestor_tables, path_totals = _build_ancestor_tables(edges)
    parents = (
        edges.filter("up IS NOT NULL")
        .select("conv_id", F.col("up").alias("message_id"))
        .distinct()
    )
    window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), F.asc_nulls_last("message_id")
    )
    leaves = (
        _join_messages(path_totals, parents, "anti")
        .withColumn("branch", F.row_number().over(window))
        .filter(F.col("branch") <= branches)
        .selectExpr(
            "conv_id", "branch", "score", "length", "length - 1 AS depth", "message_id"
        )
    )
    return _expand_ancestors(leaves, ancestor_tables)


def _join_messages(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``conv_id`` and ``message_id`` using null-safe equality."""
    right = right.withColumnsRenamed(
        {"conv_id": "other_conv_id", "message_id": "other_message_id"}
    )
    condition = F.expr("conv_id <=> other_conv_id AND message_id <=> other_message_id")
    return left.join(right, condition, how).drop("other_conv_id", "other_message_id")


def _build_ancestor_tables(edges: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return a table of 2^k-th ancestors (``up``) for each k, and every message's total path score and length.

    Each row represents the path segment from its message up to, but excluding, ``up``. Each join extends it by the
    ancestor's segment. A resolved message that no row points to cannot be the target of a longer jump either, so it is
    pruned from later joins. This stops a few deep trees from keeping the shallow ones in every iteration.
    """
    ancestor_tables = []
    resolved = [edges.filter("up IS NULL")]
    reachable = edges
    pending = edges.filter("up IS NOT NULL")
    previous_count = None
    # Every join resolves the shallowest pending message, so an unchanged count means that only cycles remain.
    while (count := pending.count()) not in (0, previous_count):
        ancestor_tables.append(pending)
        lookup = reachable.selectExpr(
            "conv_id",
            "message_id AS up",
            "struct(message_id, up, score, length) AS above",
        )
        joined = materialize(
            lookup_join(
                pending, lookup, ["conv_id", "up"], match_nulls=True
            ).selectExpr(
                "conv_id",
                "message_id",
                "above.up",
                "score + coalesce(above.score, 0) AS score",
                "length + coalesce(above.length, 0) AS length",
                "if(above.up IS NULL, above, NULL) AS landing",
            )
        )
        segments = joined.drop("landing")
        resolved.append(segments.filter("up IS NULL"))
        reachable = segments.unionByName(
            joined.filter("landing IS NOT NULL")
            .select("conv_id", "landing.*")
            .distinct()
        )
        pending = segments.filter("up IS NOT NULL")
        previous_count = count
    return ancestor_tables, reduce(DataFrame.unionByName, resolved)


def _expand_ancestors(paths: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths. The longest jumps are applied first, so each join at most doubles the rows."""
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        endpoints = f"array(struct(depth, message_id), struct(depth - {1 << level} AS depth, up AS message_id))"
        paths = (
            _join_messages(
                paths, ancestors.select("conv_id", "message_id", "up"), "left"
            )
            .selectExpr("conv_id", "branch", "score", "length", f"inline({endpoints})")
            .filter("depth >= 0")
        )
    return paths
