"""Select conversations from reply trees using only DataFrame operations and self-joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from hearthmark.sources.storage import materialize_to_storage

_MESSAGE_KEY = ["tree_id", "message_id"]


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top-ranked root-to-leaf paths; `None` keeps all paths.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are
    ranked by mean message score and then length, both descending, and then by leaf id. Returns
    `tree_id`, `path_rank` (from 1), `path_score`, `position` (0 at the root), `role` and `text`.

    Uses pointer jumping: each self-join doubles the distance to a message's known ancestor, so
    depth d takes log2(d) joins to score the paths and as many to expand them. These joins carry a
    constant number of values per message and no text. Only messages that have not reached their
    root enter the next iteration. The joins are plain sort-merge joins, so adaptive query
    execution can split the skewed partitions caused by messages with many replies.

    A message whose parent is null or missing is a root. Null scores are excluded from the mean,
    and paths with no scores rank last. Rows with the same ids are deduplicated to the minimum by
    (parent, score, role, text). Messages with null ids, and those in or below a cycle, are
    dropped. Other columns are ignored.
    """
    content = struct(
        "parent_id", col("score").cast("double").alias("score"), "role", "text"
    )
    messages = materialize_to_storage(
        messages.filter(col("tree_id").isNotNull() & col("message_id").isNotNull())
        .groupBy(*_MESSAGE_KEY)
        .agg(F.min(content).alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )
    totals, jump_tables = _compute_totals_and_ancestors(messages)
    path_nodes = materialize_to_storage(
        _rank_leaves(messages, materialize_to_storage(totals), paths_per_tree)
    )
    for level in reversed(range(len(jump_tables))):
        path_nodes = _with_ancestors(path_nodes, jump_tables[level], distance=2**level)
    return path_nodes.join(messages.hint("merge"), _MESSAGE_KEY).select(
        "tree_id", "path_rank", "path_score", "position", "role", "text"
    )


def _compute_totals_and_ancestors(
    messages: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's totals from its root, and per level k a table of 2^k-th ancestors."""
    sums = {
        "n_messages": lit(1).cast("bigint"),
        "n_scores": col("score").isNotNull().cast("bigint"),
        "score_sum": coalesce("score", lit(0.0)),
    }
    state = messages.withColumns({"ancestor": col("parent_id"), **sums})
    state = state.select(*_MESSAGE_KEY, "ancestor", *sums)
    at_root = col("ancestor").isNull()
    resolved = state.filter(at_root)
    pending = state.filter(~at_root)

    jump_tables, prev_n_pending = [], None
    # Each join resolves at least one message while any can still reach a root. If the count stops
    # shrinking, the remaining messages are in or below a cycle.
    while (n_pending := pending.count()) not in (0, prev_n_pending):
        jump_tables.append(pending)
        prev_n_pending = n_pending
        ancestor_state = struct("ancestor", *sums).alias("up")
        ancestors = resolved.union(pending).select(
            "tree_id", col("message_id").alias("ancestor"), ancestor_state
        )
        new_sums = [
            (col(name) + coalesce(f"up.{name}", lit(0))).alias(name) for name in sums
        ]
        joined = pending.join(ancestors.hint("merge"), ["tree_id", "ancestor"], "left")
        state = materialize_to_storage(
            joined.select(*_MESSAGE_KEY, "up.ancestor", *new_sums)
        )
        resolved = resolved.union(state.filter(at_root))
        pending = state.filter(~at_root)
    return resolved, jump_tables


def _rank_leaves(
    messages: DataFrame, totals: DataFrame, paths_per_tree: int | None
) -> DataFrame:
    parents = messages.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc_nulls_last("path_score"), desc("position"), "message_id"
    )
    leaves = (
        totals.join(parents, _MESSAGE_KEY, "left_anti")
        .select(
            *_MESSAGE_KEY,
            (col("n_messages") - 1).alias("position"),
            try_divide("score_sum", "n_scores").alias("path_score"),
        )
        .withColumn("path_rank", F.row_number().over(rank_window))
    )
    return (
        leaves
        if paths_per_tree is None
        else leaves.filter(col("path_rank") <= paths_per_tree)
    )


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """For each path node, add a row for its ancestor `distance` levels up, if there is one."""
    return (
        path_nodes.join(
            jump_table.select(*_MESSAGE_KEY, "ancestor").hint("merge"),
            _MESSAGE_KEY,
            "left",
        )
        .select(
            "tree_id",
            "path_rank",
            "path_score",
            stack(
                lit(2), "message_id", "position", "ancestor", col("position") - distance
            ).alias("message_id", "position"),
        )
        .filter(col("position") >= 0)
    )


def conversations_to_trees(conversations: DataFrame) -> DataFrame:
    """Convert flat `conv_id`, `turn`, `role`, `text` rows to linear reply trees.

    Each row's parent is the previous row. Rows are ordered by turn, with nulls last and ties
    broken by role and text. Duplicate rows are kept.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return conversations.select("conv_id", "turn", "role", "text").select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )
