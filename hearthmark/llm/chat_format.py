r"""Format conversations for training using only native DataFrame operations.

Each turn is rendered as `<|im_start|>ROLE\nTEXT<|im_end|>\n`. In message text, `<|` is escaped as
`<\|`, and a `<` followed by backslashes and a pipe gets one extra backslash. This prevents messages
from injecting turn delimiters and leaves all other text unchanged. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from hearthmark.llm.reply_trees import select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_reply_trees(
    messages: DataFrame, paths_per_tree: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each path returned by `select_best_paths` as one conversation.

    Returns `tree_id`, `path_rank`, `path_score`, `formatted` and the loss mask `loss_spans`, which
    holds the `start` and `length` (in UTF-8 bytes of `formatted`) of each `trained_role` message.
    Null roles and texts are treated as empty. See `select_best_paths` for other malformed rows.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns = select_best_paths(messages, paths_per_tree).select(
        "tree_id",
        "path_rank",
        "path_score",
        "position",
        (role == trained_role).alias("is_trained"),
        concat(lit(TURN_START), url_encode(role), lit("\n")).alias("header"),
        escape(text).alias("body"),
    )
    length = octet_length("body")
    window = Window.partitionBy("tree_id", "path_rank").orderBy("position")
    end = F.sum(octet_length("header") + length + len(TURN_END)).over(window) - len(
        TURN_END
    )
    span = struct((end - length).cast("int").alias("start"), length.alias("length"))
    turn = struct("position", concat("header", "body", lit(TURN_END)).alias("text"))
    return (
        turns.withColumn("span", when(col("is_trained"), span))
        .groupBy("tree_id", "path_rank")
        .agg(
            first("path_score").alias("path_score"),
            array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        return struct(
            url_decode(substr(header, lit(len(TURN_START) + 1))).alias("role"),
            unescape(substr(turn, F.length(header) + 2)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                data.substr(span["start"] + 1, span["length"]).cast("string")
            ),
        )

    # Bind the bytes to a lambda variable so the cast runs once per conversation, not once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]
