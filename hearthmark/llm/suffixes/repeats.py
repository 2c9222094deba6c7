"""Extract repeated spans from a partition of the suffix array."""

import numpy as np

from hearthmark.llm.arrays import is_run_start
from hearthmark.llm.suffixes.runs import (
    Run,
    as_strings,
    common_prefix_lengths,
    position_ranks,
)

SPAN = np.dtype(
    [("doc_key", "<i8"), ("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")]
)


def repeated_spans(run: Run) -> np.ndarray:
    """Return the spans covered by windows that also occur earlier in the corpus.

    The windows starting `lookback` bytes before two anchors are equal if the contexts share
    `lookback` bytes and the suffixes share the rest. Each condition corresponds to a contiguous
    range in one sort order: by context and by suffix, respectively.
    """
    windows = run.suffixes.windows
    contexts = run.suffixes.contexts
    anchors = run.suffixes.anchors.copy()
    ranks = position_ranks(anchors)
    context_order = np.argsort(as_strings(contexts))
    context_lcps = common_prefix_lengths(contexts[context_order])
    context_ranks = np.argsort(context_order)
    min_lookback = windows.min_bytes - anchors["after"]
    max_lookback = anchors["before"].copy()

    anchors["after"] = 0
    for lookback in range(windows.reach + 1):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= max_lookback))
        suffix_groups = np.cumsum(run.shared < windows.min_bytes - lookback)[rows]
        context_groups = np.cumsum(context_lcps < lookback)[context_ranks[rows]]
        duplicate_rows = rows[
            _non_first_occurrences((suffix_groups << 32) | context_groups, ranks[rows])
        ]
        # All windows of an anchor overlap, so its repeated windows form a single span.
        anchors["before"][duplicate_rows] = lookback
        anchors["after"][duplicate_rows] = np.maximum(
            anchors["after"][duplicate_rows], windows.min_bytes - lookback
        )
    return covered_spans(anchors[anchors["after"] > 0])


def covered_spans(anchors: np.ndarray) -> np.ndarray:
    """Return the maximal spans covered by the anchors' windows."""
    starts = anchors["position"].astype(np.int64) - anchors["before"]
    order = np.lexsort([starts, anchors["doc_key"], anchors["doc_id"]])
    anchors, starts = anchors[order], starts[order]
    # Offset each document by a multiple of 2**32 so that spans never merge across documents.
    doc_offsets = np.cumsum(is_run_start(anchors["doc_key"], anchors["doc_id"])) << 32
    first_indices, ends = merge_intervals(
        doc_offsets + starts, doc_offsets + anchors["position"] + anchors["after"]
    )
    spans = np.empty(len(first_indices), SPAN)
    spans["doc_key"], spans["doc_id"] = (
        anchors["doc_key"][first_indices],
        anchors["doc_id"][first_indices],
    )
    spans["start"], spans["end"] = (
        starts[first_indices],
        ends - doc_offsets[first_indices],
    )
    return spans


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge intervals sorted by start; return each merged interval's first input index and end."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_group_start)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def _non_first_occurrences(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    order = np.argsort(group_ids, kind="stable")
    is_group_start = is_run_start(group_ids[order])
    ranks = ranks[order]
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_group_start))
    return order[ranks > min_ranks[np.cumsum(is_group_start) - 1]]
