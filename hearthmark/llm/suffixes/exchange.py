"""Distributed merge sort: tasks sort runs, shuffle them as blocks, and merge the received blocks.

Each run is split into a bounded number of blocks, which keeps blocks long enough for front coding
and loser trees small. When there are more partitions than that, a block is sent to any merger in a
*band* of adjacent partitions, which splits its merged run more finely for the next shuffle
(Kurpicz, Mehnert, Sanders and Schimek, "Scalable distributed string sorting", 2024). Every sort and
merge deduplicates suffixes, so even a passage that makes up a third of the corpus causes no skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmark.llm.arrays import hash_rows, is_run_start
from hearthmark.llm.broadcasting import broadcast_object
from hearthmark.llm.suffixes.anchors import WindowSizes, iter_anchored_chunks
from hearthmark.llm.suffixes.repeats import SPAN, covered_spans, repeated_spans
from hearthmark.llm.suffixes.runs import Run, Suffixes
from hearthmark.llm.suffixes.seeds import SuffixPartitioner, iter_documents

_SUFFIXES_PER_RUN = 65_536
_MAX_FAN_OUT = 1024
_MERGERS_PER_TASK = 3

# A message holds either a front-coded block or spans already known to be repeats (`settled`).
_MESSAGE_SCHEMA = pa.schema(
    {"merger": pa.int32(), "block": pa.binary(), "settled": pa.binary()}
)


def find_repeats(
    docs: DataFrame, windows: WindowSizes, partitioner: SuffixPartitioner
) -> DataFrame:
    """Return repeated spans, possibly overlapping, as `doc_key`, `doc_id`, `start` and `end`.

    `docs` must have `doc_id`, `doc_key`, `text` and the document's recurring `seeds`.
    """

    def group_by_merger(messages: DataFrame) -> GroupedData:
        n_tasks = math.ceil(partitioner.n_parts / _MERGERS_PER_TASK)
        return messages.repartitionById(n_tasks, "merger").groupBy("merger")

    first_width, *later_widths = partitioner.band_widths(_MAX_FAN_OUT)
    emit_runs = partial(
        _emit_sorted_runs,
        windows,
        broadcast_object(docs.sparkSession, partitioner),
        first_width,
    )
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    # Sort so that a retried task produces the same runs.
    messages = docs.sortWithinPartitions("doc_key").mapInArrow(emit_runs, schema)
    for width in later_widths:
        messages = group_by_merger(messages).applyInArrow(
            _make_intermediate_merge_fn(windows, width, partitioner.n_parts), schema
        )
    return group_by_merger(messages).applyInArrow(
        lambda received: _merge_to_spans(received, windows),
        "doc_key bigint, doc_id bigint, start int, end int",
    )


def _iter_candidate_suffixes(
    windows: WindowSizes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Suffixes]:
    """Yield the suffixes with recurring seeds in unsorted batches of bounded size."""
    buffer, n_buffered = [], 0
    for batch in batches:
        recurring_seeds = np.sort(batch["seeds"].flatten().to_numpy())
        for chunk in iter_anchored_chunks(iter_documents([batch]), windows):
            seed_hashes = hash_rows(chunk.bytes_at(0, windows.seed_bytes))
            is_recurring = (
                recurring_seeds.take(
                    np.searchsorted(recurring_seeds, seed_hashes), mode="clip"
                )
                == seed_hashes
            )
            buffer.append(Suffixes.of_chunk(chunk.select(is_recurring), windows))
            n_buffered += len(buffer[-1])
            if n_buffered >= _SUFFIXES_PER_RUN:
                yield Suffixes.concatenate(buffer)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield Suffixes.concatenate(buffer)


def _emit_sorted_runs(
    windows: WindowSizes,
    shared_router: Broadcast,
    band_width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partitioner = shared_router.value

    def build_messages(
        suffixes: Suffixes, partition_ids: np.ndarray, duplicates: np.ndarray
    ) -> pa.RecordBatch:
        suffixes.anchors["part"] = partition_ids
        return _build_merge_messages(
            suffixes, duplicates, band_width, partitioner.n_parts
        )

    for candidates in _iter_candidate_suffixes(windows, batches):
        run, duplicates = Run.sort(candidates).without_copies()
        is_hot = partitioner.is_crowded(run.suffixes.seeds)
        regular_suffixes = run.suffixes[~is_hot]
        hot_suffixes = run.suffixes[is_hot]
        yield build_messages(
            regular_suffixes,
            partitioner.parts_of_seeds(regular_suffixes.seeds),
            duplicates,
        )

        step = 2 * _SUFFIXES_PER_RUN // (windows.reach + 1)
        for start in range(0, len(hot_suffixes), step):
            run, duplicates = Run.sort(
                hot_suffixes[start : start + step].one_per_window()
            ).without_copies()
            yield build_messages(
                run.suffixes,
                partitioner.parts_of_windows(run.suffixes.texts),
                duplicates,
            )


def _make_intermediate_merge_fn(
    windows: WindowSizes, band_width: int, n_parts: int
) -> Callable[[pa.Table], pa.Table]:
    def merge_and_forward(received: pa.Table) -> pa.Table:
        messages = (
            received.filter(received["block"].is_null())
            .cast(_MESSAGE_SCHEMA)
            .to_batches()
        )
        if blocks := received["block"].drop_null().to_pylist():
            run, duplicates = Run.merge(blocks, windows).without_copies()
            messages.append(
                _build_merge_messages(run.suffixes, duplicates, band_width, n_parts)
            )
        return pa.Table.from_batches(messages, _MESSAGE_SCHEMA)

    return merge_and_forward


def _merge_to_spans(received: pa.Table, windows: WindowSizes) -> pa.Table:
    spans = np.frombuffer(b"".join(received["settled"].drop_null().to_pylist()), SPAN)
    if blocks := received["block"].drop_null().to_pylist():
        run, duplicates = Run.merge(blocks, windows).without_copies()
        spans = np.concatenate([spans, covered_spans(duplicates), repeated_spans(run)])
    return pa.table({name: np.ascontiguousarray(spans[name]) for name in SPAN.names})


def _build_merge_messages(
    sorted_suffixes: Suffixes, duplicates: np.ndarray, band_width: int, n_parts: int
) -> pa.RecordBatch:
    """Build one block per band, routed to a merger in that band by one of its `doc_key` hashes."""
    anchors = sorted_suffixes.anchors
    band_starts = anchors["part"] // band_width * band_width
    merger_ids = band_starts + anchors["doc_key"] % np.minimum(
        band_width, n_parts - band_starts
    )
    order = np.argsort(band_starts, kind="stable")
    messages = [
        {
            "merger": merger_ids[rows[len(rows) // 2]],
            "block": sorted_suffixes[rows].front_coded(),
        }
        for rows in np.split(order, np.flatnonzero(is_run_start(band_starts[order])))[
            1:
        ]
    ]
    if len(duplicates):
        arbitrary_merger_id = duplicates["doc_key"][0] % n_parts
        messages.append(
            {
                "merger": arbitrary_merger_id,
                "settled": covered_spans(duplicates).tobytes(),
            }
        )
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)
