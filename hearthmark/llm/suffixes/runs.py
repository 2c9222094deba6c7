"""Sorted runs of suffixes and their serialization as front-coded blocks for the shuffle."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from hearthmark.llm.arrays import concatenated_ranges, is_run_start
from hearthmark.llm.suffixes.anchors import ANCHOR, Chunk, WindowSizes
from hearthmark.llm.suffixes.loser_tree import merge_runs

_COUNT_DTYPE = np.dtype("<i4")
_PREFIX_LENGTH_DTYPE = np.dtype("<i2")


@dataclass(frozen=True)
class Suffixes:
    """Anchors and the bytes of their windows.

    Each row of `keys` holds the suffix, from the anchor to the end of its last window, followed by
    the context, which runs backwards from the anchor to the start of its first window. Both are
    zero-padded.
    """

    windows: WindowSizes
    anchors: np.ndarray
    keys: np.ndarray

    @classmethod
    def of_chunk(cls, chunk: Chunk, windows: WindowSizes) -> Self:
        texts = chunk.bytes_at(0, windows.min_bytes)
        contexts = chunk.bytes_at(-windows.reach, windows.reach)[:, ::-1]
        keys = np.hstack([texts, contexts]) * _non_padding_mask(chunk.anchors, windows)
        return cls(windows, chunk.anchors, keys)

    @classmethod
    def concatenate(cls, batches: Sequence[Self]) -> Self:
        anchors, keys = zip(*((batch.anchors, batch.keys) for batch in batches))
        return cls(batches[0].windows, np.concatenate(anchors), np.concatenate(keys))

    def __len__(self) -> int:
        return len(self.anchors)

    def __getitem__(self, rows: np.ndarray | slice) -> Self:
        return type(self)(self.windows, self.anchors[rows], self.keys[rows])

    @property
    def seeds(self) -> np.ndarray:
        return self.keys[:, : self.windows.seed_bytes]

    @property
    def texts(self) -> np.ndarray:
        return self.keys[:, : self.windows.min_bytes]

    @property
    def contexts(self) -> np.ndarray:
        return self.keys[:, self.windows.min_bytes :]

    def one_per_window(self) -> Self:
        """Explode the anchors into one suffix per window, anchored at the window's start."""
        width = self.windows.min_bytes
        reach = self.windows.reach
        before = self.anchors["before"]
        after = self.anchors["after"]
        n_windows = before + after - width + 1
        rows = np.repeat(np.arange(len(self)), n_windows)
        shifts = concatenated_ranges(-before, n_windows)
        anchors = self.anchors[rows]
        anchors["position"] += shifts
        anchors["before"], anchors["after"] = 0, width
        passages = np.hstack([self.contexts[:, ::-1], self.texts])
        texts = sliding_window_view(passages, width, axis=1)[rows, reach + shifts]
        return type(self)(self.windows, anchors, np.pad(texts, [(0, 0), (0, reach)]))

    def front_coded(self) -> bytes:
        """Serialize sorted suffixes, omitting the prefix each key shares with the previous one."""
        lcps = common_prefix_lengths(self.keys)
        tails = self.keys[_stored_tail_mask(self.anchors, lcps, self.windows)]
        sections = np.array(len(self), _COUNT_DTYPE), self.anchors, lcps, tails
        return zstandard.compress(
            b"".join(section.tobytes() for section in sections), 1
        )


@dataclass(frozen=True)
class Run:
    """Sorted suffixes and the longest common prefix (LCP) array of their keys, `shared`."""

    suffixes: Suffixes
    shared: np.ndarray

    @classmethod
    def sort(cls, suffixes: Suffixes) -> Self:
        sorted_suffixes = suffixes[np.argsort(as_strings(suffixes.keys), kind="stable")]
        return cls(sorted_suffixes, common_prefix_lengths(sorted_suffixes.keys))

    @classmethod
    def merge(cls, blocks: Sequence[bytes], windows: WindowSizes) -> Self:
        """Merge front-coded blocks. The result does not depend on the order of `blocks`."""
        anchors, runs = zip(
            *(_deserialize_block(block, windows) for block in sorted(blocks))
        )
        run_indices, lcps, keys = zip(*merge_runs(runs))
        order = np.empty(len(run_indices), np.int64)
        order[np.argsort(run_indices, kind="stable")] = np.arange(len(run_indices))
        keys = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1)
        return cls(
            Suffixes(windows, np.concatenate(anchors)[order], keys), np.array(lcps)
        )

    def without_copies(self) -> tuple[Self, np.ndarray]:
        """Return the run deduplicated to earliest occurrences, and the duplicates' anchors."""
        anchors = self.suffixes.anchors
        is_group_start = self.shared < self.suffixes.keys.shape[1]
        is_group_start |= is_run_start(anchors["before"], anchors["after"])
        group_ids = np.cumsum(is_group_start) - 1
        ranks = position_ranks(anchors)
        earliest_rows = np.lexsort([ranks, group_ids])[is_group_start]
        deduped_run = type(self)(
            self.suffixes[earliest_rows], self.shared[is_group_start]
        )
        return deduped_run, anchors[ranks > ranks[earliest_rows][group_ids]]


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that compare lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's common prefix length with the previous row, or 0 for the first row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1).astype(_PREFIX_LENGTH_DTYPE)


def position_ranks(anchors: np.ndarray) -> np.ndarray:
    """Return each anchor's dense rank in corpus order; anchors at the same position tie."""
    sort_keys = [anchors[name] for name in ("position", "doc_key", "doc_id")]
    order = np.lexsort(sort_keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start(*(key[order] for key in sort_keys)))
    return ranks


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _non_padding_mask(anchors: np.ndarray, windows: WindowSizes) -> np.ndarray:
    """Return a mask of the key bytes that are not padding."""
    suffix_mask = _prefix_mask(anchors["after"], windows.min_bytes)
    return np.hstack([suffix_mask, _prefix_mask(anchors["before"], windows.reach)])


def _stored_tail_mask(
    anchors: np.ndarray, lcps: np.ndarray, windows: WindowSizes
) -> np.ndarray:
    """Return a mask of the key bytes stored in a front-coded block."""
    return _non_padding_mask(anchors, windows) & ~_prefix_mask(
        lcps, windows.min_bytes + windows.reach
    )


def _deserialize_block(
    block: bytes, windows: WindowSizes
) -> tuple[np.ndarray, Iterator[tuple[int, bytes]]]:
    data = zstandard.decompress(block)
    cursor = 0

    def read(dtype: np.dtype, count: int = -1) -> np.ndarray:
        nonlocal cursor
        section = np.frombuffer(data, dtype, count, cursor)
        cursor += section.nbytes
        return section

    anchors = read(ANCHOR, read(_COUNT_DTYPE, 1)[0])
    lcps = read(_PREFIX_LENGTH_DTYPE, len(anchors))
    is_stored = _stored_tail_mask(anchors, lcps, windows)
    tails = np.zeros(is_stored.shape, np.uint8)
    tails[is_stored] = read(tails.dtype)
    return anchors, _decode_front_coded(lcps, tails)


def _decode_front_coded(
    lcps: np.ndarray, tails: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    key = b""
    for lcp, tail in zip(
        lcps.tolist(), tails.view(f"V{tails.shape[1]}")[:, 0].tolist()
    ):
        key = key[:lcp] + tail[lcp:]
        yield lcp, key
