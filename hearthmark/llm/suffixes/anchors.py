"""Sample suffixes with minimizers, without missing any repeated substring.

A *window* is any substring of `min_bytes` bytes in a document. Its *anchor* (minimizer) is the
position, among its first `reach + 1`, whose next few bytes have the lowest hash. Its *seed* is the
`seed_bytes` bytes starting there. Both depend only on the window's content, so identical windows
have their anchors at the same offset. Adjacent windows usually share an anchor, so one suffix
represents all of them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hearthmark.llm.arrays import HASH_MULTIPLIER, is_run_start, lengths_to_offsets

# An anchor's windows cover the byte range [position - before, position + after).
# `part` is its target partition of the suffix array, assigned during routing.
ANCHOR = np.dtype(
    [
        ("doc_id", "<i8"),
        ("doc_key", "<i8"),
        ("position", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
        ("part", "<i4"),
    ]
)

_CHUNK_BYTES = 1 << 16
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WindowSizes:
    """Sizes derived from `min_bytes`, the minimum length of a repeated substring."""

    min_bytes: int

    def __post_init__(self) -> None:
        if not 2 <= self.min_bytes <= 1000:
            raise ValueError("min_bytes must lie between 2 and 1000")

    @property
    def seed_bytes(self) -> int:
        return max(1, min(32, self.min_bytes // 3))

    @property
    def reach(self) -> int:
        return self.min_bytes - self.seed_bytes


@dataclass(frozen=True)
class Chunk:
    """A text buffer, its anchors, and their offsets into `data` (`places`)."""

    data: np.ndarray
    anchors: np.ndarray
    places: np.ndarray

    def select(self, selection: np.ndarray) -> "Chunk":
        return Chunk(self.data, self.anchors[selection], self.places[selection])

    def bytes_at(self, offset: int, length: int) -> np.ndarray:
        """Return one row of `length` bytes per anchor, starting `offset` bytes after it."""
        return sliding_window_view(self.data, length)[self.places + offset]


def iter_anchored_chunks(
    docs: Iterable[tuple[int, int, bytes]], window_sizes: WindowSizes
) -> Iterator[Chunk]:
    """Yield cache-sized chunks with anchors for every window of the (id, key, text) documents."""
    segments, buffered_bytes = [], 0
    for doc_id, doc_key, text in docs:
        for start in range(0, len(text) - window_sizes.min_bytes + 1, _CHUNK_BYTES):
            segment = text[start : start + _CHUNK_BYTES + window_sizes.min_bytes - 1]
            segments.append((doc_id, doc_key, start, segment))
            buffered_bytes += len(segment)
            if buffered_bytes >= _CHUNK_BYTES:
                yield _build_anchored_chunk(segments, window_sizes)
                segments, buffered_bytes = [], 0
    if segments:
        yield _build_anchored_chunk(segments, window_sizes)


def _build_anchored_chunk(
    segments: list[tuple[int, int, int, bytes]], window_sizes: WindowSizes
) -> Chunk:
    doc_ids, doc_keys, starts, texts = zip(*segments)
    padding = bytes(window_sizes.min_bytes + 8)
    data = np.frombuffer(b"".join([padding, *texts, padding]), np.uint8)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))

    window_anchors = _minimizer_positions(
        data[len(padding) :], offsets[-1], window_sizes
    )
    first_window = np.flatnonzero(is_run_start(window_anchors))
    last_window = np.append(first_window[1:], offsets[-1]) - 1
    positions = window_anchors[first_window].astype(np.int64)

    # Keep only the windows that lie entirely within the anchor's own segment.
    segment_idx = np.searchsorted(offsets[1:-1], positions, side="right")
    first_window = np.maximum(first_window, offsets[segment_idx])
    last_window = np.minimum(
        last_window, offsets[segment_idx + 1] - window_sizes.min_bytes
    )

    anchors = np.zeros(len(positions), ANCHOR)
    anchors["doc_id"] = np.array(doc_ids)[segment_idx]
    anchors["doc_key"] = np.array(doc_keys)[segment_idx]
    anchors["position"] = (
        positions - offsets[segment_idx] + np.array(starts)[segment_idx]
    )
    anchors["before"] = positions - first_window
    anchors["after"] = last_window + window_sizes.min_bytes - positions
    return Chunk(data, anchors, positions + len(padding)).select(
        first_window <= last_window
    )


def _minimizer_positions(
    data: np.ndarray, n_windows: int, window_sizes: WindowSizes
) -> np.ndarray:
    """Return, for each window, the leftmost position within `reach` that has the lowest hash."""
    n_positions = n_windows + window_sizes.reach
    grams = np.ndarray(n_positions, "<u8", data, strides=1)
    # For seeds under 8 bytes, the multiplier's trailing zeros shift out the bytes beyond the seed.
    keys = grams * (HASH_MULTIPLIER << 8 * max(0, 8 - window_sizes.seed_bytes))
    keys &= ~_LOW_32_BITS_MASK
    keys |= np.arange(n_positions, dtype=np.uint64)
    covered = 1
    while step := min(covered, window_sizes.reach + 1 - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.uint32)
