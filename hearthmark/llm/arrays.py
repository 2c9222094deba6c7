"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def letter_code_points(text: str) -> np.ndarray:
    """Return the text's code points, with non-letters replaced by 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    distinct = np.flatnonzero(np.bincount(code_points)).tolist()
    letters = [code_point for code_point in distinct if chr(code_point).isalpha()]
    lookup[letters] = letters
    return lookup.take(code_points)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `data` delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices that exceed `target_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // target_bytes))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash of each row of a byte matrix."""
    words = np.zeros((len(rows), -(-rows.shape[1] // 8)), "<u8")
    words.view(np.uint8)[:, : rows.shape[1]] = rows
    hashes = np.zeros(len(rows), np.uint64)
    for word in words.T:
        hashes = (hashes ^ word) * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices `start .. start + length - 1` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no group spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending is not None:
        yield pending
