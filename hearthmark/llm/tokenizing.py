"""Fast bulk encoding with a `tokenizers` vocabulary.

Because words repeat, texts are split at boundaries where a byte-level tokenizer is guaranteed to
split, and each distinct piece is encoded once and cached. The token ids are identical to those
from encoding the whole text.
"""

import string

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer, pre_tokenizers

from hearthmark.llm.arrays import (
    binary_array,
    concatenated_ranges,
    hash_rows,
    lengths_to_offsets,
    flatten_text_bytes,
)
from hearthmark.llm.bpe import TOKEN_ID

# About two million pieces, or 150 MB per worker including the cache slots.
_MAX_CACHED_IDS = 10_000_000
_CACHE_SLOTS = 1 << 23
_KEY_BYTES = 24
_PIECES_PER_CALL = 256

_OTHER, _SPACE, _ALPHANUMERIC, _PUNCTUATION, _LETTER_LEAD, _BREAK = range(6)


class BulkTokenizer:
    """Encodes without special tokens; special-token strings in the input are plain text."""

    def __init__(self, vocabulary_json: str) -> None:
        self._json = vocabulary_json
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self._json,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the n + 1 offsets that delimit the texts."""
        if not self._is_plain_byte_level():
            ids = [self._ids(text or "") for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                np.array([len(text_ids) for text_ids in ids])
            )

        data, text_offsets = flatten_text_bytes(texts)
        split_offsets = _safe_split_offsets(data, text_offsets)
        cache_indices = self._remember(data, split_offsets)
        starts = self._id_offsets[cache_indices]
        lengths = self._id_offsets[cache_indices + 1] - starts
        ids = self._piece_ids[concatenated_ranges(starts, lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(split_offsets, text_offsets)],
        )

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _forget(self) -> None:
        """Reset the cache to hold only the empty piece, at index 0, which every slot points to."""
        self._number_in_slot = np.zeros(_CACHE_SLOTS, np.int32)
        self._keys = np.zeros((1, _KEY_BYTES // 8), np.uint64)
        self._piece_ids = np.empty(0, TOKEN_ID)
        self._id_offsets = np.zeros(2, np.int64)

    def _remember(self, data: np.ndarray, split_offsets: np.ndarray) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses.

        A lookup is a hit if the piece's hash slot holds a piece with the same key.
        """
        if len(self._piece_ids) > _MAX_CACHED_IDS:
            self._forget()
        keys = _piece_keys(data, split_offsets)
        slots = hash_rows(keys.view(np.uint8)) & (_CACHE_SLOTS - 1)
        cache_indices = self._number_in_slot.take(slots)
        key_diffs = np.bitwise_or.reduce(
            list((self._keys.take(cache_indices, axis=0) ^ keys).T)
        )
        misses = np.flatnonzero(
            (key_diffs != 0) | (np.diff(split_offsets) >= _KEY_BYTES)
        )
        if misses.size:
            new_pieces = (
                binary_array(data, split_offsets).take(misses).dictionary_encode()
            )
            cache_indices[misses] = len(self._keys) + new_pieces.indices.to_numpy()
            self._number_in_slot[slots[misses]] = cache_indices[misses]
            self._keys.resize(
                len(self._keys) + len(new_pieces.dictionary),
                keys.shape[1],
                refcheck=False,
            )
            self._keys[cache_indices[misses]] = keys[misses]
            self._encode_pieces(new_pieces.dictionary.cast(pa.large_string()))
        return cache_indices

    def _encode_pieces(self, pieces: pa.Array) -> None:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(texts), _PIECES_PER_CALL)
        ids = np.concatenate(
            [
                self._ids(texts[start : start + _PIECES_PER_CALL])
                for start in batch_starts
            ]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            flatten_text_bytes(pieces)[1][1:],
        )
        self._id_offsets = np.concatenate(
            [self._id_offsets, len(self._piece_ids) + ends]
        )
        self._piece_ids = np.concatenate([self._piece_ids, ids])

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID)


def _piece_keys(data: np.ndarray, split_offsets: np.ndarray) -> np.ndarray:
    """Build each piece's cache key: its zero-padded prefix and its length, as 64-bit words."""
    lengths = np.minimum(np.diff(split_offsets), _KEY_BYTES)
    masks = np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
        split_offsets[:-1]
    ]
    keys &= masks.take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys.view(np.uint64)


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries, plus offsets where the pre-tokenizer regex is sure to split."""
    class_by_byte = np.full(256, _OTHER, np.uint8)
    class_by_byte[ord(" ")] = _SPACE
    class_by_byte[list(b"\t\n\r")] = _BREAK
    class_by_byte[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    class_by_byte[list(string.punctuation.encode())] = _PUNCTUATION
    # These UTF-8 lead bytes never start a whitespace character.
    class_by_byte[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _LETTER_LEAD

    classes = np.frombuffer(data.tobytes().translate(class_by_byte.tobytes()), np.uint8)
    is_visible = (classes == _ALPHANUMERIC) | (classes == _PUNCTUATION)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (classes[:-1] == _SPACE) & (
        is_visible[1:] | (classes[1:] == _LETTER_LEAD)
    )
    is_split[1:-1] |= is_visible[:-1] & (classes[1:] == _BREAK)
    is_split[2:-1] |= is_visible[:-2] & (classes[1:-1] == _BREAK) & is_visible[2:]
    is_split[1:-1] |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _PUNCTUATION)
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
