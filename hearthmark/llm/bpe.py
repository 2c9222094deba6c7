"""Byte-level BPE with tiktoken and a local rank file.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the layout that
training data loaders memory-map.
"""

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from hearthmark.llm.arrays import iter_text_slices
from hearthmark.llm.broadcasting import broadcast_object

TOKEN_ID = np.dtype("<u4")

# Pre-tokenization regex the byte-level vocabularies were trained with. Merges never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends, regardless of the surrounding text: at the
# start of whitespace, and between a Latin, kana or Han character and punctuation.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})[ \t\r\n]|(?<=[A-Za-z0-9ぁ-ゖ一-龥])\p{P}"
)
_SLICE_BYTES = 1 << 21


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(directory, file_name)


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split `text` at the first safe boundary after every `chunk_chars` characters.

    Encoding the chunks separately produces the same token ids as encoding the full text.
    """
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class ByteBpe:
    """BPE tokenizer loaded from a rank file. Special-token strings are encoded as ordinary text."""

    def __init__(self, rank_file: str, chunk_chars: int = 16_384) -> None:
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        chunks = split_at_safe_boundaries(text, self._chunk_chars)
        return np.concatenate(
            [self._encode_chunk(chunk) for chunk in chunks], dtype=TOKEN_ID
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to raw bytes, which are invalid UTF-8 if the ids split a character."""
        return self._splitting.decode_bytes(ids.tolist())

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 4 * self._chunk_chars:
            return self._splitting.encode_to_numpy(chunk, disallowed_special=())
        # Long runs with no safe boundary overflow tiktoken's regex stack, so pre-tokenize here.
        encode = self._unsplit.encode_ordinary
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return np.fromiter(
            (token for match in matches for token in encode(match[0])), TOKEN_ID
        )

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and `ids`.

    `with_decoded` adds a `decoded` column with the round-tripped bytes, for auditing a vocabulary
    in the same pass. Null or empty text produces empty `ids`. Rows are processed independently
    with no shuffle, so duplicate rows and null `doc_id`s are preserved. Other columns are ignored.
    """
    bpe_broadcast = broadcast_object(docs.sparkSession, bpe)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe_broadcast.value
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                encoded = [
                    codec.encode(text or "") for text in batch["text"][rows].to_pylist()
                ]
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "ids": pa.array([ids.tobytes() for ids in encoded], pa.binary()),
                }
                if with_decoded:
                    columns["decoded"] = pa.array(
                        map(codec.decode, encoded), pa.binary()
                    )
                yield pa.record_batch(columns)

    schema = "doc_id bigint, ids binary" + (", decoded binary" if with_decoded else "")
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return `doc_id` and the raw `decoded` bytes of each row's `ids`, empty if `ids` is null."""
    bpe_broadcast = broadcast_object(encoded_df.sparkSession, bpe)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["ids"], _SLICE_BYTES):
                packed = batch["ids"][rows].fill_null(b"").to_pylist()
                decoded = [
                    bpe_broadcast.value.decode(np.frombuffer(ids, TOKEN_ID))
                    for ids in packed
                ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "decoded": decoded}
                )

    ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")
