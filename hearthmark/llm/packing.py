"""Online, bounded-space bin packing of tokenised documents into training sequences."""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthmark.llm.arrays import iter_text_slices
from hearthmark.llm.bpe import TOKEN_ID
from hearthmark.llm.broadcasting import broadcast_object
from hearthmark.llm.tokenizing import BulkTokenizer
from hearthmark.sources.storage import materialize_to_storage

_SLICE_BYTES = 1 << 21
# A sequence id has the id of the packer that opened it in its high bits, and a counter in this
# many low bits.
_COUNTER_BITS = 32

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingPolicy:
    """Settings for sequence packing.

    A packer keeps up to `open_windows` sequences open. If one must be emitted with more than
    `max_padding` tokens of free capacity, the current document is split to fill it. Set
    `max_padding` to `sequence_length` to never split a document that fits in one sequence. Each
    merge task combines the leftover open sequences of `merge_fan_in` packers.
    """

    sequence_length: int = 1024
    open_windows: int = 64
    max_padding: int = 8
    merge_fan_in: int = 16

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.open_windows, self.merge_fan_in - 1) < 1:
            raise ValueError("sizes must be positive, and merge_fan_in at least 2")
        if self.max_padding < 0:
            raise ValueError("max_padding must not be negative")


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID.itemsize

    def part(self, start: int, end: int) -> "Piece":
        ids = self.ids[start * TOKEN_ID.itemsize : end * TOKEN_ID.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


@dataclass
class _OpenSequence:
    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


_REMAINING_CAPACITY_KEY = attrgetter("room")


class Packer:
    """Best-fit bin packing with a bounded number of open sequences."""

    def __init__(self, policy: PackingPolicy, packer_id: int) -> None:
        self._policy = policy
        self._next_id = packer_id << _COUNTER_BITS
        self._fullest_first: list[_OpenSequence] = []
        self._rows: list[tuple] = []

    def add_document(self, document: Piece) -> None:
        """Split a document into full-length pieces and a remainder, and place each one."""
        size = self._policy.sequence_length
        for start in range(0, document.length, size):
            self.place(document.part(start, start + size))

    def place(self, piece: Piece) -> None:
        """Add a piece to the best-fitting sequence, emitting the fullest one if space is needed."""
        sequences = self._fullest_first
        best_fit = bisect_left(sequences, piece.length, key=_REMAINING_CAPACITY_KEY)
        if best_fit < len(sequences):
            self._fill(sequences.pop(best_fit), piece)
        elif len(sequences) < self._policy.open_windows or self._is_whole_sequence(
            piece
        ):
            self._fill(
                _OpenSequence(self._next_id, self._policy.sequence_length), piece
            )
            self._next_id += 1
        else:
            self.place(self._emit_fullest(piece))

    def consolidate(self) -> None:
        """Repack the emptiest sequences into the fullest ones until at most one remains open."""
        sequences = self._fullest_first
        while len(sequences) > 1:
            if sequences[0].room <= self._policy.max_padding:
                self._emit(sequences.pop(0))
                continue
            for piece in sequences.pop().pieces:
                while sequences and piece.length > sequences[-1].room:
                    piece = self._emit_fullest(piece)
                self.place(piece)

    def finish(self, as_leftovers: bool) -> None:
        """Emit all sequences that are still open."""
        while self._fullest_first:
            self._emit(self._fullest_first.pop(), as_leftovers)

    def take_rows(self) -> pa.RecordBatch:
        """Return the pieces of the sequences emitted since the last call, and clear the buffer."""
        rows, self._rows = self._rows, []
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PIECE_SCHEMA))
        )

    def _is_whole_sequence(self, piece: Piece) -> bool:
        return piece.length == self._policy.sequence_length

    def _fill(self, sequence: _OpenSequence, piece: Piece) -> None:
        sequence.add(piece)
        if sequence.room:
            insort(self._fullest_first, sequence, key=_REMAINING_CAPACITY_KEY)
        else:
            self._emit(sequence)

    def _emit_fullest(self, piece: Piece) -> Piece:
        """Emit the fullest sequence, filling it from `piece` if needed; return the remainder."""
        sequence = self._fullest_first.pop(0)
        if (capacity := sequence.room) > self._policy.max_padding:
            sequence.add(piece.part(0, capacity))
            piece = piece.part(capacity, piece.length)
        self._emit(sequence)
        return piece

    def _emit(self, sequence: _OpenSequence, is_leftover: bool = False) -> None:
        offset = 0
        for piece in sequence.pieces:
            self._rows.append(
                (*piece, piece.length, sequence.sequence_id, offset, is_leftover)
            )
            offset += piece.length


def pack_documents(
    docs: DataFrame,
    tokenizer: BulkTokenizer,
    separator_id: int = 0,
    policy: PackingPolicy = PackingPolicy(),
) -> DataFrame:
    """Tokenise every `text`, append the separator, and pack the token ids into sequences.

    Returns one row per piece: `doc_id`, `doc_tokens`, `start` in the document, `ids` as
    little-endian unsigned 32-bit integers, `length`, `sequence_id` and `offset` in that sequence.
    Each partition is packed locally and materialised, so sequence ids are stable if an executor is
    lost. Only the sequences left open are shuffled; they are merged in a tree of bounded fan-in.

    A null or empty text yields only the separator. Every row is packed, including duplicates and
    rows with a null id. Ties between equally full sequences go to the older one. Other columns are
    ignored.
    """
    schema = from_arrow_schema(_PIECE_SCHEMA)
    tokenizer_bc = broadcast_object(docs.sparkSession, tokenizer)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    packed = materialize_to_storage(
        texts.mapInArrow(
            partial(_pack_partition, tokenizer_bc, separator_id, policy), schema
        )
    )
    pieces = packed.where(~col("is_leftover"))

    packer_id = shiftright("sequence_id", _COUNTER_BITS)
    packer_ids = range((packed.agg(F.max(packer_id)).first()[0] or 0) + 1)
    while True:
        merger_ids = range(
            packer_ids.stop, packer_ids.stop + len(packer_ids[:: policy.merge_fan_in])
        )
        merger_id = merger_ids.start + floor(
            (packer_id - packer_ids.start) / policy.merge_fan_in
        )
        leftovers = (
            packed.where("is_leftover")
            .withColumn("merger", merger_id)
            .groupBy("merger")
        )
        packed = materialize_to_storage(
            leftovers.applyInArrow(_make_merge_fn(policy, len(merger_ids) > 1), schema)
        )
        pieces = pieces.union(packed.where(~col("is_leftover")))
        if len(merger_ids) == 1:
            return pieces.drop("is_leftover")
        packer_ids = merger_ids


def assemble_sequences(pieces: DataFrame, sequence_length: int = 1024) -> DataFrame:
    """Return one row per sequence with zero-padded `ids`, `n_tokens` and the pieces' `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            rpad(ids, sequence_length * TOKEN_ID.itemsize, lit(b"\0")).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _pack_partition(
    tokenizer: Broadcast,
    separator_id: int,
    policy: PackingPolicy,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packer = Packer(policy, TaskContext.get().partitionId())
    separator = np.array(separator_id, TOKEN_ID).tobytes()
    for batch in batches:
        for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = tokenizer.value.encode(batch["text"][rows])
            for doc_id, tokens in zip(
                batch["doc_id"][rows].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                packer.add_document(
                    Piece(doc_id, len(tokens) + 1, 0, tokens.tobytes() + separator)
                )
            yield packer.take_rows()
    packer.finish(as_leftovers=True)
    yield packer.take_rows()


def _make_merge_fn(
    policy: PackingPolicy, merge_again: bool
) -> Callable[[pa.Table], pa.Table]:
    def merge(leftovers: pa.Table) -> pa.Table:
        packer = Packer(policy, leftovers["merger"][0].as_py())
        tie_breakers = [(name, "ascending") for name in Piece._fields]
        longest_first = leftovers.sort_by([("length", "descending"), *tie_breakers])
        for row in longest_first.select(Piece._fields).to_pylist():
            packer.place(Piece(**row))
        packer.consolidate()
        packer.finish(as_leftovers=merge_again)
        return pa.Table.from_batches([packer.take_rows()])

    return merge
