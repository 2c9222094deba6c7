"""Spark job for exact substring deduplication, keeping the first occurrence in the corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    length,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hearthmark.llm.arrays import iter_text_slices, iter_utf8_texts
from hearthmark.llm.suffixes.anchors import WindowSizes
from hearthmark.llm.suffixes.exchange import find_repeats
from hearthmark.llm.suffixes.repeats import merge_intervals
from hearthmark.llm.suffixes.seeds import SuffixPartitioner, find_recurring_seeds
from hearthmark.sources.storage import materialize_to_storage

_SLICE_BYTES = 1 << 22
_REMOVED_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, suffixes_per_part: int = 50_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also starts earlier.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document.
    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Matching uses
    the original texts, so overlapping duplicates count.

    Returns one row per input row with: `row`, a struct of all columns except `text`; `removed`, the
    maximal removed byte spans as `start` and `end`; and `kept`, the remaining bytes. `kept` may
    contain partial characters; use `drop_repeated_passages` to get valid UTF-8.

    Null text is treated as empty. Rows with the same id and text are treated as one document and
    get the same result; different texts with the same id are ordered by hash. Rows with a null id
    never match. `suffixes_per_part` bounds memory use per merge and does not affect the result.
    """
    return _remove_repeated_spans(
        docs, WindowSizes(min_bytes), suffixes_per_part, whole_characters=False
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, suffixes_per_part: int = 50_000
) -> DataFrame:
    """Return the documents with the spans found by `remove_repeats` removed from `text`.

    Characters split by a span boundary are removed entirely. Documents that become empty are
    dropped; those that were already null or empty are kept. Other columns are unchanged.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        isnull("text").alias("no_text"),
        _non_text_columns_struct(docs),
    )
    deduped_df = _remove_repeated_spans(
        packed_df, WindowSizes(min_bytes), suffixes_per_part, whole_characters=True
    )
    text = when(~col("row.no_text"), col("kept").cast("string"))
    columns = [
        text if name == "text" else col("row.row")[name] for name in docs.columns
    ]
    should_keep = (length("kept") > 0) | (size("removed") == 0)
    return deduped_df.filter(should_keep).select(*columns).toDF(*docs.columns)


def _non_text_columns_struct(docs: DataFrame) -> Column:
    return struct(docs["*"]).dropFields("text").alias("row")


def _remove_repeated_spans(
    docs: DataFrame,
    windows: WindowSizes,
    suffixes_per_part: int,
    whole_characters: bool,
) -> DataFrame:
    doc_id = col("doc_id").cast("bigint")
    doc_key = xxhash64(doc_id, "text").alias("doc_key")
    docs = docs.select(doc_id, doc_key, "text", _non_text_columns_struct(docs))

    seeds = materialize_to_storage(find_recurring_seeds(docs.drop("row"), windows))
    partitioner = SuffixPartitioner.fit(seeds, windows, suffixes_per_part)
    seeds_by_doc = seeds.groupBy("doc_key").agg(collect_list("seed").alias("seeds"))
    # Both joins read the same document columns, so the texts are shuffled only once.
    spans = (
        find_repeats(docs.join(seeds_by_doc, "doc_key"), windows, partitioner)
        .groupBy("doc_key")
        .agg(collect_list(struct("doc_id", "start", "end")).alias("spans"))
    )
    added_fields = StructType.fromDDL(
        "removed array<struct<start: int, end: int>>, kept binary"
    )
    return docs.join(spans.hint("merge"), "doc_key", "left").mapInArrow(
        partial(_remove_spans_from_batches, whole_characters),
        StructType([docs.schema["row"], *added_fields]),
    )


def _remove_spans_from_batches(
    whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in map(
            batch.__getitem__, iter_text_slices(batch["text"], _SLICE_BYTES)
        ):
            removed_spans = list(
                map(_merge_spans, rows["doc_id"].to_pylist(), rows["spans"])
            )
            deduped_texts = [
                _remove_spans_from_text(text, spans, whole_characters)
                for text, spans in zip(iter_utf8_texts(rows["text"]), removed_spans)
            ]
            yield pa.record_batch(
                {
                    "row": rows["row"],
                    "removed": pa.array(removed_spans, _REMOVED_SPANS_TYPE),
                    "kept": deduped_texts,
                }
            )


def _merge_spans(doc_id: int | None, spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    span_doc_ids, starts, ends = (field.to_numpy() for field in spans.values.flatten())
    # The join key is a hash and can collide, so also filter the spans by doc_id.
    order = np.argsort(starts)
    order = order[span_doc_ids[order] == doc_id]
    first_indices, ends = merge_intervals(starts[order], ends[order])
    return list(zip(starts[order[first_indices]].tolist(), ends.tolist()))


def _remove_spans_from_text(
    text: bytes, spans: list[tuple[int, int]], whole_characters: bool
) -> bytes:
    if not spans:
        return text
    starts, ends = zip(*spans)
    segments = [text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])]
    if whole_characters:
        segments = [segment.decode(errors="ignore").encode() for segment in segments]
    return b"".join(segments)
