import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthmark.llm import jobs
from hearthmark.llm.bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
    split_at_safe_boundaries,
    vocabulary_path,
)
from tests.helpers import read_pandas
from tests.llm.made_up_corpus import (
    make_documents_df,
    sort_nulls_last,
    generate_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RANK_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def whole_text_ids():
    lines = map(bytes.split, Path(vocabulary_path(RANK_FILE)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoder = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text):
        ids = encoder.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


@pytest.fixture(scope="module")
def finely_cutting():
    return ByteBpe(vocabulary_path(RANK_FILE), chunk_chars=2)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(vocabulary_path(RANK_FILE))


@settings(max_examples=500, deadline=None)
@given(st.text("ast'lre  \n\t\r\x1c\x85\xa0　.,!1é日。😀́", max_size=40))
def test_chunking_at_safe_boundaries_preserves_token_ids(
    finely_cutting, whole_text_ids, text
):
    ids = finely_cutting.encode(text)
    assert ids.tobytes() == whole_text_ids(text)
    assert finely_cutting.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["some words ", "日本語の文。"])
def test_splits_long_text_into_bounded_chunks(unit):
    chunks = list(split_at_safe_boundaries(unit * 1000, 100))
    assert "".join(chunks) == unit * 1000
    assert max(map(len, chunks)) <= 100 + len(unit)


def test_whitespace_run_exceeding_tiktoken_limit_round_trips(finely_cutting):
    text = " " * 1_200_000 + "end"
    assert finely_cutting.decode(finely_cutting.encode(text)) == text.encode()


def test_edge_case_rows_round_trip(spark, bpe, whole_text_ids):
    long_text = generate_text(random.Random(1), 60_000, "south")
    rows = [(1, None), (2, ""), (3, "a <|endoftext|>"), (None, "é"), (4, long_text)]
    rows += [(5, "x")] * 2
    encoded = encode_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), bpe
    )
    assert collect_sorted_tuples(encoded) == sort_nulls_last(
        (i, whole_text_ids(text)) for i, text in rows
    )
    decoded = decode_documents(encoded, bpe)
    assert collect_sorted_tuples(decoded) == sort_nulls_last(
        (i, (text or "").encode()) for i, text in rows
    )


def test_decode_returns_raw_bytes_for_partial_utf8_character(
    spark, bpe, whole_text_ids
):
    first_id = whole_text_ids("😀")[:4]
    encoded = table(spark, [(1, first_id), (2, None)], "doc_id bigint, ids binary")
    assert collect_sorted_tuples(decode_documents(encoded, bpe)) == [
        (1, "😀".encode()[:3]),
        (2, b""),
    ]


def test_empty_input_returns_no_rows(spark, bpe):
    assert encode_documents(make_documents_df(spark, []), bpe).isEmpty()


def test_round_trip_job_returns_token_count_and_hashes_per_document(
    spark, small_data, whole_text_ids
):
    expected = []
    for doc in read_pandas(small_data, "documents").itertuples():
        ids = whole_text_ids(doc.text)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        expected.append((doc.doc_id, len(ids) // 4, *digests))
    assert collect_sorted_tuples(
        jobs.bpe_round_trip(spark, small_data)
    ) == sort_nulls_last(expected)
