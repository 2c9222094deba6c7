"""Text normalization, tokenization and matching. Every function processes the full text."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    split,
    trim,
    when,
)

# Defined explicitly because the behavior of \b and \w depends on the Java version.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

_SPACE_BYTE = ord(" ")
_ALNUM_OR_SPACE_TABLE = bytes(
    code if bytes([code]).isalnum() else _SPACE_BYTE for code in range(256)
)


def clean_text(text: Column) -> Column:
    """Normalize to lowercase a-z and 0-9 tokens separated by single spaces; null becomes empty."""
    # Java's Alnum class is ASCII only, and it matches twice as fast as explicit character ranges.
    return trim(regexp_replace(lower(coalesce(text, lit(""))), r"\P{Alnum}+", " "))


def clean_text_in_batches(text: Column) -> Column:
    """Compute `clean_text` with a regex-free Arrow UDF, for jobs that already run Python code."""
    return arrow_udf(_normalize_to_alnum, "string")(lower(coalesce(text, lit(""))))


def split_words(cleaned: Column) -> Column:
    """Split cleaned text into words; empty text yields an empty array."""
    return when(cleaned == "", array()).otherwise(split(cleaned, " "))


def extract_alpha_words(text: Column, min_length: int = 4) -> Column:
    """Lowercase raw text and extract the a-z-only words with at least `min_length` letters."""
    return regexp_extract_all(
        lower(text), lit(_whole_word_pattern(f"[a-z]{{{min_length},}}+")), 0
    )


def contains_phrase(text: Column, phrase: str, whole_word: bool = False) -> Column:
    """Return whether the text contains the phrase, using substring matching by default."""
    if whole_word:
        return rlike(text, lit(_whole_word_pattern(re.escape(phrase))))
    return contains(text, lit(phrase))


def count_lexicon_matches(
    text: Column, lexicon: Iterable[str], whole_word: bool = False
) -> Column:
    """Count the lexicon entries that occur in the text; repeated occurrences count once."""
    non_null_text = coalesce(text, lit(""))
    matches = array(
        *(contains_phrase(non_null_text, entry, whole_word) for entry in lexicon)
    )
    return size(array_remove(matches, False))


def _whole_word_pattern(pattern: str) -> str:
    return f"(?<!{_WORD_CHARACTER}){pattern}(?!{_WORD_CHARACTER})"


def _normalize_to_alnum(texts: pa.Array) -> pa.Array:
    """Reduce each text to its ASCII alphanumeric tokens, separated by single spaces."""
    large_texts = texts.cast(pa.large_string())
    _, offsets, data = large_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[large_texts.offset :][: len(texts) + 1]
    codes = np.frombuffer(data.to_pybytes().translate(_ALNUM_OR_SPACE_TABLE), np.uint8)
    is_space = codes == _SPACE_BYTE
    extra_space_idx = 1 + np.flatnonzero(is_space[1:] & is_space[:-1])
    buffers = offsets - np.searchsorted(extra_space_idx, offsets), np.delete(
        codes, extra_space_idx
    )
    collapsed = pa.LargeStringArray.from_buffers(
        len(texts), *map(pa.py_buffer, buffers)
    )
    return pc.ascii_trim(collapsed, " ").cast(texts.type)
