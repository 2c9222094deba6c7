"""Hand-crafted features of a cleaned listing description, as named column expressions.

Pass the cleaned text as a separate column so that it is computed once per row. Cleaning
removes hyphens, so hyphenated lexicon entries never match here.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf, length, size

from hearthmark.functions import lexicons
from hearthmark.functions.text import (
    count_lexicon_matches,
    contains_phrase,
    split_words,
)

_LEXICONS = {
    "nlp_luxury_score": lexicons.LUXURY_WORDS,
    "nlp_positive_score": lexicons.POSITIVE_WORDS,
    "nlp_negative_score": lexicons.NEGATIVE_WORDS,
    "nlp_amenity_mentions": lexicons.AMENITY_WORDS,
}

_FLAGGED_PHRASES = {
    **{
        f"nlp_{phrase.replace(' ', '_')}": phrase
        for phrase in lexicons.POSSESSION_PHRASES
    },
    **{f"nlp_has_{word}": word for word in lexicons.FEATURE_KEYWORDS},
}

LENGTH_FEATURES = ("nlp_desc_length", "nlp_word_count", "nlp_unique_words")
LEXICON_SCORE_FEATURES = (*_LEXICONS, "nlp_overall_sentiment")
KEYWORD_FLAG_FEATURES = tuple(_FLAGGED_PHRASES)
DESCRIPTION_FEATURES = (
    *LENGTH_FEATURES,
    *LEXICON_SCORE_FEATURES,
    *KEYWORD_FLAG_FEATURES,
)


def length_features(cleaned: Column) -> dict[str, Column]:
    """Return the character, word and distinct word counts."""
    words = split_words(cleaned)
    counts = (length(cleaned), size(words), size(array_distinct(words)))
    return dict(zip(LENGTH_FEATURES, counts, strict=True))


def lexicon_scores(cleaned: Column, whole_word: bool = False) -> dict[str, Column]:
    """Return the match count for each lexicon and the net sentiment score."""
    scores = {
        name: count_lexicon_matches(cleaned, words, whole_word)
        for name, words in _LEXICONS.items()
    }
    positive_total = scores["nlp_luxury_score"] + scores["nlp_positive_score"]
    return {
        **scores,
        "nlp_overall_sentiment": positive_total - scores["nlp_negative_score"],
    }


def keyword_flags(cleaned: Column, whole_word: bool = False) -> dict[str, Column]:
    """Return a 0/1 flag for each possession phrase and feature keyword."""
    return {
        name: contains_phrase(cleaned, phrase, whole_word).cast("int")
        for name, phrase in _FLAGGED_PHRASES.items()
    }


def description_features(cleaned: Column) -> dict[str, Column]:
    """Return a column expression for every feature in `DESCRIPTION_FEATURES`."""
    return length_features(cleaned) | lexicon_scores(cleaned) | keyword_flags(cleaned)


def description_feature_struct(cleaned: Column) -> Column:
    """Compute `description_features` as one struct with an Arrow UDF, for jobs that need them all.

    Single-word lexicon entries are matched against each batch's distinct words, not every text.
    """
    schema = ", ".join(f"{name} int" for name in DESCRIPTION_FEATURES)
    return arrow_udf(_compute_batch_features, schema)(cleaned)


def _compute_batch_features(texts: pa.Array) -> pa.Array:
    tokens = pc.split_pattern(texts, " ")
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary
    pair_keys = np.sort(
        pc.list_parent_indices(tokens).to_numpy() << 32 | encoded.indices.to_numpy()
    )
    pair_keys = pair_keys[np.diff(pair_keys, prepend=-1) > 0]
    row_ids, word_ids = pair_keys >> 32, pair_keys & 0xFFFFFFFF

    n_chars = pc.utf8_length(texts).to_numpy()
    word_counts = pc.list_value_length(tokens).to_numpy(), np.bincount(
        row_ids, minlength=len(texts)
    )
    features = dict(
        zip(LENGTH_FEATURES, (n_chars, *(n * (n_chars > 0) for n in word_counts)))
    )

    entries = sorted({*_FLAGGED_PHRASES.values()}.union(*_LEXICONS.values()))
    is_candidate = pc.match_substring_regex(vocab, "|".join(map(re.escape, entries)))
    vocab, is_candidate = vocab.filter(is_candidate), is_candidate.to_numpy(
        zero_copy_only=False
    )
    pair_mask = is_candidate[word_ids]
    row_ids, word_ids = (
        row_ids[pair_mask],
        (np.cumsum(is_candidate) - 1)[word_ids[pair_mask]],
    )

    def contains_entry(entry: str) -> np.ndarray:
        if " " in entry:
            return pc.match_substring_regex(texts, re.escape(entry)).to_numpy(
                zero_copy_only=False
            )
        vocab_mask = pc.match_substring(vocab, entry).to_numpy(zero_copy_only=False)
        return np.bincount(row_ids[vocab_mask[word_ids]], minlength=len(texts)) > 0

    matches = {entry: contains_entry(entry) for entry in entries}
    features |= {
        name: sum(map(matches.get, lexicon)) for name, lexicon in _LEXICONS.items()
    }
    positive_total = features["nlp_luxury_score"] + features["nlp_positive_score"]
    features["nlp_overall_sentiment"] = positive_total - features["nlp_negative_score"]
    features |= {name: matches[phrase] for name, phrase in _FLAGGED_PHRASES.items()}
    columns = [features[name].astype(np.int32) for name in DESCRIPTION_FEATURES]
    return pa.StructArray.from_arrays(columns, DESCRIPTION_FEATURES)
