import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hearthmark.llm import jobs, language_id
from hearthmark.llm.language_id import LanguageProfiles
from tests.helpers import read_pandas, to_pandas
from tests.llm.made_up_corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "lang string, text string"
RNG = random.Random(0)
TRAINING_ROWS = [
    (lang, generate_text(RNG, 150, lang)) for lang in SYLLABLES for _ in range(12)
]


def ngram_hash(ngram):
    value = 1
    for char in ngram.replace(" ", "\0"):
        value = (value ^ value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
    return value


def reference_profile(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        w[i : i + n] for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], ngram_hash(ngram)))
    return {ngram: rank for rank, ngram in enumerate(ranked[:300])}


def plain_identify(text):
    doc_profile, scores = reference_profile(text), {}
    for lang in sorted(SYLLABLES):
        lang_profile = reference_profile(
            " ".join(sample for label, sample in TRAINING_ROWS if label == lang)
        )
        distance = sum(
            abs(rank - lang_profile[g]) if g in lang_profile else 300
            for g, rank in doc_profile.items()
        )
        scores[lang] = 1 - distance / (300 * len(doc_profile))
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(scores[best_lang])


def collect_detected_languages(profiles, docs):
    detected_df = docs.select("doc_id", profiles.identify(col("text")).alias("found"))
    return [tuple(row.found) for row in detected_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        *TRAINING_ROWS,
        (None, "no language"),
        ("north", None),
        ("south", ""),
        ("digits", "123"),
    ]
    return LanguageProfiles.fit(with_conflicting_columns(table(spark, rows, SCHEMA)))


def test_predictions_match_reference_implementation(spark, profiles):
    rng = random.Random(1)
    texts = [
        generate_text(rng, n_words, lang)
        for lang in SYLLABLES
        for n_words in (1, 8, 200)
    ]
    texts += [
        generate_text(rng, 2000, "east") + generate_text(rng, 30_000, "south"),
        texts[0],
    ]
    assert collect_detected_languages(
        profiles, make_documents_df(spark, enumerate(texts))
    ) == [*map(plain_identify, texts)]


def test_results_are_independent_of_slice_size(profiles, monkeypatch):
    texts = pa.array([text for _, text in TRAINING_ROWS[::6]])
    expected = profiles.identify_texts(texts)
    monkeypatch.setattr(language_id, "_SLICE_CHARS", 37)
    assert profiles.identify_texts(texts) == expected


def test_texts_without_letters_are_undetermined_and_ties_pick_first_language(
    spark, profiles
):
    docs = make_documents_df(
        spark, [(None, None), (1, ""), (2, "12 ?! ½"), (3, "日本語")]
    )
    assert collect_detected_languages(profiles, docs) == [("und", 0)] * 3 + [
        ("east", 0)
    ]


def test_handles_empty_input_and_empty_training_set(spark, profiles):
    assert collect_detected_languages(profiles, make_documents_df(spark, [])) == []
    empty_profiles = LanguageProfiles.fit(table(spark, [], SCHEMA))
    assert collect_detected_languages(
        empty_profiles, make_documents_df(spark, [(1, "word")])
    ) == [("und", 0)]


def test_held_out_accuracy(spark, medium_data):
    result = to_pandas(jobs.document_languages(spark, medium_data))
    result = result.merge(
        read_pandas(medium_data, "documents"), how="right", validate="1:1"
    )
    folds = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 for doc_id in result["doc_id"]]
    )
    assert (result["held_out"] == (folds == 1)).all()
    assert result["score"].between(0, 1).all()
    assert result.query("held_out").eval("lang == lang_pred").mean() > 0.98
