"""Tests that saving and loading a model preserves its scores. Spam and toxic tokens are synthetic."""

import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from hearthmark.llm.language_id import LanguageProfiles
from hearthmark.llm.quality import QualityClassifier
from hearthmark.llm.toxicity import ToxicityClassifier
from tests.llm.made_up_corpus import (
    make_documents_df,
    generate_text,
    table,
    collect_sorted_tuples,
)

SCHEMA = "doc_id bigint, text string, lang string, quality int"
RNG = random.Random(0)
ROWS = [
    (i, generate_text(RNG, 40, lang) + " $$$ snarf" * (i < 20), lang, int(i >= 20))
    for i, lang in enumerate(["north", "east"] * 50)
]
TEXTS = [
    None,
    "",
    generate_text(RNG, 40, "east"),
    generate_text(RNG, 40) + " $$$ snarf",
]


def fit_quality(docs):
    return QualityClassifier.fit(docs, docs)


def fit_toxicity(docs):
    return ToxicityClassifier.fit(docs, docs.filter("quality = 0"), class_prior=0.2)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["learned", "empty"])
@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (LanguageProfiles.fit, LanguageProfiles.identify),
        (fit_quality, QualityClassifier.score),
        (fit_toxicity, ToxicityClassifier.score),
    ],
)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, fit, apply, rows):
    fitted_model = fit(table(spark, rows, SCHEMA))
    path = str(tmp_path / "model.json")
    fitted_model.save(spark, path)
    models = fitted_model, type(fitted_model).load(spark, path)
    docs = make_documents_df(spark, enumerate(TEXTS))
    expected, actual = (
        collect_sorted_tuples(docs.select(apply(model, col("text"))))
        for model in models
    )
    assert actual == expected
    assert (len(set(actual)) > 1) == bool(rows)


def test_save_rejects_existing_path_and_load_rejects_incompatible_file(spark, tmp_path):
    classifier = fit_quality(table(spark, [], SCHEMA))
    path = tmp_path / "model.json"
    classifier.save(spark, str(path))
    with pytest.raises(Py4JJavaError, match="already exists"):
        classifier.save(spark, str(path))
    with pytest.raises(ValueError, match="holds QualityClassifier"):
        ToxicityClassifier.load(spark, str(path))

    outdated_path = tmp_path / "outdated.json"
    outdated_path.write_text(
        json.dumps(json.loads(path.read_text()) | {"statistics": ["log_words"]})
    )
    with pytest.raises(ValueError, match="other text statistics"):
        QualityClassifier.load(spark, str(outdated_path))
