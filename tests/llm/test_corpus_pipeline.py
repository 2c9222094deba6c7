"""Tests for the corpus pipeline, using a synthetic corpus with injected edge cases."""

import base64
import random
import string

import pytest

import corpus_pipeline
from hearthmark.llm.tables import CORPUS_SCHEMAS, read_documents
from hearthmark.sources.storage import materialize_to_storage
from tests.helpers import read_pandas, to_pandas
from tests.llm.made_up_corpus import generate_text, table, with_conflicting_columns

RNG = random.Random(0)
LANGUAGES = ["north", "south"] * 30
CLEAN_DOCS = {
    i: generate_text(RNG, RNG.randint(60, 400), lang)
    for i, lang in enumerate(LANGUAGES)
}
CLEAN_DOCS[60] = generate_text(RNG, 20_000)
LOW_QUALITY_DOCS = {
    100 + i: generate_text(RNG, 100).upper().replace(" ", "### ") for i in range(30)
}
UNSEEN_TEXT = generate_text(RNG, 300)
EDGE_CASE_DOCS = {
    200: None,
    201: "",
    202: "1234 5678",
    203: "日本語だけの文です。",
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[60] + " Added.",
    400: f"{UNSEEN_TEXT}\n{CLEAN_DOCS[2][:350]}",
    None: generate_text(RNG, 100),
}


def make_corpus_df(spark, id_text_pairs):
    lang_by_id = dict(enumerate(LANGUAGES))
    rows = [
        (i, text, lang_by_id.get(i), None, len(text or "")) for i, text in id_text_pairs
    ]
    return table(spark, rows, CORPUS_SCHEMAS["documents"])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_corpus_df(spark, (CLEAN_DOCS | LOW_QUALITY_DOCS).items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), None)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    table(spark, labels, CORPUS_SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_filters_its_targets_and_preserves_clean_documents(spark, data_dir):
    expected = CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS
    docs = with_conflicting_columns(
        make_corpus_df(spark, [*expected.items(), (0, CLEAN_DOCS[0])])
    )
    input_dtypes = docs.dtypes
    dropped_ids_by_stage = [(200, 201, 202, 203), LOW_QUALITY_DOCS, (300, 301), ()]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "suffix_array_dedup":
            expected[400] = f"{UNSEEN_TEXT}\n"
        docs = materialize_to_storage(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        assert dict(docs.select("doc_id", "text").collect()) == expected, name
    assert docs.where("n_chars = length(text)").count() == docs.count() == len(expected)

    packed_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert {row.doc_id for row in packed_df.select("doc_id").collect()} == set(expected)


def test_language_filter_drops_gibberish_and_unseen_language(
    spark, medium_data, tmp_path
):
    rng = random.Random(1)
    # Synthetic gibberish: random letters and base64-encoded random bytes.
    letters = "".join(rng.choices(string.ascii_lowercase + "     ", k=1500))
    encoded = base64.b64encode(rng.randbytes(900)).decode()
    rows = [
        (-1, letters, "en", None, 0),
        (-2, encoded, "en", None, 0),
        (-3, None, "en", None, 0),
    ]
    gibberish_df = table(spark, rows, CORPUS_SCHEMAS["documents"])
    docs = read_documents(spark, medium_data).union(gibberish_df)
    docs.where("lang != 'de'").write.parquet(f"{tmp_path}/documents.parquet")

    filtered_docs = to_pandas(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    )
    known_lang_docs = read_pandas(medium_data, "documents").query("lang != 'de'")
    assert set(filtered_docs.query("lang != 'de'")["doc_id"]) == set(
        known_lang_docs["doc_id"]
    )
    assert (filtered_docs["lang"] == "de").sum() < 0.05 * docs.where(
        "lang = 'de'"
    ).count()


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in CORPUS_SCHEMAS.items():
        table(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_packs_deduplicated_high_quality_documents(spark, medium_data):
    segments = to_pandas(corpus_pipeline.run(spark, medium_data).drop("ids"))
    docs = read_pandas(medium_data, "documents").sort_values("doc_id")
    docs["packed"] = docs["doc_id"].isin(segments["doc_id"])
    assert docs.query("packed")["text"].is_unique
    labelled_docs = docs.drop_duplicates("text").merge(
        read_pandas(medium_data, "labels")
    )
    retention_rates = labelled_docs.groupby("quality")["packed"].mean()
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.97
    assert segments.groupby("sequence_id")["length"].sum().between(1, 1024).all()
