"""Tests that batched text cleaning matches row-wise cleaning."""

from pyspark.sql.functions import col

from hearthmark.functions.text import clean_text
from hearthmark.models.listing_preprocessing import with_row_features
from hearthmark.sources.tables import read_table
from tests.helpers import executed_plan

# Synthetic edge cases: malformed text and characters that become ASCII when lowercased.
TEXTS = [
    None,
    "",
    " ",
    "?!",
    "a",
    " a ",
    "",
    "b,",
    ",c",
    "  3BHK, Café!\n<b>EV</b> 🏠 ",
    "a\x00_b",
    "İstanbul 5\u212a",
    "घर ٣ ß",
    "x" * 5000 + "." * 5000 + "y",
    None,
    None,
]


def test_row_features_match_clean_text_without_regexp_replace(spark, odd_data):
    listing_df = read_table(spark, odd_data, "listings").drop("description").limit(1)
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "description string")
    for input_df in (texts_df, texts_df.coalesce(1)):
        features_df = with_row_features(input_df.crossJoin(listing_df))
        assert "regexp_replace" not in executed_plan(features_df)
        pairs = features_df.select(
            "clean_text", clean_text(col("description"))
        ).collect()
        actual, expected = zip(*pairs, strict=True)
        assert actual == expected and len(actual) == len(TEXTS)
