"""Preprocessing pipeline that converts main-market listings to standardised feature vectors."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from hearthmark.concurrency import call_concurrently
from hearthmark.functions import splits
from hearthmark.functions.description_features import (
    DESCRIPTION_FEATURES,
    description_feature_struct,
)
from hearthmark.functions.listing_features import (
    ENCODED_COLUMNS,
    ENGINEERED_NUMERIC_FEATURES,
    LEAKY_FEATURE,
    NUMERIC_COLUMNS,
    approximate_price_per_sqft,
    engineered_features,
)
from hearthmark.functions.text import clean_text_in_batches
from hearthmark.models.examples import LabeledDataset
from hearthmark.operators.encoding import CategoryCodes, code_column
from hearthmark.operators.scaling import Scaling
from hearthmark.operators.tfidf import Vocabulary
from hearthmark.operators.topics import Topics, topic_columns
from hearthmark.sources.storage import temporary_table
from hearthmark.sources.tables import small_splits

logger = logging.getLogger(__name__)

# The non-topic features, followed by the full set of 67 that models use by default.
HANDCRAFTED_FEATURES = (
    *NUMERIC_COLUMNS,
    *ENGINEERED_NUMERIC_FEATURES,
    *map(code_column, ENCODED_COLUMNS),
    *DESCRIPTION_FEATURES,
)
MODEL_FEATURES = (*HANDCRAFTED_FEATURES, *topic_columns())


def with_row_features(df: DataFrame) -> DataFrame:
    """Add `clean_text` and all features that can be computed from a single row.

    Missing numeric columns are added as nulls.
    """
    columns = df.columns
    missing = {
        name: lit(None).cast("double")
        for name in NUMERIC_COLUMNS
        if name not in columns
    }
    text = clean_text_in_batches(col("description"))
    cleaned_df = df.withColumns({**missing, "clean_text": text})
    enriched_df = cleaned_df.withColumn(
        "_wording", description_feature_struct(col("clean_text"))
    )
    return enriched_df.withColumns(
        {
            **engineered_features(),
            LEAKY_FEATURE: approximate_price_per_sqft(columns),
            **{name: col("_wording")[name] for name in DESCRIPTION_FEATURES},
        }
    ).drop("_wording")


@dataclass(frozen=True)
class ListingPreprocessing:
    """The fitted preprocessing stages that convert a listing to a feature vector."""

    codes: CategoryCodes
    vocabulary: Vocabulary
    topics: Topics
    scaling: Scaling

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaling.features

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector column. Supports streaming DataFrames."""
        encoded_df = _apply_tfidf_and_encoding(
            with_row_features(df), self.codes, self.vocabulary
        )
        scaled_df = self.scaling.transform(self.topics.transform(encoded_df))
        return scaled_df.select(*df.columns, "features")

    def save(self, spark: SparkSession, path: str) -> None:
        call_concurrently(
            spark,
            partial(self.codes.save, f"{path}/codes"),
            partial(self.vocabulary.save, spark, f"{path}/vocabulary"),
            partial(self.topics.save, spark, f"{path}/topics"),
            partial(self.scaling.save, spark, f"{path}/scaling"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        stages = call_concurrently(
            spark,
            partial(CategoryCodes.load, spark, f"{path}/codes", ENCODED_COLUMNS),
            partial(Vocabulary.load, spark, f"{path}/vocabulary"),
            partial(Topics.load, spark, f"{path}/topics"),
            partial(Scaling.load, spark, f"{path}/scaling"),
        )
        return cls(*stages)


def prepare_listings(
    listings: DataFrame,
    stop_words: DataFrame,
    include_leaky: bool = False,
    **options: Unpack[splits.TrainingOptions],
) -> tuple[ListingPreprocessing, LabeledDataset]:
    """Fit the preprocessing, then build and split the dataset of listings with a positive price.

    Category codes, vocabulary, topics and scaling do not use the price. By default they are fitted
    on all listings so that every listed category is known at scoring time; `fit_on="train"`
    excludes the test rows. `include_leaky` adds the only feature derived from the price.
    """
    with _fit_and_cache_features(listings, stop_words, include_leaky, **options) as (
        preprocessing,
        unscaled_df,
    ):
        priced_df = preprocessing.scaling.transform(
            unscaled_df.filter(col("price_cr") > 0)
        )
        # Scaled rows are several times their stored size, and every fit reads these partitions.
        with small_splits(listings.sparkSession):
            return preprocessing, LabeledDataset.store(
                priced_df, "price_cr", log_label=True
            )


def fit_preprocessing(
    listings: DataFrame,
    stop_words: DataFrame,
    **options: Unpack[splits.TrainingOptions],
) -> ListingPreprocessing:
    """Fit the same preprocessing as `prepare_listings` without building the labelled dataset."""
    with _fit_and_cache_features(
        listings, stop_words, include_leaky=False, **options
    ) as (preprocessing, _):
        return preprocessing


@contextmanager
def _fit_and_cache_features(
    listings: DataFrame,
    stop_words: DataFrame,
    include_leaky: bool,
    test_share: float = splits.TEST_FRACTION,
    seed: int = splits.DEFAULT_SEED,
    fit_on: splits.FitScope = "all",
) -> Iterator[tuple[ListingPreprocessing, DataFrame]]:
    """Yield the fitted preprocessing and the unscaled features, which are stored until exit."""
    spark = listings.sparkSession
    split = splits.split_name(col("listing_id"), test_share, seed=seed)
    fit_filter = splits.in_fit_scope(fit_on)
    features = (*MODEL_FEATURES, LEAKY_FEATURE) if include_leaky else MODEL_FEATURES

    df = with_row_features(listings).withColumn("split_name", split)
    codes, vocabulary = call_concurrently(
        spark,
        partial(CategoryCodes.fit, df.filter(fit_filter), ENCODED_COLUMNS),
        partial(Vocabulary.fit, df.filter(fit_filter), "clean_text", stop_words),
    )

    tfidf_df = vocabulary.transform(df.filter(fit_filter), "clean_text")
    with small_splits(spark):
        topics = Topics.fit(tfidf_df, len(vocabulary))

    # Recompute TF-IDF vectors instead of caching: they are several times the size of all features.
    features_df = topics.transform(_apply_tfidf_and_encoding(df, codes, vocabulary))
    with _cache_features(features_df, features) as unscaled_df:
        scaling = Scaling.fit(unscaled_df.filter(fit_filter), features)
        logger.info(
            "built %d features from %d terms", len(scaling.features), len(vocabulary)
        )
        yield ListingPreprocessing(codes, vocabulary, topics, scaling), unscaled_df


@contextmanager
def _cache_features(rows: DataFrame, features: Sequence[str]) -> Iterator[DataFrame]:
    """Materialise the features as one array column, which reads faster than dozens of columns."""
    passthrough_cols = ("listing_id", "split_name", "price_cr")
    values = array(*(col(name).cast("double") for name in features))
    with temporary_table(
        rows.select(*passthrough_cols, values.alias("values"))
    ) as table:
        feature_exprs = (
            f"`values`[{index}] AS {name}" for index, name in enumerate(features)
        )
        yield table.selectExpr(*passthrough_cols, *feature_exprs)


def _apply_tfidf_and_encoding(
    rows: DataFrame, codes: CategoryCodes, vocabulary: Vocabulary
) -> DataFrame:
    return codes.transform(vocabulary.transform(rows, "clean_text"))
