"""The labelled dataset shared by all models of a market."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, log1p

from hearthmark.functions.splits import TEST
from hearthmark.models.base import Model
from hearthmark.sources.storage import checkpoint


@dataclass(frozen=True)
class LabeledDataset:
    """Labelled feature vectors with their split assignments.

    `rows` has the columns `listing_id`, `split_name`, `actual` (the price), `label` and `features`.
    The label is ln(1 + price) if `log_label` is set, and the price otherwise.
    """

    rows: DataFrame
    log_label: bool

    @classmethod
    def store(cls, listings: DataFrame, price_col: str, log_label: bool) -> Self:
        """Checkpoint the dataset so features are computed once and survive executor loss."""
        label = log1p(price_col) if log_label else col(price_col)
        labeled_df = listings.select(
            "listing_id",
            "split_name",
            col(price_col).alias("actual"),
            label.alias("label"),
            "features",
        )
        return cls(checkpoint(labeled_df), log_label)

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield a cached copy of the dataset for repeated reads, and unpersist it on exit."""
        cached_df = self.rows.select("*").persist()
        try:
            yield replace(self, rows=cached_df)
        finally:
            cached_df.unpersist()

    @property
    def training(self) -> DataFrame:
        """The training and validation rows."""
        return self.rows.filter(col("split_name") != TEST)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split_name") == TEST)

    def predict(self, model: Model, df: DataFrame) -> DataFrame:
        """Score `df`, returning `listing_id`, `split_name`, `actual` and the `predicted` price."""
        price = expm1("prediction") if self.log_label else col("prediction")
        scored_df = model.transform(df)
        return scored_df.select(
            "listing_id", "split_name", "actual", price.alias("predicted")
        )
