"""An interpretable text quality classifier whose predictions come from small lookup tables."""

from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from hearthmark.llm.additive_model import AdditiveModel, BoostingSettings
from hearthmark.llm.arrays import iter_utf8_texts
from hearthmark.llm.model_files import read_model, write_model
from hearthmark.llm.text_statistics import STATISTIC_NAMES, text_statistics
from hearthmark.llm.training_samples import sample_ids, join_texts


@dataclass(frozen=True)
class QualityClassifier:
    """An additive model over `text_statistics` features; the text is its only input."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> Self:
        """Train on a hash-based sample of at most `max_examples` labelled documents.

        `labels` has `doc_id` and `quality`. Labels other than 0 and 1, and labels with no matching
        document, are ignored. Rows are deduplicated by id, keeping the minimum label and feature
        vector. With no training examples, every text scores 0.5. Other columns are ignored.
        """

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(_compute_feature_matrix(texts)), pa.list_(pa.float64())
            )

        labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        sample = sample_ids(
            labels_by_doc.agg(F.min("quality").alias("quality")), max_examples
        )
        examples = (
            join_texts(sample, docs)
            .withColumn("statistics", extract_features("text"))
            .groupBy("doc_id", "quality")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = examples["statistics"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, len(STATISTIC_NAMES))
        return cls(
            AdditiveModel.fit(features, examples["quality"].to_numpy(), settings)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality; null is treated as empty."""

        @arrow_udf("double")
        def quality_scores(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(_compute_feature_matrix(texts)))

        return quality_scores(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lookup tables and the feature names that their terms refer to by index."""
        fields = {"statistics": STATISTIC_NAMES, **asdict(self)}
        write_model(spark, path, type(self).__name__, fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = read_model(spark, path, cls.__name__)
        if tuple(fields["statistics"]) != STATISTIC_NAMES:
            raise ValueError(f"{path} was fitted on other text statistics")
        return cls(AdditiveModel.from_fields(fields["model"]))


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    rows = [text_statistics(text) for text in iter_utf8_texts(texts)]
    return np.array(rows).reshape(-1, len(STATISTIC_NAMES))
