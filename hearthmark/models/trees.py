"""Random forests and gradient-boosted trees, trained with Spark ML up to a size threshold."""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from hearthmark.concurrency import map_concurrently
from hearthmark.functions.numeric import sum_columns
from hearthmark.functions.splits import DEFAULT_SEED
from hearthmark.models import deep_forest, staggered_boosting
from hearthmark.models.base import Model, repartition_by_hash
from hearthmark.models.branches import Splitter
from hearthmark.sources.storage import ManagedFolder, StoragePath, get_checkpoint_dir


class _TaskLayout(NamedTuple):
    """Determines how many tasks the training data is partitioned across.

    At every tree level, each task shuffles statistics for every open node, regardless of its row
    count. To limit that overhead, use one task per `min_rows` rows up to `few_tasks` tasks, and add
    more only once each holds `max_rows` rows.
    """

    min_rows: int
    few_tasks: int
    max_rows: int

    def n_tasks(self, n_rows: int) -> float:
        return max(min(n_rows / self.min_rows, self.few_tasks), n_rows / self.max_rows)


# Forest layouts differ because deep trees have many more open nodes and subforests run concurrently.
_BOOSTING_LAYOUT = _TaskLayout(min_rows=10_000, few_tasks=8, max_rows=320_000)
_FOREST_LAYOUT = _TaskLayout(min_rows=40_000, few_tasks=2, max_rows=400_000)
_DEEP_FOREST_LAYOUT = _TaskLayout(min_rows=20_000, few_tasks=12, max_rows=200_000)

# Spark ML shuffles a full histogram from every task for every node. Beyond this many leaves in a
# forest, that costs far more than repartitioning the rows by branch.
_MAX_SPARK_ML_LEAVES = 500_000
# Maximum trees * rows for Spark ML boosting, which runs a job and a shuffle for every tree level.
_MAX_SPARK_ML_TREE_ROWS = 5_000_000

# Split points are quantiles, so any encoded value shared by 1% of the rows can be isolated.
_MAX_BINS = 128

# Process-wide limit across all forests. More concurrent subforests would only use more memory and
# queue their long tasks ahead of the short tasks of other fits.
_MAX_CONCURRENT_SUBFORESTS = 6
_SUBFOREST_SEMAPHORE = threading.BoundedSemaphore(_MAX_CONCURRENT_SUBFORESTS)


@dataclass(frozen=True)
class ForestModel:
    """A random forest that averages the predictions of all trees in several subforests."""

    groves: Sequence[RandomForestRegressionModel]

    def transform(self, df: DataFrame) -> DataFrame:
        prediction_cols = [f"_vote_{index}" for index in range(len(self.groves))]
        for subforest, col_name in zip(self.groves, prediction_cols, strict=True):
            df = subforest.transform(df).withColumnRenamed("prediction", col_name)
        mean = sum_columns(
            col(col_name) * weight
            for col_name, weight in zip(prediction_cols, self._shares(), strict=True)
        )
        return df.withColumn("prediction", mean).drop(*prediction_cols)

    def importances(self, spark: SparkSession) -> np.ndarray:
        """Return feature importances as each feature's fraction of the total error reduction."""
        subforest_importances = [
            subforest.featureImportances.toArray() for subforest in self.groves
        ]
        return np.average(subforest_importances, axis=0, weights=self._shares())

    def save(self, spark: SparkSession, path: str) -> None:
        map_concurrently(
            spark,
            lambda index: self.groves[index].save(f"{path}/grove-{index:04d}"),
            range(len(self.groves)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        paths = [
            f"{path}/{name}" for name in sorted(StoragePath(spark, path).child_names())
        ]
        return cls(map_concurrently(spark, RandomForestRegressionModel.load, paths))

    def _shares(self) -> list[float]:
        tree_counts = [subforest.getNumTrees for subforest in self.groves]
        return [n_trees / sum(tree_counts) for n_trees in tree_counts]


@dataclass(frozen=True)
class RandomForest:
    """Averages deep trees, each trained on its own bootstrap sample of all rows.

    Spark ML sends every unfinished tree to every task at every level, which for hundreds of deep
    trees exceeds the size of the data. The trees are independent, so they are trained as
    concurrent subforests. Forests that may have a very large number of leaves are trained branch
    by branch instead; see `deep_forest`. `max_depth` bounds the model size regardless of row count.
    """

    n_trees: int
    max_depth: int
    min_rows_per_leaf: int
    features_per_split: str
    max_bins: int = _MAX_BINS
    n_groves: int = _MAX_CONCURRENT_SUBFORESTS
    seed: int = DEFAULT_SEED

    def fit(self, rows: DataFrame) -> Model:
        n_rows = rows.count()
        max_leaves = self.n_trees * min(
            2**self.max_depth, n_rows / self.min_rows_per_leaf
        )
        within_limits = (
            self.max_depth <= deep_forest.MAX_DEPTH
            and self.max_bins <= deep_forest.MAX_BINS
        )
        if within_limits and max_leaves > _MAX_SPARK_ML_LEAVES:
            return self._grow_by_branch(rows, n_rows)
        return self._grow_in_groves(rows, n_rows)

    def _grow_by_branch(
        self, rows: DataFrame, n_rows: int
    ) -> deep_forest.DeepForestModel:
        n_features = len(rows.select("features").first()[0])
        n_candidates = _feature_subset_size(self.features_per_split, n_features)
        splitter = Splitter(
            n_features,
            n_candidates,
            self.max_bins,
            self.min_rows_per_leaf,
            self.max_depth,
        )
        sharded_df = _shard_training_rows(rows, _DEEP_FOREST_LAYOUT.n_tasks(n_rows))
        return deep_forest.fit_forest(
            rows, sharded_df, n_rows, self.n_trees, splitter, self.seed
        )

    def _grow_in_groves(self, rows: DataFrame, n_rows: int) -> ForestModel:
        n_tasks = _FOREST_LAYOUT.n_tasks(n_rows)
        rows = _shard_training_rows(rows, n_tasks)
        n_subforests = min(self.n_groves, self.n_trees)
        # Each subforest caches its own copy of the data, so concurrency only helps when a single
        # subforest cannot saturate the cluster.
        concurrency = (
            n_subforests
            if n_tasks <= rows.sparkSession.sparkContext.defaultParallelism
            else 1
        )

        def fit_subforest(index: int) -> RandomForestRegressionModel:
            estimator = RandomForestRegressor(
                numTrees=len(range(index, self.n_trees, n_subforests)),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_rows_per_leaf,
                featureSubsetStrategy=self.features_per_split,
                maxBins=self.max_bins,
                cacheNodeIds=True,
                # Spark adds the partition index to the seed, so space the subforest seeds far apart.
                seed=self.seed + index * 1_000_000_007,
            )
            with _SUBFOREST_SEMAPHORE:
                return estimator.fit(rows)

        return ForestModel(
            map_concurrently(
                rows.sparkSession, fit_subforest, range(n_subforests), concurrency
            )
        )


@dataclass(frozen=True)
class BoostedModel:
    fitted: GBTRegressionModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.transform(df)

    def importances(self, spark: SparkSession) -> np.ndarray:
        """Return feature importances as each feature's fraction of the total error reduction.

        Spark ML's built-in importances weight all trees equally. However, the first tree reduces
        the error by its full split gain, while a later tree with weight w reduces it by only
        w * (1 - w) times its gain. Gains are read from the saved model's node data because the
        Python API does not expose them.
        """
        step_size = self.fitted.getStepSize()
        gain_weight = when(col("treeID") == 0, 1.0).otherwise(
            step_size * (1 - step_size)
        )
        temp_dir = ManagedFolder(spark, get_checkpoint_dir(spark), "boosted-trees")
        try:
            self.fitted.save(f"{temp_dir.path}/model")
            gain_by_feature = dict(
                spark.read.parquet(f"{temp_dir.path}/model/data")
                .groupBy("nodeData.split.featureIndex")
                .agg(
                    F.sum(gain_weight * col("nodeData.gain") * col("nodeData.rawCount"))
                )
                .collect()
            )
        finally:
            temp_dir.remove()
        gains = np.array(
            [gain_by_feature.get(i, 0.0) for i in range(self.fitted.numFeatures)]
        )
        return gains / (gains.sum() or 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        self.fitted.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(GBTRegressionModel.load(path))


@dataclass(frozen=True)
class GradientBoosting:
    """Sums shallow trees, each fitted to the earlier trees' residuals and scaled by `learning_rate`.

    `row_share` is the fraction of rows sampled per tree, and `feature_share` is the fraction of
    features sampled per split. Large ensembles on large inputs are pipelined, with several trees
    growing at once, one level apart; see `staggered_boosting`.
    """

    n_trees: int
    max_depth: int
    learning_rate: float
    row_share: float
    feature_share: float = 1.0
    max_bins: int = _MAX_BINS
    seed: int = DEFAULT_SEED

    def fit(self, rows: DataFrame) -> Model:
        n_rows = rows.count()
        sharded_df = _shard_training_rows(rows, _BOOSTING_LAYOUT.n_tasks(n_rows))
        is_depth_supported = 0 < self.max_depth <= staggered_boosting.MAX_DEPTH
        is_large = self.n_trees * n_rows > _MAX_SPARK_ML_TREE_ROWS
        if is_large and is_depth_supported and self.max_bins <= deep_forest.MAX_BINS:
            return self._grow_staggered(rows, sharded_df, n_rows)
        return self._grow_in_turn(sharded_df)

    def _grow_staggered(
        self, rows: DataFrame, sharded_df: DataFrame, n_rows: int
    ) -> Model:
        n_features = len(rows.select("features").first()[0])
        n_candidates = math.ceil(self.feature_share * n_features)
        splitter = Splitter(n_features, n_candidates, self.max_bins, 1, self.max_depth)
        # As in Spark ML, the first tree is fitted to the label without shrinkage.
        learning_rates = [1.0] + [self.learning_rate] * (self.n_trees - 1)
        return staggered_boosting.fit_boosted_trees(
            rows,
            sharded_df,
            n_rows,
            learning_rates,
            self.row_share,
            splitter,
            self.seed,
        )

    def _grow_in_turn(self, sharded_df: DataFrame) -> BoostedModel:
        estimator = GBTRegressor(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            # Spark ML fits trees to the squared-error gradient, which is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.max_bins,
            seed=self.seed,
        )
        return BoostedModel(estimator.fit(sharded_df))


def _feature_subset_size(strategy: str, n_features: int) -> int:
    """Return the number of candidate features per split for a Spark ML `featureSubsetStrategy`."""
    size_by_strategy = {
        "all": n_features,
        "auto": n_features / 3,
        "onethird": n_features / 3,
        "sqrt": math.sqrt(n_features),
        "log2": max(1, math.log2(n_features)),
    }
    if strategy.isdigit():
        return min(int(strategy), n_features)
    return math.ceil(
        size_by_strategy.get(strategy.lower()) or float(strategy) * n_features
    )


def _shard_training_rows(rows: DataFrame, n_tasks: float) -> DataFrame:
    # Spark ML only truncates its growing lineage if the session has a checkpoint directory.
    get_checkpoint_dir(rows.sparkSession)
    return repartition_by_hash(rows.select("listing_id", "features", "label"), n_tasks)
