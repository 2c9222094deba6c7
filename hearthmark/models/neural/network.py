"""Distributed neural network training and scoring.

Rows are hash-partitioned by id once, into shards of about `local_steps` batches. In each round,
every replica runs Adam over one shard, starting from the same broadcast state. The replica states
are then averaged, and block momentum compensates for the steps running in parallel (Chen and Huo,
"Scalable training of deep learning machines by incremental block training", 2016). Larger inputs
get more replicas, then larger shards, then more averaging rounds per epoch. The batch size never
grows, and results do not depend on the input partitioning or the cluster. Task retries are
deterministic. The state size depends only on the architecture and is a few megabytes.
"""

import io
import logging
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from hearthmark.functions.splits import DEFAULT_SEED, VALIDATION
from hearthmark.models.base import repartition_by_hash, label_statistics
from hearthmark.models.neural import adam
from hearthmark.models.neural.architectures import ARCHITECTURES, Architecture
from hearthmark.models.neural.layers import BatchContext, Weights
from hearthmark.models.neural.objective import Objective
from hearthmark.models.neural.schedule import Schedule, best_epoch
from hearthmark.operators.blocks import Block, CachedBlocks, Sums, scale_sums
from hearthmark.sources.storage import StoragePath

logger = logging.getLogger(__name__)

# Batch norm running statistics are excluded from momentum, which could make a variance negative.
_RUNNING_STATISTICS = (".mean", ".variance")

# Each averaging round is a Spark job, so only add rounds once shards reach their maximum size.
_BASE_AVERAGING_ROUNDS = 2
# Maximum shard size, as a multiple of `local_steps` batches.
_MAX_SHARD_SIZE_FACTOR = 16
# Short enough that a non-negligible Adam moment cannot decay to a subnormal between flushes.
_STEPS_PER_FLUSH = 320


class EpochMetrics(NamedTuple):
    """Learning curve metrics for one epoch. Both losses include the L2 penalty.

    Training metrics are averaged over the epoch's batches with dropout enabled. Validation
    metrics are computed with the weights at the end of the epoch.
    """

    epoch: int
    learning_rate: float
    train_loss: float
    val_loss: float
    train_mae: float
    val_mae: float


@dataclass(frozen=True)
class NetworkModel:
    """A trained network with its weights as of `epoch`. Predicts `output * scale + offset`."""

    architecture: str
    weights: Weights
    offset: float
    scale: float
    epoch: int

    def transform(self, df: DataFrame) -> DataFrame:
        architecture = ARCHITECTURES[self.architecture]
        weights = self.weights

        @arrow_udf("float")
        def predict_udf(features: pa.Array) -> pa.Array:
            # The low-order bits of a double depend on the row's position in its batch. Round to
            # float32 so that identical features get identical predictions.
            return pa.array(
                architecture.outputs(weights, _to_feature_matrix(features)).astype(
                    np.float32
                )
            )

        output = predict_udf(vector_to_array(col("features"))).cast("double")
        return df.withColumn("prediction", output * self.scale + self.offset)

    def importances(self, spark: SparkSession) -> None:
        return None

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            name: value for name, value in vars(self).items() if name != "weights"
        }
        archive = io.BytesIO()
        np.savez(archive, **metadata, **self.weights)
        StoragePath(spark, f"{path}/network.npz").write_bytes(archive.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        arrays = dict(
            np.load(io.BytesIO(StoragePath(spark, f"{path}/network.npz").read_bytes()))
        )
        metadata = {
            name: arrays.pop(name).item()
            for name in ("architecture", "offset", "scale", "epoch")
        }
        return cls(weights=arrays, **metadata)


@dataclass(frozen=True)
class Network:
    """A neural network estimator and its training hyperparameters.

    Rows whose `split_name` is `validation` are held out. Their loss, optionally including the L2
    penalty, drives the schedule and selects the best weights. If there are no validation rows,
    training fails unless `may_validate_on_training` allows falling back to the training set.

    `n_replicas` tasks train in parallel on a small table and up to `max_replicas` on a large one,
    so raise `max_replicas` on a large cluster. Set `momentum` to about 1 - 1 / `n_replicas` or
    slightly higher.
    """

    architecture: str
    objective: Objective
    schedule: Schedule
    batch_size: int
    standardise_label: bool = False
    validate_with_penalty: bool = False
    may_validate_on_training: bool = False
    n_replicas: int = 4
    local_steps: int = 256
    momentum: float = 0.75
    seed: int = DEFAULT_SEED
    max_replicas: int = 12

    def layout(self, n_rows: int) -> tuple[int, int]:
        """Return (averaging rounds per epoch, replicas per round) for `n_rows` training rows."""
        n_shards = n_rows / (self.local_steps * self.batch_size)
        if n_shards <= _BASE_AVERAGING_ROUNDS * self.n_replicas:
            return math.ceil(n_shards / self.n_replicas), self.n_replicas
        target_replicas = self.n_replicas * math.ceil(
            n_shards / _BASE_AVERAGING_ROUNDS / self.n_replicas
        )
        n_replicas = max(self.n_replicas, min(target_replicas, self.max_replicas))
        n_rounds = math.ceil(n_shards / n_replicas / _MAX_SHARD_SIZE_FACTOR)
        return max(_BASE_AVERAGING_ROUNDS, n_rounds), n_replicas

    def fit(self, rows: DataFrame) -> NetworkModel:
        return self.train(rows)[0]

    def train(
        self,
        rows: DataFrame,
        on_improvement: Callable[[NetworkModel], None] = lambda model: None,
    ) -> tuple[NetworkModel, list[EpochMetrics]]:
        """Train the network and return the best model and the per-epoch metrics.

        `on_improvement` is called with each new best model.
        """
        is_validation = col("split_name") == VALIDATION
        train_df = rows.filter(~is_validation)
        val_df = rows.filter(is_validation)
        if val_df.isEmpty():
            if not self.may_validate_on_training:
                raise ValueError("there are no validation rows")
            val_df = train_df

        label_stats = label_statistics(train_df)
        label_scale = (
            label_stats.std if self.standardise_label and label_stats.std > 0 else 1.0
        )
        # Round to float32 to drop the low-order bits, which depend on summation order.
        offset, scale = np.float32([label_stats.mean, label_scale]).tolist()
        layout = self.layout(label_stats.n_rows)
        n_shards = math.prod(layout)
        n_features = len(train_df.first()["features"])
        train_df = _prepare_inputs(
            repartition_by_hash(train_df, n_shards), offset, scale
        )
        val_df = _prepare_inputs(
            repartition_by_hash(val_df, n_shards / 4), offset, scale
        )

        history = []
        for metrics, weights, is_best in self._epochs(
            train_df, val_df, layout, n_features
        ):
            logger.debug("%s", metrics)
            history.append(metrics)
            if is_best:
                best_model = NetworkModel(
                    self.architecture, weights, offset, scale, metrics.epoch
                )
                on_improvement(best_model)
        return best_model, history

    def _epochs(
        self,
        train_df: DataFrame,
        val_df: DataFrame,
        layout: tuple[int, int],
        n_features: int,
    ) -> Iterator[tuple[EpochMetrics, Weights, bool]]:
        architecture = ARCHITECTURES[self.architecture]
        task = _PartitionTask(architecture, self.objective, self.batch_size, self.seed)
        spark = train_df.sparkSession
        weights = architecture.initial_weights(n_features, self.seed)
        state = adam.initial_state(weights)
        val_losses = []
        train_blocks = CachedBlocks(train_df, _to_block)
        val_blocks = CachedBlocks(val_df, _to_block)
        with train_blocks, val_blocks:
            while not self.schedule.is_finished(val_losses):
                epoch, lr = len(val_losses) + 1, self.schedule.next_rate(val_losses)
                shard_order = np.random.default_rng([self.seed, epoch]).permutation(
                    math.prod(layout)
                )
                train_sums = Counter()
                for shard_ids in shard_order.reshape(layout).tolist():
                    with _broadcast(spark, state) as state_bc:
                        sums = train_blocks.sum_over(
                            shard_ids, partial(task.learn, state_bc, epoch, lr)
                        )
                    if sums["n_rows"]:
                        state = scale_sums(sums.pop("state"), 1 / sums["n_rows"])
                        previous_weights, weights = weights, state["weights"]
                        state["weights"] = self._carried_on(previous_weights, weights)
                        train_sums.update(sums)
                with _broadcast(spark, weights) as weights_bc:
                    val_means = _mean_per_row(
                        val_blocks.sum(partial(task.check, weights_bc))
                    )

                train_means = _mean_per_row(train_sums)
                penalty = self.objective.penalty(architecture, weights)
                train_loss, val_loss = (
                    train_means["loss"] + penalty,
                    val_means["loss"] + penalty,
                )
                val_losses.append(
                    val_loss if self.validate_with_penalty else val_means["loss"]
                )
                metrics = EpochMetrics(
                    epoch,
                    lr,
                    train_loss,
                    val_loss,
                    train_means["mae"],
                    val_means["mae"],
                )
                yield metrics, weights, best_epoch(val_losses) == epoch

    def _carried_on(
        self, previous_weights: Weights, averaged_weights: Weights
    ) -> Weights:
        """Apply block momentum to the averaged weights to get the next round's starting weights."""
        return {
            name: (
                values
                if name.endswith(_RUNNING_STATISTICS)
                else values + self.momentum * (values - previous_weights[name])
            )
            for name, values in averaged_weights.items()
        }


@dataclass(frozen=True)
class _PartitionTask:
    """Per-partition training and evaluation. All results are sums over the partition's rows."""

    architecture: Architecture
    objective: Objective
    batch_size: int
    seed: int

    def learn(
        self,
        state_bc: Broadcast,
        epoch: int,
        lr: float,
        partition_id: int,
        blocks: Iterator[Block],
    ) -> Sums:
        replica = adam.Replica(state_bc.value)
        state = replica.state
        rng = np.random.default_rng([self.seed, epoch, partition_id])
        batch_errors = []
        for features, labels in blocks:
            row_order = rng.permutation(len(labels))
            for batch in np.array_split(
                row_order, math.ceil(len(row_order) / self.batch_size)
            ):
                ctx = BatchContext(state["weights"], rng, replica.gradients)
                batch_errors.append(
                    self.objective.backpropagate(
                        self.architecture, features[batch], labels[batch], ctx
                    )
                )
                replica.update(lr)
                if len(batch_errors) % _STEPS_PER_FLUSH == 0:
                    adam.flush_to_zero(state)
        adam.flush_to_zero(state)
        sums = self._error_sums(batch_errors)
        return {**sums, "state": scale_sums(state, sums["n_rows"])}

    def check(self, weights_bc: Broadcast, _: int, blocks: Iterator[Block]) -> Sums:
        weights = weights_bc.value
        return self._error_sums(
            self.architecture.outputs(weights, features) - labels
            for features, labels in blocks
        )

    def _error_sums(self, batch_errors: Iterable[np.ndarray]) -> Sums:
        errors = np.concatenate([np.empty(0), *batch_errors])
        return {
            "n_rows": len(errors),
            "loss": float(self.objective.losses(errors).sum()),
            "mae": float(np.abs(errors).sum()),
        }


@contextmanager
def _broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    value_bc = spark.sparkContext.broadcast(value)
    try:
        yield value_bc
    finally:
        value_bc.destroy()


def _prepare_inputs(df: DataFrame, offset: float, scale: float) -> DataFrame:
    return df.select(
        vector_to_array(col("features"), "float32").alias("features"),
        ((col("label") - offset) / scale).cast("float").alias("label"),
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _to_block(batch: pa.RecordBatch) -> Block:
    return _to_feature_matrix(batch["features"]), batch["label"].to_numpy()


def _mean_per_row(sums: Sums) -> Sums:
    return scale_sums(sums, 1 / sums["n_rows"])
