"""Tests for neural network gradients, learning rate scheduling and distributed training."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from hearthmark.models.neural import adam
from hearthmark.models.neural.architectures import ARCHITECTURES
from hearthmark.models.neural.layers import BatchContext
from hearthmark.models.neural.network import Network
from hearthmark.models.neural.objective import Objective
from hearthmark.models.neural.schedule import Schedule, best_epoch
from hearthmark.operators.blocks import CachedBlocks
from tests.helpers import make_labelled_df, collect_predictions

RNG = np.random.default_rng(2)
FEATURES = RNG.normal(size=(6000, 3))
LABELS = 1000 + 100 * (FEATURES[:, 0] * FEATURES[:, 1] + np.abs(FEATURES[:, 2]))
N_VALIDATION = 1000
NETWORK = Network(
    "perceptron",
    Objective(l2=1e-5),
    Schedule(max_epochs=5, patience=3),
    batch_size=32,
    standardise_label=True,
)


@pytest.fixture(scope="module")
def rows(spark):
    split = when(col("listing_id") < N_VALIDATION, "validation").otherwise("train")
    return make_labelled_df(spark, FEATURES, LABELS).withColumn("split_name", split)


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_match_finite_differences(name):
    architecture = ARCHITECTURES[name]
    objective = Objective(l2=1e-3, huber_threshold=1.0)
    features = FEATURES[:16]
    labels = 2 * FEATURES[16:32, 0]
    initial_weights = architecture.initial_weights(n_features=3, seed=0)
    weights = {key: array.astype(float) for key, array in initial_weights.items()}

    def compute_loss_and_gradients(params):
        ctx = BatchContext(params, np.random.default_rng(5))
        errors = objective.backpropagate(architecture, features, labels, ctx)
        return (
            objective.losses(errors).mean() + objective.penalty(architecture, params),
            ctx.gradients,
        )

    gradients = compute_loss_and_gradients(weights)[1]
    assert set(gradients) == {
        key for key in weights if not key.endswith((".mean", ".variance"))
    }
    for key, gradient in gradients.items():
        delta = 1e-8 * np.random.default_rng(6).normal(size=gradient.shape)
        loss_plus = compute_loss_and_gradients({**weights, key: weights[key] + delta})[
            0
        ]
        loss_minus = compute_loss_and_gradients({**weights, key: weights[key] - delta})[
            0
        ]
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4, abs=1e-14
        )


def test_gradient_norms_are_clipped():
    architecture = ARCHITECTURES["perceptron"]
    ctx = BatchContext(architecture.initial_weights(3, 0), np.random.default_rng(0))
    Objective(l2=0, max_gradient_norm=1).backpropagate(
        architecture, FEATURES[:8], LABELS[:8], ctx
    )
    assert max(map(np.linalg.norm, ctx.gradients.values())) == pytest.approx(1)


def test_adam_first_step_size_equals_learning_rate():
    state = adam.initial_state({"w": np.zeros(2)})
    adam.update(state, {"w": np.array([50.0, -0.5])}, rate=0.1)
    np.testing.assert_allclose(state["weights"]["w"], [-0.1, 0.1], rtol=1e-4)


def test_schedule_halves_learning_rate_on_plateau_and_stops_early():
    schedule = Schedule(max_epochs=150, patience=20, halving_patience=8)
    losses = [3.0, 2.0] + [2.0] * 20
    rates = [schedule.next_rate(losses[:epoch]) for epoch in range(len(losses))]
    assert rates == [1e-3] * 10 + [5e-4] * 8 + [2.5e-4] * 4
    assert best_epoch(losses) == 2
    assert schedule.is_finished(losses) and not schedule.is_finished(losses[:-1])
    assert schedule.is_finished([-float(epoch) for epoch in range(150)])
    assert schedule.next_rate([1.0] * 140) == 1e-6
    assert schedule.next_rate([2.0] * 8 + [1.0] * 8) == 1e-3


def test_cached_blocks_sum_aggregates_across_partitions(spark):
    def sum_partition(_, blocks):
        return {
            "inner": {"total": float(sum(ids.sum() for (ids,) in blocks))},
            "partitions": 1,
        }

    ids_df = spark.range(0, 30, 1, 40)
    with CachedBlocks(ids_df, lambda batch: (batch["id"].to_numpy(),)) as blocks:
        assert blocks.sum(sum_partition) == {"inner": {"total": 435}, "partitions": 40}


def test_training_is_unaffected_by_cache_eviction(spark, rows):
    def evict_cached_blocks(_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    network = replace(NETWORK, schedule=Schedule(max_epochs=3, patience=3))
    assert network.train(rows, evict_cached_blocks)[1] == network.train(rows)[1]


def test_validation_falls_back_to_training_rows_only_when_enabled(rows):
    network = replace(NETWORK, schedule=Schedule(max_epochs=2, patience=2))
    train_only_df = rows.filter("listing_id >= 5999")
    with pytest.raises(ValueError, match="no validation rows"):
        network.train(train_only_df)
    assert (
        len(replace(network, may_validate_on_training=True).train(train_only_df)[1])
        == 2
    )


def test_model_is_independent_of_partitioning(rows):
    network = replace(
        NETWORK, schedule=Schedule(max_epochs=2, patience=2), local_steps=16
    )
    expected, *others = (
        collect_predictions(network.fit(rows.repartition(n)), rows) for n in (1, 4, 16)
    )
    for predictions in others:
        np.testing.assert_array_equal(predictions, expected)


def test_epoch_covers_all_training_rows_and_respects_batch_size(spark, rows):
    n_batches, n_rows, n_oversized = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )

    class CountingObjective(Objective):
        def backpropagate(self, architecture, features, labels, ctx):
            n_batches.add(1)
            n_rows.add(len(labels))
            n_oversized.add(len(labels) > 4)
            return super().backpropagate(architecture, features, labels, ctx)

    one_epoch = Schedule(max_epochs=1, patience=1)
    replace(
        NETWORK, objective=CountingObjective(l2=0), schedule=one_epoch, batch_size=4
    ).fit(rows)
    assert (n_rows.value, n_oversized.value) == (5000, 0)
    assert n_batches.value == pytest.approx(5000 / 4, abs=8)


def test_large_table_uses_more_replicas_and_few_averaging_rounds(rows, monkeypatch):
    original_sum_over = CachedBlocks.sum_over
    averaging_rounds = []

    def spy_sum_over(blocks, partitions, partition_fn):
        sums = original_sum_over(blocks, partitions, partition_fn)
        averaging_rounds.append((len(partitions), sums["n_rows"]))
        return sums

    monkeypatch.setattr(CachedBlocks, "sum_over", spy_sum_over)
    replace(NETWORK, schedule=Schedule(max_epochs=1, patience=1), local_steps=2).fit(
        rows
    )
    n_replicas, n_rows = zip(*averaging_rounds, strict=True)
    assert (n_replicas, sum(n_rows)) == ((12, 12), 5000)
