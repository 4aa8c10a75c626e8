"""A small neural network for regression, trained across executors by parameter averaging.

Spark ML has no neural regressor. This module partitions the examples into shards of bounded size. In
each epoch, every shard trains the current weights on all of its rows, and Spark averages the results
(McDonald et al. 2010; McMahan et al. 2017). Only weights ever leave the executors.

The schedule is independent of the number of examples and shards: an epoch is a fixed number of steps,
and training stops early once the validation error stops improving.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import SEED
from meterflow.forecasting.arrays import to_matrix

# Decay rates (beta1, beta2) of Adam's first and second moment estimates (Kingma and Ba 2015).
_MOMENTUM, _SMOOTHING = 0.9, 0.99

_SHARD_DTYPES = {
    "values": np.float32,
    "starts": np.int64,
    "labels": np.float32,
    "scales": float,
    "is_validation": bool,
}
_SHARD_SCHEMA = ", ".join(f"{name} binary" for name in _SHARD_DTYPES)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the hidden layer sizes, training schedule and early stopping.

    Attributes:
        steps: Steps per epoch. A shard's rows are split across them in batches of at least ``least_batch``.
        step_size: Initial learning rate, multiplied by the decay factor ``cooling`` after each epoch.
        penalty: L2 regularisation strength, relative to the sum of squared errors as in ridge regression.
        validation_percent: Percentage of each meter's examples held out for validation, taken from the most recent.
        tolerance: Margin by which an epoch must beat all earlier ones, as a fraction of the target variance.
        patience: Consecutive epochs without improvement before stopping. Training also stops at ``max_epochs``.
        shard_rows: Target rows per shard. Bounds task memory and does not affect the schedule.
    """

    hidden: tuple[int, ...] = (64, 32)
    steps: int = 250
    least_batch: int = 128
    step_size: float = 0.01
    cooling: float = 0.45
    penalty: float = 1.0
    validation_percent: int = 10
    tolerance: float = 0.002
    patience: int = 2
    max_epochs: int = 400
    shard_rows: int = 32_768
    seed: int = SEED


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class Shard(NamedTuple):
    """Examples whose inputs are slices of one ``values`` buffer, so overlapping inputs share memory.

    Attributes:
        starts: Start offset of each example's input in ``values``.
        scales: Factors that convert an error in label units to kWh.
    """

    values: np.ndarray
    starts: np.ndarray
    labels: np.ndarray
    scales: np.ndarray
    is_validation: np.ndarray

    def as_row(self) -> pa.Table:
        return pa.table(
            {
                name: [np.asarray(getattr(self, name), dtype).tobytes()]
                for name, dtype in _SHARD_DTYPES.items()
            }
        )

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> "Shard":
        return cls(
            **{
                name: np.frombuffer(row[name], dtype)
                for name, dtype in _SHARD_DTYPES.items()
            }
        )


class EpochResult(NamedTuple):
    epoch: int
    fit_rows: int
    validation_rows: int
    baseline_mse: float
    validation_mse: float
    improved: bool


@dataclass(frozen=True, eq=False)
class Network:
    """A multilayer perceptron with ReLU activations and one linear output. All weights are stored in a flat vector."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    history: tuple[EpochResult, ...] = ()

    @classmethod
    def untrained(cls, width: int, training: TrainingConfig) -> "Network":
        """Initialise the hidden layers randomly and the output layer to zero, so the untrained network predicts 0."""
        sizes = (width, *training.hidden, 1)
        network = cls(
            sizes,
            np.zeros(
                sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)),
                np.float32,
            ),
        )
        rng = np.random.default_rng(training.seed)
        for layer in network.layers()[:-1]:
            layer[:-1] = rng.normal(
                scale=math.sqrt(2 / len(layer[:-1])), size=layer[:-1].shape
            )
        return network

    def layers(self) -> list[np.ndarray]:
        """Return views of the weights as one matrix per layer, with the biases in the last row."""
        shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(self.sizes)]
        parts = np.split(
            self.weights, np.cumsum([math.prod(shape) for shape in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        return _forward_pass(self.layers(), inputs)[-1][:, 0].astype(np.float64)

    def predict(self, inputs: Column | str) -> Column:
        """Return the network's predictions for a column of input vectors."""

        @F.arrow_udf("double")
        def network_output(vectors: pa.Array) -> pa.Array:
            return pa.array(self.outputs(to_matrix(vectors, self.sizes[0])))

        return network_output(inputs)


class Census(NamedTuple):
    """Dataset statistics: row counts, plus the baseline MSE and target variance on the validation set."""

    fit_rows: int
    validation_rows: int
    baseline_mse: float
    variance: float

    @classmethod
    def of(cls, examples: DataFrame) -> "Census":
        """Compute the statistics from the ``target``, ``baseline`` and ``is_validation`` columns."""
        validation_target = F.when(F.col("is_validation"), F.col("target"))
        counts = F.count_if(~F.col("is_validation")), F.count(validation_target)
        return cls(
            *examples.agg(
                *counts,
                F.avg((validation_target - F.col("baseline")) ** 2),
                F.var_pop(validation_target),
            ).first()
        )

    def shards(self, training: TrainingConfig) -> int:
        return math.ceil((self.fit_rows + self.validation_rows) / training.shard_rows)


def fit_network(
    examples: DataFrame, width: int, training: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> Network | None:
    """Fit a network to predict ``label`` from ``inputs`` (``width`` floats), or return ``None`` for empty input.

    ``examples`` also needs ``scale`` and the columns :class:`Census` reads. It is scanned twice, so materialize it.
    ``source_id`` and ``ts`` determine each row's shard and order, so task retries and repartitioning do not
    change the model.
    """

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        other_columns = (table[name] for name in ("label", "scale", "is_validation"))
        return Shard(
            to_matrix(table["inputs"], width),
            np.arange(len(table)) * width,
            *other_columns,
        ).as_row()

    stats = Census.of(examples)
    row_hash = F.xxhash64(F.lit(training.seed), "source_id", "ts")
    if not stats.shards(training):
        return None
    hashed_df = examples.select(
        row_hash.alias("place"), "inputs", "label", "scale", "is_validation"
    )
    return train(
        partition_into_shards(
            hashed_df, F.col("place"), stats.shards(training), pack_shard
        ),
        stats,
        width,
        training,
    )


def partition_into_shards(
    df: DataFrame,
    shard_key: Column,
    num_shards: int,
    pack_shard: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Group rows by ``shard_key`` modulo ``num_shards``, spread the shards evenly across partitions, and pack each."""
    num_partitions = min(
        num_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded_df = df.withColumn(
        "shard", F.pmod(shard_key, F.lit(num_shards)).cast("int")
    )
    return (
        sharded_df.repartitionById(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _SHARD_SCHEMA)
    )


def train(
    shards: DataFrame, stats: Census, width: int, training: TrainingConfig
) -> Network:
    """Train and return the network with the lowest validation error, including the ``history`` of all epochs."""
    best_network = Network.untrained(width, training)
    if not stats.fit_rows:
        return best_network
    history: list[EpochResult] = []
    best_mse, stalled_epochs = math.inf, 0
    shards = shards.persist()
    try:
        next_network, _ = _run_epoch(best_network, shards, stats, training, 1)
        while stalled_epochs < training.patience and len(history) < training.max_epochs:
            # A single Spark job both validates this epoch's weights and trains the next epoch.
            network, epoch = next_network, len(history) + 1
            next_network, mse = _run_epoch(network, shards, stats, training, epoch + 1)
            stalled_epochs = (
                0
                if mse < best_mse - training.tolerance * stats.variance
                else stalled_epochs + 1
            )
            history.append(
                EpochResult(epoch, *stats[:3], mse, improved=stalled_epochs == 0)
            )
            if mse < best_mse:
                best_network, best_mse = network, mse
    finally:
        shards.unpersist()
    return replace(best_network, history=tuple(history))


def _run_epoch(
    network: Network,
    shards: DataFrame,
    stats: Census,
    training: TrainingConfig,
    epoch: int,
) -> tuple[Network, float]:
    """Train for one epoch and return the updated network and the validation MSE from before the update."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(len(network.weights) + 1)
        for shard in (
            Shard.from_row(row) for batch in batches for row in batch.to_pylist()
        ):
            inputs = sliding_window_view(shard.values, network.sizes[0])
            validation_idx, train_idx = np.flatnonzero(
                shard.is_validation
            ), np.flatnonzero(~shard.is_validation)
            for idx in np.array_split(validation_idx, len(validation_idx) // 1024 + 1):
                errors = (
                    network.outputs(inputs[shard.starts[idx]]) - shard.labels[idx]
                ) * shard.scales[idx]
                partial_sums[-1] += errors @ errors / stats.validation_rows
            if len(train_idx):
                minibatches = (
                    (inputs[shard.starts[idx]], shard.labels[idx])
                    for idx in _batches(train_idx, training, epoch)
                )
                weights = _run_adam_steps(
                    network, minibatches, training, epoch, stats.fit_rows
                )
                partial_sums[:-1] += weights * len(train_idx) / stats.fit_rows
        yield pa.record_batch(
            {"position": np.arange(len(partial_sums)), "share": partial_sums}
        )

    sums = (
        shards.mapInArrow(train_partition, "position bigint, share double")
        .groupBy("position")
        .sum("share")
        .toArrow()
    )
    totals = sums.sort_by("position")[1].to_numpy()
    return replace(network, weights=totals[:-1].astype(np.float32)), float(totals[-1])


def _batches(indices: np.ndarray, training: TrainingConfig, epoch: int) -> np.ndarray:
    """Return one mini-batch of shuffled indices per step. All indices are used, repeating as needed to fill batches."""
    shuffled = np.random.default_rng([training.seed, epoch]).permutation(indices)
    return np.resize(
        shuffled,
        (
            training.steps,
            max(math.ceil(len(indices) / training.steps), training.least_batch),
        ),
    )


def _run_adam_steps(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    training: TrainingConfig,
    epoch: int,
    fit_rows: int,
) -> np.ndarray:
    """Run one Adam step per batch on the L2-regularised squared error and return the updated weights."""
    weights = network.weights.copy()
    layers = replace(network, weights=weights).layers()
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step, (inputs, labels) in enumerate(batches, 1):
        gradient = (
            _compute_gradient(layers, inputs, labels)
            + training.penalty / fit_rows * weights
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SMOOTHING) * (gradient**2 - second_moment)
        # Decay the learning rate within each epoch so the weights are stable by the end of it.
        learning_rate = (
            training.step_size
            * training.cooling ** (epoch - 1)
            * 2
            * (1 - step / (training.steps + 1))
        )
        bias_correction = math.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        weights -= (
            learning_rate
            * bias_correction
            * first_moment
            / (np.sqrt(second_moment) + 1e-5)
        )
    return weights.astype(np.float64)


def _forward_pass(layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the input to each layer, followed by the network's output."""
    activations = [inputs]
    for layer in layers:
        pre_activation = activations[-1] @ layer[:-1] + layer[-1]
        activations.append(
            pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
        )
    return activations


def _compute_gradient(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of half the MSE by backpropagation, in the same layout as the weight vector."""
    *layer_inputs, output = _forward_pass(layers, inputs)
    error = (output - labels[:, None]) / len(labels)
    gradients = []
    for layer, activations in zip(
        reversed(layers), reversed(layer_inputs), strict=True
    ):
        gradients += [error.sum(axis=0), (activations.T @ error).ravel()]
        if layer is not layers[0]:
            error = (error @ layer[:-1].T) * (activations > 0)
    return np.concatenate(gradients[::-1])
