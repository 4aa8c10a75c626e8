"""Look-back sequences of scaled features, and a model trained on them.

Storing every sequence separately takes 168 times the space of the source rows. Instead, each meter's
rows are split into overlapping chunks of bounded length, and a task reads all sequences in a chunk as
sliding-window views of one small matrix.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.forecasting.arrays import map_groups, to_lists, to_matrix
from meterflow.forecasting.network import (
    Census,
    Network,
    Shard,
    TrainingConfig,
    partition_into_shards,
    train,
)
from meterflow.forecasting.supervised import (
    BASELINE,
    FEATURES,
    hold_back,
    is_validation,
    is_test,
    is_train,
    scale_features,
    standardised,
    train_scaling_stats,
)
from meterflow.operators.blocks import BLOCK_COLUMN, assign_overlapping_blocks
from meterflow.operators.frames import broadcast_if_small
from meterflow.operators.series import BROADCAST_SERIES, SeriesLayout
from meterflow.sources.files import materialize

LOOK_BACK = 168

# The first layer is very wide (a weight for every time step and feature), so use a lower learning rate.
SEQUENCE_TRAINING_CONFIG = TrainingConfig(
    hidden=(16, 16), step_size=0.003, penalty=10.0, validation_percent=15
)

_CHUNK_ROWS = 2048
_INPUT_SIZE = LOOK_BACK * len(FEATURES)

# Down-weight day-of-year features, because the hold-out often falls in a season the training data barely covers.
_FEATURE_SCALES = np.array(
    [0.1 if name.startswith("doy_") else 1.0 for name in FEATURES], np.float32
)


def map_sequences(
    scaled_df: DataFrame,
    series: SeriesLayout,
    transform: Callable[[np.ndarray], pa.Array],
    output_ddl: str,
    look_back: int = LOOK_BACK,
) -> DataFrame:
    """Apply ``transform`` to each row's look-back sequence and append the result as a column.

    A sequence holds the features of the preceding ``look_back`` rows, oldest first, within the same
    meter and split. Rows with insufficient history are dropped. The others keep their non-feature
    columns and gain the ``first_ts`` and ``last_ts`` of their sequence.

    Args:
        transform: Maps an array of shape (sequences, steps, features) to a column with one value per sequence.
        output_ddl: Name and type of the output column, such as ``"score double"``.
    """
    return _map_chunks(
        series.numbered(scaled_df),
        lambda steps: transform(_sliding_windows(steps, look_back)),
        output_ddl,
        look_back,
    )


def build_sequence_arrays(
    scaled_df: DataFrame, series: SeriesLayout, look_back: int = LOOK_BACK
) -> DataFrame:
    """Return each sequence as a nested array alongside its target, for training outside Spark."""
    return map_sequences(
        scaled_df, series, to_lists, "sequence array<array<double>>", look_back
    )


def compute_sequence_checksums(
    scaled_df: DataFrame, series: SeriesLayout, look_back: int = LOOK_BACK
) -> DataFrame:
    """Compute a checksum for each sequence that depends on all its values and the order of its time steps."""

    def weighted_sum(sequences: np.ndarray) -> pa.Array:
        return pa.array((np.arange(1.0, look_back + 1) @ sequences).sum(axis=1))

    return map_sequences(
        scaled_df, series, weighted_sum, "weighted_sum double", look_back
    )


def sequence_rows(
    supervised: DataFrame,
    series: SeriesLayout,
    training: TrainingConfig = SEQUENCE_TRAINING_CONFIG,
) -> DataFrame:
    """Return scaled rows for meters that have a training sequence. Materialize them before fitting and forecasting."""
    df = series.with_totals(
        supervised.withColumn("baseline", F.col(BASELINE)),
        train_scaling_stats("target"),
    )
    df = hold_back(df, series, training.validation_percent, unused=LOOK_BACK)
    return scale_features(df.filter(F.col("train_hours") > LOOK_BACK), series)


def build_sequence_rows_from_stored(
    materialized_df: DataFrame, training: TrainingConfig = SEQUENCE_TRAINING_CONFIG
) -> DataFrame:
    """Build :func:`sequence_rows` output from a materialized ``hold_back`` result, such as another model's input.

    Only the per-meter scaling statistics are materialized here. Rows are scaled lazily on read.
    """
    eligible_df = materialized_df.filter(F.col("train_hours") > LOOK_BACK)
    feature_stats = {
        column: expr
        for name in FEATURES
        for column, expr in train_scaling_stats(name).items()
    }
    agg_exprs = (
        expr.alias(column)
        for column, expr in (feature_stats | train_scaling_stats("target")).items()
    )
    meter_stats = materialize(
        eligible_df.filter(is_train()).groupBy("source_id").agg(*agg_exprs)
    )
    extra_columns = {
        "baseline": F.col(BASELINE),
        "is_validation": is_validation(training.validation_percent, LOOK_BACK),
    }
    return (
        eligible_df.withColumns(extra_columns)
        .join(broadcast_if_small(meter_stats, BROADCAST_SERIES), "source_id")
        .withColumns({name: standardised(name) for name in FEATURES})
        .drop("is_new", *feature_stats)
    )


def fit_sequence_network(
    df: DataFrame, training: TrainingConfig = SEQUENCE_TRAINING_CONFIG
) -> Network:
    """Train one network for all meters on every time step and feature of the training sequences.

    Targets are standardised per meter, like the features. The network learns the residual from the
    hour-of-day seasonal baseline, so its forecasts stay reasonable when training data is scarce.
    """

    def pack_shard(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by(
            [(name, "ascending") for name in ("source_id", BLOCK_COLUMN, "row_no")]
        )
        steps = to_matrix(chunks["step"], len(FEATURES))
        row_no = chunks["row_no"].to_numpy()
        target_idx = np.flatnonzero(
            (row_no >= LOOK_BACK)
            & (row_no // _CHUNK_ROWS == chunks[BLOCK_COLUMN].to_numpy())
        )
        target, scale, validation_mask = (
            chunks[name].to_numpy()[target_idx]
            for name in ("label", "target_std", "is_validation")
        )
        labels = (
            target
            - _estimate_seasonal_baseline(_sliding_windows(steps, LOOK_BACK))[
                target_idx - LOOK_BACK
            ]
        )
        return Shard(
            _compress_inputs(steps),
            (target_idx - LOOK_BACK) * len(FEATURES),
            labels,
            scale,
            validation_mask,
        ).as_row()

    train_df = df.filter(is_train())
    stats = Census.of(train_df.filter(F.col("row_no") >= LOOK_BACK))
    if not stats.fit_rows:
        return Network.untrained(_INPUT_SIZE, training)
    chunks = _split_into_chunks(
        train_df.withColumn("label", standardised("target")), LOOK_BACK
    )
    chunks = chunks.filter(F.col(BLOCK_COLUMN) * _CHUNK_ROWS < F.col("train_hours"))
    chunks = chunks.select(
        "source_id",
        BLOCK_COLUMN,
        "row_no",
        "step",
        "label",
        "target_std",
        "is_validation",
    )
    shards = partition_into_shards(
        chunks,
        F.xxhash64("source_id", BLOCK_COLUMN),
        stats.shards(training),
        pack_shard,
    )
    return train(shards, stats, _INPUT_SIZE, training)


def forecast_test_sequences(df: DataFrame, network: Network) -> DataFrame:
    """Forecast the target of each test sequence."""
    outputs = _map_chunks(
        df.filter(is_test()),
        partial(predict_strip, network),
        "output double",
        LOOK_BACK,
    )
    predicted = F.col("target_mean") + F.col("target_std") * F.col("output")
    return outputs.select(
        "source_id",
        "ts",
        F.col("target").alias("actual"),
        "baseline",
        predicted.alias("predicted"),
    )


def predict_sequences(network: Network, sequences: np.ndarray) -> pa.Array:
    """Return the standardised next-step forecast for each sequence."""
    return pa.array(
        _estimate_seasonal_baseline(sequences)
        + network.outputs(_compress_inputs(sequences).reshape(-1, _INPUT_SIZE))
    )


def predict_strip(network: Network, steps: np.ndarray) -> pa.Array:
    """Like :func:`predict_sequences` for a whole chunk, but preprocess each time step once rather than per sequence."""
    inputs = _sliding_windows(_compress_inputs(steps), LOOK_BACK).reshape(
        -1, _INPUT_SIZE
    )
    return pa.array(
        _estimate_seasonal_baseline(_sliding_windows(steps, LOOK_BACK))
        + network.outputs(np.ascontiguousarray(inputs))
    )


def _compress_inputs(steps: np.ndarray) -> np.ndarray:
    """Compress large values with arcsinh, without clipping, and apply the per-feature scales.

    Hold-out values can fall far outside the range seen in a short training period.
    """
    return np.arcsinh(steps, dtype=np.float32) * _FEATURE_SCALES


def _estimate_seasonal_baseline(sequences: np.ndarray) -> np.ndarray:
    """Return the mean load that followed earlier steps with the same hour of day as the latest step.

    Steps are matched by hour rather than position, because gaps shift positions. The target hour is
    one step after a match, and its load appears as ``lag_1h`` two steps after the match.
    """
    hour_sin, hour_cos, loads = (
        sequences[:, :, FEATURES.index(name)]
        for name in ("hour_sin", "hour_cos", "lag_1h")
    )
    same_hour = (hour_sin[:, :-2] == hour_sin[:, -1:]) & (
        hour_cos[:, :-2] == hour_cos[:, -1:]
    )
    return loads[:, 2:].sum(axis=1, where=same_hour) / np.maximum(
        same_hour.sum(axis=1), 1
    )


def _sliding_windows(steps: np.ndarray, look_back: int) -> np.ndarray:
    """Return a (sequences, steps, features) view of the look-back window of each row with enough history."""
    if len(steps) <= look_back:
        return np.empty((0, look_back, len(FEATURES)))
    return sliding_window_view(steps[:-1], look_back, axis=0).swapaxes(1, 2)


def _split_into_chunks(numbered_df: DataFrame, look_back: int) -> DataFrame:
    chunks = assign_overlapping_blocks(
        numbered_df, F.col("row_no"), _CHUNK_ROWS, behind=look_back
    )
    return chunks.withColumn("step", F.array(*FEATURES)).drop(*FEATURES)


def _map_chunks(
    numbered_df: DataFrame,
    transform: Callable[[np.ndarray], pa.Array],
    output_ddl: str,
    look_back: int,
) -> DataFrame:
    (output_field,) = StructType.fromDDL(output_ddl)
    passthrough_columns = numbered_df.drop("row_no", *FEATURES).columns
    schema_df = numbered_df.select(
        *passthrough_columns,
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts")
    )

    def process_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("ts")
        num_sequences = max(len(chunk) - look_back, 0)
        return (
            chunk.select(passthrough_columns)
            .slice(look_back, num_sequences)
            .append_column("first_ts", chunk["ts"][:num_sequences])
            .append_column("last_ts", chunk["ts"][look_back - 1 :][:num_sequences])
            .append_column(
                output_field.name, transform(to_matrix(chunk["step"], len(FEATURES)))
            )
        )

    group_keys = ["source_id", "split", BLOCK_COLUMN]
    return map_groups(
        _split_into_chunks(numbered_df, look_back),
        group_keys,
        process_chunk,
        StructType([*schema_df.schema, output_field]),
    )
