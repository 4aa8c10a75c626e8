"""Recursive multi-step forecasting beyond the last reading, using one-hour-ahead ridge models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.config import LAGS, ROLLING_WINDOW_SIZE
from meterflow.forecasting.arrays import to_lists, to_matrix
from meterflow.forecasting.ridge import TERMS
from meterflow.forecasting.supervised import CONTEXT_FEATURES, context_features
from meterflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from meterflow.operators.frames import MAX_BROADCAST_ROWS, broadcast_if_small
from meterflow.operators.weather import join_latest_temperature
from meterflow.sources.files import materialize
from meterflow.sources.schemas import LOAD_COLUMN

_HISTORY_HOURS = max(*LAGS, ROLLING_WINDOW_SIZE)


def forecast_recursively(
    consumption: DataFrame, weather: DataFrame, models: DataFrame, hours: int = 24
) -> DataFrame:
    """Forecast ``hours`` steps past each meter's last row, feeding each prediction into the later steps.

    ``models`` must have been fitted on past-only features. Temperature is held at its last known
    value. Meters without a model, or with a null in their look-back window, are excluded.
    """

    @F.arrow_udf("array<double>")
    def forecast(
        recent_loads: pa.Array, weights: pa.Array, context: pa.Array
    ) -> pa.Array:
        future_context = to_matrix(context, len(CONTEXT_FEATURES)).reshape(
            -1, hours, len(CONTEXT_FEATURES)
        )
        return to_lists(
            _predict_next_loads(
                to_matrix(recent_loads, _HISTORY_HOURS),
                to_matrix(weights, len(TERMS)),
                future_context,
            )
        )

    meters = materialize(_get_recent_loads(consumption).join(models, "source_id"))
    predicted_loads = F.posexplode(forecast("recent", "weights", "context")).alias(
        "index", "predicted"
    )
    # Most meters share the same last timestamp, so the join key is skewed. Broadcast the small side if possible.
    context = broadcast_if_small(
        materialize(_build_future_context(meters, weather, hours)),
        MAX_BROADCAST_ROWS // hours,
    )
    forecasts = meters.join(context, "ts").select("source_id", "ts", predicted_loads)
    step = F.col("index") + 1
    return forecasts.select(
        "source_id",
        step.alias("step"),
        epoch_hour_to_timestamp(epoch_hour() + step).alias("ts"),
        "predicted",
    )


def _build_future_context(
    meters: DataFrame, weather: DataFrame, hours: int
) -> DataFrame:
    """For each distinct forecast origin ``ts``, return the context features of the horizon as one flat array."""
    origins = join_latest_temperature(meters.select("ts").distinct(), weather)
    steps = (
        origins.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(hours))))
        .withColumn("ahead", epoch_hour_to_timestamp(epoch_hour() + F.col("step")))
        .withColumns(context_features("ahead"))
    )
    sorted_steps = F.sort_array(
        F.collect_list(F.struct("step", F.array(*CONTEXT_FEATURES).alias("features")))
    )
    return steps.groupBy("ts").agg(F.flatten(sorted_steps["features"]).alias("context"))


def _get_recent_loads(consumption: DataFrame) -> DataFrame:
    """Return the latest ``ts`` and the ``recent`` loads, oldest first, of each meter with a full look-back window."""
    # Spark also applies the row_number limit before the shuffle, so a long series is never shuffled in full.
    recency_rank = F.row_number().over(
        Window.partitionBy("source_id").orderBy(F.desc("ts"))
    )
    return (
        consumption.withColumn("age", recency_rank)
        .filter(F.col("age") <= _HISTORY_HOURS)
        .filter(F.col(LOAD_COLUMN).isNotNull())
        .groupBy("source_id")
        .agg(
            F.max("ts").alias("ts"),
            F.sort_array(F.collect_list(F.struct("ts", LOAD_COLUMN)))[
                LOAD_COLUMN
            ].alias("recent"),
        )
        .filter(F.size("recent") == _HISTORY_HOURS)
    )


def _predict_next_loads(
    recent_loads: np.ndarray, weights: np.ndarray, context: np.ndarray
) -> np.ndarray:
    """Recursively predict loads over the forecast horizon, vectorised across meters."""
    loads = recent_loads
    for step in range(context.shape[1]):
        lags = [loads[:, -lag] for lag in LAGS]
        window = loads[:, -ROLLING_WINDOW_SIZE:]
        features = np.column_stack(
            [*lags, window.mean(axis=1), window.std(axis=1, ddof=1), context[:, step]]
        )
        loads = np.column_stack(
            [loads, weights[:, 0] + np.sum(weights[:, 1:] * features, axis=1)]
        )
    return loads[:, _HISTORY_HOURS:]
