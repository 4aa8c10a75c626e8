"""Supervised training dataset for the demand forecasting models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.config import TEST_DAYS
from meterflow.functions.calendar import cyclical_features, is_weekend
from meterflow.functions.clock import epoch_hour, utc_date
from meterflow.functions.energy import degree_hours
from meterflow.operators.features import add_history
from meterflow.operators.series import SeriesLayout
from meterflow.operators.weather import join_weather
from meterflow.sources.schemas import LOAD_COLUMN

# Model inputs: five features from the meter's recent load, then seven calendar and weather features.
FEATURES = (
    "lag_1h",
    "lag_24h",
    "lag_168h",
    "roll_24h_mean",
    "roll_24h_std",
    "hour_sin",
    "hour_cos",
    "doy_sin",
    "doy_cos",
    "is_weekend",
    "hdh",
    "cdh",
)
LOAD_FEATURES = FEATURES[:5]
CONTEXT_FEATURES = FEATURES[5:]

# The seasonal-naive forecast, which every model has to beat: the reading one week earlier.
BASELINE = "lag_168h"

TRAIN, TEST = "train", "test"

_MIN_STD = 1e-9


def is_train() -> Column:
    return F.col("split") == TRAIN


def is_test() -> Column:
    return F.col("split") == TEST


def context_features(ts: str = "ts") -> dict[str, Column]:
    """Return the :data:`CONTEXT_FEATURES` expressions, derived from ``ts`` and the ``tavg_c`` temperature."""
    return {
        **cyclical_features(ts),
        "is_weekend": is_weekend(utc_date(ts)).cast("int"),
        **degree_hours(),
    }


def supervised_rows(
    consumption: DataFrame,
    weather: DataFrame,
    series: SeriesLayout,
    *,
    test_days: int = TEST_DAYS,
    past_only: bool = False,
) -> DataFrame:
    """Return the hourly rows with a ``target`` and all features; each meter's last days form its test ``split``.

    ``is_new`` flags meters whose history is too short to have any training rows.

    By default the rolling features include the target hour, which leaks the target and understates the errors.
    ``past_only`` ends the windows an hour earlier, as required for a true next-hour forecast.
    """
    # A later join would infer this filter for one side only, which would prevent shuffle reuse between the sides.
    loads = consumption.filter(F.col("source_id").isNotNull()).select(
        "source_id", "ts", LOAD_COLUMN
    )
    history = add_history(loads, series, past_only=past_only)
    return _split_train_test(join_weather(history, weather), series, test_days)


def supervised_from_features(
    features: DataFrame, series: SeriesLayout, test_days: int = TEST_DAYS
) -> DataFrame:
    """Build :func:`supervised_rows` from a published hourly feature table without recomputing its load features."""
    return _split_train_test(
        features.select("source_id", "ts", LOAD_COLUMN, *LOAD_FEATURES, "tavg_c"),
        series,
        test_days,
    )


def hold_back(
    supervised: DataFrame, series: SeriesLayout, percent: int, unused: int = 0
) -> DataFrame:
    """Flag the latest ``percent`` of each meter's training examples, rounded up, as ``is_validation``.

    A meter's first ``unused`` training rows do not count as examples. Also adds ``train_hours`` and ``row_no``.
    """
    numbered = series.numbered(
        series.with_totals(supervised, {"train_hours": F.count_if(is_train())})
    )
    return numbered.withColumn("is_validation", is_validation(percent, unused))


def is_validation(percent: int, unused: int = 0) -> Column:
    """Return the validation flag used by :func:`hold_back`. Requires ``train_hours`` and ``row_no``."""
    first_validation_row = F.expr(
        f"train_hours - ({percent} * (train_hours - {unused}) + 99) div 100"
    )
    return is_train() & (F.col("row_no") >= first_validation_row)


def _split_train_test(
    history: DataFrame, series: SeriesLayout, test_days: int
) -> DataFrame:
    with_bounds = series.with_totals(
        history.dropna(), {"first_ts": F.min("ts"), "last_ts": F.max("ts")}
    )
    last_train_hour = epoch_hour("last_ts") - 24 * test_days
    return with_bounds.withColumns(context_features()).select(
        "source_id",
        "ts",
        F.when(epoch_hour() > last_train_hour, TEST).otherwise(TRAIN).alias("split"),
        F.col(LOAD_COLUMN).alias("target"),
        *FEATURES,
        (epoch_hour("first_ts") > last_train_hour).alias("is_new"),
    )


def train_scaling_stats(name: str) -> dict[str, Column]:
    """Return the ``<name>_mean`` and ``<name>_std`` aggregates over training rows, for :func:`standardised`."""
    train_value = f"if(split = '{TRAIN}', {name}, NULL)"
    return {
        f"{name}_mean": F.expr(f"avg({train_value})"),
        f"{name}_std": F.expr(f"stddev_pop({train_value})"),
    }


def standardised(name: str) -> Column:
    """Standardise a column using its :func:`train_scaling_stats`; a constant column is only centred."""
    return F.expr(
        f"({name} - {name}_mean) / if({name}_std < {_MIN_STD}, 1, {name}_std)"
    )


def scale_features(supervised: DataFrame, series: SeriesLayout) -> DataFrame:
    """Standardise each meter's features using only its training rows; meters without any are dropped."""
    stats = {
        column: agg_expr
        for name in FEATURES
        for column, agg_expr in train_scaling_stats(name).items()
    }
    with_stats = series.with_totals(supervised.filter(~F.col("is_new")), stats)
    return with_stats.withColumns({name: standardised(name) for name in FEATURES}).drop(
        "is_new", *stats
    )
