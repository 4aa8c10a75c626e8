"""Hourly demand features: calendar, recent history and weather."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from meterflow.config import LAGS, ROLLING_WINDOW_SIZE
from meterflow.functions.calendar import cyclical_features, is_weekend, season
from meterflow.functions.clock import epoch_hour, utc_date, utc_hour
from meterflow.functions.energy import degree_hours
from meterflow.operators.blocks import apply_blockwise_window
from meterflow.operators.rolling import with_rolling_moments
from meterflow.operators.series import SeriesLayout, run_per_series
from meterflow.operators.weather import join_weather
from meterflow.sources.schemas import LOAD_COLUMN, WEATHER


def add_calendar(hourly: DataFrame, *, sql_style: bool = False) -> DataFrame:
    """Add hour, weekday, month, weekend flag, season and the cyclical encodings.

    By default, weekdays start at Monday and the flag is 0 or 1, for use as model input. With
    ``sql_style`` they start at Sunday and the flag is a boolean, following SQL conventions.
    """
    day = utc_date()
    return hourly.withColumns(
        {
            "hour": utc_hour(),
            "dow": F.dayofweek(day) - 1 if sql_style else F.weekday(day),
            "month": F.month(day),
            "is_weekend": is_weekend(day).cast("boolean" if sql_style else "int"),
            "season": season(day),
            **cyclical_features(),
        }
    )


def add_history(
    hourly: DataFrame,
    series: SeriesLayout,
    *,
    lags: Sequence[int] = LAGS,
    span: int = ROLLING_WINDOW_SIZE,
    partial_spans: bool = False,
    past_only: bool = False,
) -> DataFrame:
    """Add load lags and the rolling mean and standard deviation, with offsets in rows rather than hours.

    Args:
        partial_spans: compute rolling statistics even when the window is incomplete.
        past_only: end the window at the previous row to avoid target leakage.
    """

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {
            f"lag_{lag}h": F.lag(LOAD_COLUMN, lag).over(window) for lag in lags
        }
        latest_load = (
            F.lag(LOAD_COLUMN).over(window) if past_only else F.col(LOAD_COLUMN)
        )
        with_stats = with_rolling_moments(
            df.withColumns(lag_columns | {"_newest": latest_load}),
            "_newest",
            window,
            span,
        )
        return _rename_rolling_columns(
            with_stats, span, F.lit(partial_spans) | (F.col("rolling_count") == span)
        ).drop("_newest")

    return series.with_neighbours(
        hourly, add_window_features, behind=max([*lags, span])
    )


def add_history_by_time(
    hourly: DataFrame, *, lags: Sequence[int] = LAGS, span: int = ROLLING_WINDOW_SIZE
) -> DataFrame:
    """Like :func:`add_history`, but with offsets in hours, so that missing rows do not shift the lags."""
    hour = epoch_hour()

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {
            f"lag_{lag}h": F.max(LOAD_COLUMN).over(window.rangeBetween(-lag, -lag))
            for lag in lags
        }
        is_contiguous = hour - F.lag(hour, span - 1).over(window) == span - 1
        with_stats = with_rolling_moments(
            df.withColumns(lag_columns | {"_unbroken": is_contiguous}),
            LOAD_COLUMN,
            window,
            span,
        )
        return _rename_rolling_columns(
            with_stats, span, F.col("_unbroken") & (F.col("rolling_count") == span)
        ).drop("_unbroken")

    return apply_blockwise_window(
        hourly, ["source_id"], hour, add_window_features, behind=max([*lags, span])
    )


def _rename_rolling_columns(df: DataFrame, span: int, is_valid: Column) -> DataFrame:
    statistics = {
        f"roll_{span}h_{name}": F.when(is_valid, F.col(f"rolling_{name}"))
        for name in ("mean", "std")
    }
    return df.withColumns(statistics).drop(
        "rolling_count", "rolling_mean", "rolling_std"
    )


def add_calendar_and_history(
    hourly: DataFrame, *, sql_style: bool = False, partial_spans: bool = False
) -> DataFrame:
    """Append the :func:`add_calendar` columns followed by the :func:`add_history` columns."""
    # Compute history first, so that only the input columns are shuffled.
    with_history = run_per_series(
        hourly, partial(add_history, partial_spans=partial_spans)
    )
    history_columns = with_history.columns[len(hourly.columns) :]
    features = add_calendar(with_history, sql_style=sql_style)
    return features.select(
        *(name for name in features.columns if name not in history_columns),
        *history_columns,
    )


def build_hourly_features(consumption: DataFrame, weather: DataFrame) -> DataFrame:
    """Add calendar, history, weather and degree-hour features to each consumption row."""
    features = add_calendar_and_history(consumption)
    return join_weather(features, weather, WEATHER.measures).withColumns(degree_hours())
