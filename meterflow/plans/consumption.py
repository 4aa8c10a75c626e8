"""Analytical queries on stored consumption. Most can be filtered by period and day type."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import Period
from meterflow.operators import profiles, rollups
from meterflow.operators.profiles import DAY_TYPES
from meterflow.operators.weather import join_weather
from meterflow.sources.schemas import CONSUMPTION, WEATHER
from meterflow.sources.tables import Tables

EARLY_WINTER = Period(date(2024, 11, 15), date(2025, 1, 15))


def consumption_selection_kpis(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = EARLY_WINTER,
    day_types: Sequence[str] = DAY_TYPES,
) -> DataFrame:
    """Return the hour count, mean load, peak load and mean temperature per meter and day type in a period."""
    return profiles.selection_kpis(
        _read_consumption_with_weather(spark, data_dir, period), day_types
    )


def load_profile(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    day_type: str = "All",
) -> DataFrame:
    """Return each meter's mean load by hour of day, for weekdays and weekends."""
    return profiles.load_profile(
        _read_hourly_consumption(spark, data_dir, period, day_type)
    )


def load_heatmap(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    day_type: str = "All",
) -> DataFrame:
    """Return each meter's mean load by day of week, pivoted by hour."""
    return profiles.load_heatmap(
        _read_hourly_consumption(spark, data_dir, period, day_type)
    )


def monthly_by_season(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    day_type: str = "All",
) -> DataFrame:
    """Return each meter's monthly energy, labelled with the season."""
    return profiles.monthly_by_season(
        _read_hourly_consumption(spark, data_dir, period, day_type)
    )


def submeter_monthly(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    day_type: str = "All",
) -> DataFrame:
    """Return each meter's monthly energy by circuit (kitchen, laundry and climate)."""
    return profiles.monthly_by_circuit(
        _read_hourly_consumption(spark, data_dir, period, day_type)
    )


def temperature_trend(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the regression line and correlation of each meter's daily energy against temperature."""
    hourly = _read_consumption_with_weather(spark, data_dir, period)
    daily = rollups.daily_load(hourly, F.avg("tavg_c").alias("temp_c"))
    return profiles.temperature_trend(daily.fillna(0.0, ["total_kwh"]))


def consumption_trend_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily energy with its trailing 30-day mean; days without readings count as 0."""
    return rollups.trailing_mean(
        rollups.daily_load_calendar(_read_hourly_consumption(spark, data_dir)),
        "total_kwh",
    )


def daily_rollup_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup's first five rows, row count and overall means as a sanity check."""
    return profiles.rollup_preview(
        rollups.daily_load_calendar(_read_hourly_consumption(spark, data_dir))
    )


def fleet_daily_peak(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the daily peak, peak hour and load factor of all meters' combined demand."""
    return rollups.fleet_daily_peak(_read_hourly_consumption(spark, data_dir, period))


def approx_fleet_load_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, typical and high fleet-wide load by month and hour, as a baseline for meters without history."""
    return profiles.fleet_load_bands(_read_hourly_consumption(spark, data_dir))


def _read_hourly_consumption(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    day_type: str = "All",
) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .hourly(CONSUMPTION, period)
        .filter(profiles.is_day_type(day_type))
    )


def _read_consumption_with_weather(
    spark: SparkSession, data_dir: str, period: Period | None
) -> DataFrame:
    inputs = Tables(spark, data_dir)
    return join_weather(
        inputs.hourly(CONSUMPTION, period), inputs.hourly(WEATHER, period)
    )
