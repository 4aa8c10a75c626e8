"""Analytics on stored wind generation data."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.config import RATED_KW
from meterflow.operators import rollups, wind
from meterflow.sources.schemas import GENERATION
from meterflow.sources.tables import Tables


def generation_kpis(
    spark: SparkSession, data_dir: str, rated_kw: float = RATED_KW
) -> DataFrame:
    """Return each turbine's mean output, peak output and mean daily capacity factor."""
    return wind.turbine_kpis(_read_hourly_generation(spark, data_dir), rated_kw)


def capacity_factor_by_month(
    spark: SparkSession, data_dir: str, rated_kw: float = RATED_KW
) -> DataFrame:
    """Return each turbine's mean capacity factor by month of year."""
    return wind.capacity_factor_by_month(
        rollups.daily_generation_calendar(
            _read_hourly_generation(spark, data_dir), rated_kw
        )
    )


def generation_trend_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's daily energy with its trailing 30-day mean; days without readings count as 0."""
    return rollups.trailing_mean(
        rollups.daily_generation_calendar(_read_hourly_generation(spark, data_dir)),
        "gen_kwh",
    )


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's measured power curve: mean output per 1 m/s wind speed bin."""
    return wind.power_curve(_read_hourly_generation(spark, data_dir))


def power_curve_sample(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample of readings, small enough for a scatter plot of output against wind speed."""
    return wind.power_curve_sample(_read_hourly_generation(spark, data_dir), size, seed)


def theoretical_power_shortfall(
    spark: SparkSession, data_dir: str, rated_kw: float = RATED_KW
) -> DataFrame:
    """Return each turbine's daily output shortfall relative to the standard power curve."""
    return wind.curve_shortfall(_read_hourly_generation(spark, data_dir), rated_kw)


def _read_hourly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).hourly(GENERATION)
