"""Daily and monthly rollups of consumption and generation.

The base rollups are sparse: they contain only buckets that have rows, an empty sum is null, and
they can be refreshed incrementally by bucket. The ``*_calendar`` variants, for charts and statistics,
are dense: they contain every bucket from a series' first row to its last, and an empty sum is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.config import RATED_KW
from meterflow.functions.clock import Grain, utc_date, utc_hour, utc_month
from meterflow.functions.energy import degree_hours, peak_ratios
from meterflow.operators.blocks import apply_blockwise_window
from meterflow.operators.weather import join_weather
from meterflow.sources.schemas import CIRCUITS, LOAD_COLUMN

# Floating-point summation order is non-deterministic, so fleet loads this close to the peak count as ties.
_PEAK_TOLERANCE_KW = 1e-6


def load_statistics(load_col: str = LOAD_COLUMN) -> list[Column]:
    return [
        F.sum(load_col).alias("total_kwh"),
        F.avg(load_col).alias("mean_kw"),
        F.max(load_col).alias("peak_kw"),
        F.min(load_col).alias("min_kw"),
    ]


def mean_completeness() -> Column:
    return F.avg("completeness").alias("mean_completeness")


def daily_load(consumption: DataFrame, *more: Column) -> DataFrame:
    """Return total, mean, peak and minimum load per meter and day, plus any aggregates in ``more``."""
    return consumption.groupBy("source_id", utc_date().alias("day")).agg(
        *load_statistics(), *more
    )


def daily_load_by_circuit(consumption: DataFrame, *more: Column) -> DataFrame:
    """Return hour count, load statistics and circuit totals per meter and day, plus any aggregates in ``more``."""
    circuit_totals = [
        F.sum(name).alias(name.removeprefix("sub_")) for name in CIRCUITS.values()
    ]
    grouped = consumption.groupBy("source_id", utc_date().alias("day"))
    return grouped.agg(
        F.count("*").alias("hours"), *load_statistics(), *circuit_totals, *more
    )


def monthly_from_daily(daily_df: DataFrame, *more: Column) -> DataFrame:
    """Aggregate a daily rollup by month. ``mean_kw`` weights partial and full days equally."""
    return daily_df.groupBy("source_id", F.trunc("day", "month").alias("month")).agg(
        *more,
        F.count("*").alias("days"),
        F.sum("total_kwh").alias("total_kwh"),
        F.avg("mean_kw").alias("mean_kw"),
        F.max("peak_kw").alias("peak_kw"),
    )


def daily_generation(generation: DataFrame, rated_kw: float = RATED_KW) -> DataFrame:
    """Return hour count, output, capacity factor and mean wind speed per turbine and day."""
    return generation.groupBy("source_id", utc_date().alias("day")).agg(
        F.count("*").alias("hours"),
        F.sum("power_kw").alias("gen_kwh"),
        F.avg("power_kw").alias("mean_kw"),
        F.max("power_kw").alias("peak_kw"),
        (F.avg("power_kw") / rated_kw).alias("capacity_factor"),
        F.avg("wind_speed_ms").alias("mean_wind_ms"),
    )


def daily_load_calendar(consumption: DataFrame) -> DataFrame:
    """Return :func:`daily_load` with missing days filled, plus peak-to-average ratio and load factor."""
    return fill_calendar(daily_load(consumption), Grain.DAY, ["total_kwh"]).withColumns(
        peak_ratios()
    )


def daily_consumption_calendar(consumption: DataFrame, weather: DataFrame) -> DataFrame:
    """Return a dense daily rollup of load, peak metrics, weather, circuit totals and completeness per meter."""
    circuit_cols = list(CIRCUITS.values())
    # `max_by` breaks ties non-deterministically, and `max` of a struct would force a sort-based aggregation.
    hourly_max_sql = ", ".join(
        f"max(if(hour = {hour}, {LOAD_COLUMN}, NULL))" for hour in range(24)
    )
    earliest_peak = F.expr(
        f"int(array_position(array({hourly_max_sql}), max({LOAD_COLUMN}))) - 1"
    )
    daily_df = daily_load(
        join_weather(consumption, weather).withColumn("hour", utc_hour()),
        earliest_peak.alias("peak_hour"),
        F.avg("tavg_c").alias("temp_c"),
        F.sum(degree_hours()["hdh"]).alias("hdh"),
        *(F.sum(name).alias(name) for name in circuit_cols),
        mean_completeness(),
    )
    load_cols = [
        "total_kwh",
        "mean_kw",
        "peak_kw",
        "min_kw",
        "peak_hour",
        "par",
        "load_factor",
    ]
    return (
        fill_calendar(daily_df, Grain.DAY, ["total_kwh", "hdh", *circuit_cols])
        .withColumns(peak_ratios())
        .select(
            "source_id",
            "day",
            *load_cols,
            "temp_c",
            "hdh",
            *circuit_cols,
            "mean_completeness",
        )
    )


def monthly_load_calendar(consumption: DataFrame) -> DataFrame:
    """Return a dense monthly rollup of total, mean and peak load per meter, weighting hours equally."""
    monthly_df = (
        consumption.groupBy("source_id", utc_month().alias("month"))
        .agg(*load_statistics())
        .drop("min_kw")
    )
    return fill_calendar(monthly_df, Grain.MONTH, ["total_kwh"])


def daily_generation_calendar(
    generation: DataFrame, rated_kw: float = RATED_KW
) -> DataFrame:
    """Return a dense daily rollup of output, capacity factor and mean wind speed per turbine."""
    return fill_calendar(
        daily_generation(generation, rated_kw).drop("hours"), Grain.DAY, ["gen_kwh"]
    )


def fill_calendar(
    rollup_df: DataFrame, grain: Grain, sum_cols: Sequence[str]
) -> DataFrame:
    """Add missing buckets between each series' first and last. The date range bounds the window partition size."""
    bucket = F.col(grain.value)
    step = F.expr(f"INTERVAL 1 {grain.value}")
    fill_end = F.coalesce(
        F.lead(bucket).over(Window.partitionBy("source_id").orderBy(bucket)) - step,
        bucket,
    )
    value_cols = rollup_df.drop("source_id", grain.value).columns
    return (
        rollup_df.withColumn("_until", fill_end)
        .withColumn("_bucket", F.explode(F.sequence(bucket, "_until", step)))
        .withColumns(
            {
                name: F.when(F.col("_bucket") == bucket, F.col(name))
                for name in value_cols
            }
        )
        .select("source_id", F.col("_bucket").alias(grain.value), *value_cols)
        .fillna(0.0, list(sum_cols))
    )


def trailing_mean(calendar_df: DataFrame, value: str, days: int = 30) -> DataFrame:
    """Return a daily energy column and its rolling mean over the last ``days`` days, allowing partial windows."""
    return apply_blockwise_window(
        calendar_df.select("source_id", "day", value),
        ["source_id"],
        F.unix_date("day"),
        lambda df, window: df.withColumn(
            f"mean_{days}d_kwh", F.avg(value).over(window.rowsBetween(1 - days, 0))
        ),
        behind=days - 1,
    )


def fleet_daily_peak(consumption: DataFrame) -> DataFrame:
    """Return the daily peak, peak hour and load factor of the combined demand of all meters."""
    readings_df = consumption.filter(F.col(LOAD_COLUMN).isNotNull()).withColumn(
        "day", utc_date()
    )
    meter_counts_df = readings_df.groupBy("day").agg(
        F.count_distinct("source_id").alias("meters")
    )
    gap_to_peak = F.max("fleet_kw").over(Window.partitionBy("day")) - F.col("fleet_kw")
    daily_df = (
        readings_df.groupBy("day", "ts")
        .agg(F.sum(LOAD_COLUMN).alias("fleet_kw"))
        .withColumn("peak_hour", F.when(gap_to_peak <= _PEAK_TOLERANCE_KW, utc_hour()))
        .groupBy("day")
        .agg(
            F.count("*").alias("hours"),
            *load_statistics("fleet_kw"),
            F.min("peak_hour").alias("peak_hour"),
        )
    )
    return meter_counts_df.join(daily_df.drop("min_kw"), "day").withColumns(
        peak_ratios()
    )
