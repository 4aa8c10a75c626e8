"""Joins that enrich meter readings with weather data.

All meters share one weather series, which grows with time but not with fleet size. It is
broadcast when small enough, so that the readings keep their partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from meterflow.config import PRIMARY_STATION_ID
from meterflow.functions.clock import epoch_hour
from meterflow.functions.energy import degree_hours
from meterflow.operators.frames import broadcast_if_small
from meterflow.operators.series import run_per_series


def join_weather(
    hourly_df: DataFrame,
    weather: DataFrame,
    measures: Sequence[str] = ("tavg_c",),
    *,
    how: str = "left",
    station_id: int = PRIMARY_STATION_ID,
) -> DataFrame:
    """Join one station's measures on ``ts``. An ``inner`` join drops hours the station has no row for."""
    station_df = weather.filter(F.col("station_id") == station_id).select(
        "ts", *measures
    )
    return hourly_df.join(broadcast_if_small(station_df), "ts", how).select(
        *hourly_df.columns, *measures
    )


def join_temperature_with_fallback(
    hourly_df: DataFrame,
    weather: DataFrame,
    stations: DataFrame,
    station_id: int = PRIMARY_STATION_ID,
) -> DataFrame:
    """Add temperature and degree-hours, using the first available fallback station if the primary has no reading."""
    is_primary = F.col("station_id") == station_id
    preferred_df = (
        weather.filter(F.col("tavg_c").isNotNull())
        .join(stations.select("station_id", "station_role"), "station_id", "left")
        .filter(is_primary | (F.col("station_role") == "fallback"))
        .groupBy("ts")
        .agg(F.min(F.struct(~is_primary, "station_id", "tavg_c")).alias("best"))
        .select("ts", "best.station_id", "best.tavg_c")
    )
    joined_df = hourly_df.join(broadcast_if_small(preferred_df), "ts", "left")
    return joined_df.select(*hourly_df.columns, "station_id", "tavg_c").withColumns(
        degree_hours()
    )


def join_latest_temperature(
    hourly_df: DataFrame, weather: DataFrame, station_id: int = PRIMARY_STATION_ID
) -> DataFrame:
    """Add the station's latest ``tavg_c`` at or before each row's hour (an as-of join).

    Observations are forward-filled to every hour, so that this runs as an equi-join.
    """
    observations_df = weather.filter(
        (F.col("station_id") == station_id) & F.col("tavg_c").isNotNull()
    ).select("station_id", "ts", "tavg_c", epoch_hour().alias("_hour"))

    def add_valid_until(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("_until", F.lead("_hour").over(window) - 1)

    ranges_df = run_per_series(
        observations_df,
        lambda df, layout: layout.with_neighbours(
            df, add_valid_until, behind=0, ahead=1
        ),
        "station_id",
    )
    filled_df = ranges_df.select(
        F.explode(F.sequence("_hour", F.coalesce("_until", "_hour"))).alias("_hour"),
        "tavg_c",
    )
    last_observed_hour = F.lit(observations_df.agg(F.max("_hour")).first()[0])
    return (
        hourly_df.withColumn("_hour", F.least(epoch_hour(), last_observed_hour))
        .join(broadcast_if_small(filled_df), "_hour", "left")
        .drop("_hour")
    )
