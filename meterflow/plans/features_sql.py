"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.features`."""

from meterflow.plans.common_sql import (
    GENERATION_STATISTICS,
    LOAD_STATISTICS,
    MONTH,
    STATION_ONE_WEATHER,
    WEATHER_MEASURES,
    correlation_sql,
    monthly_rollup_sql,
    season,
)

_WEATHER_COLUMNS = ", ".join(WEATHER_MEASURES)

_DEGREE_HOURS = (
    "if(tavg_c > 18, 0, 18 - tavg_c) AS hdh, if(tavg_c < 24, 0, tavg_c - 24) AS cdh"
)

_SEASON_AND_CYCLICAL_FEATURES = f"{season('ts')} AS season, " + ", ".join(
    f"{trig_func}(2 * pi() * {cycle_fraction}) AS {name}_{trig_func}"
    for name, cycle_fraction in (
        ("hour", "hour(ts) / 24"),
        ("doy", "dayofyear(ts) / 365"),
    )
    for trig_func in ("sin", "cos")
)


def _lag_and_rolling_sql(
    min_periods: int, frame: str = "23 PRECEDING AND CURRENT ROW"
) -> str:
    window_spec = "PARTITION BY source_id ORDER BY ts"
    lags = [
        f"lag(active_power_kwh, {lag}) OVER ({window_spec}) AS lag_{lag}h"
        for lag in (1, 24, 168)
    ]
    rolling = [
        f"""CASE WHEN count(active_power_kwh) OVER ({window_spec} ROWS BETWEEN {frame}) >= {min_periods}
                 THEN {agg_func}(list(active_power_kwh) OVER ({window_spec} ROWS BETWEEN {frame})) END AS roll_24h_{name}"""
        for name, agg_func in (("mean", "list_avg"), ("std", "list_stddev_samp"))
    ]
    return ", ".join(lags + rolling)


def _hourly_features_sql(window_features: str) -> str:
    return f"""
        SELECT meters.*, hour(ts)::INT AS hour, isodow(ts)::INT - 1 AS dow, month(ts)::INT AS month,
               (isodow(ts) > 5)::INT AS is_weekend, {_SEASON_AND_CYCLICAL_FEATURES}, {window_features}, {_WEATHER_COLUMNS}, {_DEGREE_HOURS}
        FROM consumption_hourly AS meters LEFT JOIN {STATION_ONE_WEATHER} USING (ts)"""


def _date_spine_sql(hourly_table: str, unit: str) -> str:
    start_date, end_date = (
        f"date_trunc('{unit}', {agg_func}(ts))::DATE" for agg_func in ("min", "max")
    )
    return f"""(
        SELECT source_id, unnest(generate_series({start_date}, {end_date}, INTERVAL 1 {unit}))::DATE AS {unit}
        FROM {hourly_table} GROUP BY source_id)"""


FEATURES_HOURLY = _hourly_features_sql(_lag_and_rolling_sql(24))
PAST_ONLY_FEATURES = _hourly_features_sql(
    _lag_and_rolling_sql(24, "24 PRECEDING AND 1 PRECEDING")
)

FEATURE_VIEW_HOURLY = f"""
    SELECT source_id, ts, active_power_kwh, COLUMNS('^sub_'), completeness,
           hour(ts)::INT AS hour, isodow(ts)::INT % 7 AS dow, month(ts)::INT AS month, isodow(ts) > 5 AS is_weekend,
           {_SEASON_AND_CYCLICAL_FEATURES}, {_lag_and_rolling_sql(1)}
    FROM consumption_hourly"""

CONSUMPTION_WEATHER_VIEW = f"""
    SELECT * REPLACE (coalesce(hdh, 0) AS hdh, coalesce(cdh, 0) AS cdh)
    FROM (SELECT source_id, ts, active_power_kwh, {_WEATHER_COLUMNS}, {_DEGREE_HOURS}
          FROM consumption_hourly JOIN {STATION_ONE_WEATHER} USING (ts))"""

CONSUMPTION_DAILY = f"""
    WITH hours AS (
        SELECT meters.*, tavg_c, {_DEGREE_HOURS} FROM consumption_hourly AS meters LEFT JOIN {STATION_ONE_WEATHER} USING (ts)
    ), days AS (
        SELECT source_id, ts::DATE AS day, {LOAD_STATISTICS},
               first(hour(ts) ORDER BY active_power_kwh DESC, ts) FILTER (active_power_kwh IS NOT NULL) AS peak_hour,
               avg(tavg_c) AS temp_c, sum(hdh) AS hdh, sum(COLUMNS('^sub_')), avg(completeness) AS mean_completeness
        FROM hours GROUP BY ALL
    )
    SELECT source_id, day, coalesce(total_kwh, 0) AS total_kwh, mean_kw, peak_kw, min_kw, peak_hour::INT AS peak_hour,
           peak_kw / nullif(mean_kw, 0) AS par, mean_kw / nullif(peak_kw, 0) AS load_factor, temp_c,
           coalesce(hdh, 0) AS hdh, coalesce(COLUMNS('^sub_'), 0), mean_completeness
    FROM {_date_spine_sql("consumption_hourly", "day")} LEFT JOIN days USING (source_id, day)"""

CONSUMPTION_MONTHLY = f"""
    SELECT source_id, month, coalesce(total_kwh, 0) AS total_kwh, mean_kw, peak_kw
    FROM {_date_spine_sql("consumption_hourly", "month")}
    LEFT JOIN (SELECT source_id, {MONTH} AS month, {LOAD_STATISTICS} FROM consumption_hourly GROUP BY ALL)
    USING (source_id, month)"""

GENERATION_DAILY = f"""
    SELECT * REPLACE (coalesce(gen_kwh, 0) AS gen_kwh)
    FROM {_date_spine_sql("generation_hourly", "day")}
    LEFT JOIN (SELECT source_id, ts::DATE AS day, {GENERATION_STATISTICS} FROM generation_hourly GROUP BY ALL)
    USING (source_id, day)"""

CONSUMPTION_MONTHLY_FROM_DAILY = monthly_rollup_sql("consumption_hourly")

PEAK_BEHAVIOUR = """
    avg(par) AS par_mean, avg(load_factor) AS load_factor_mean, avg(total_kwh) AS daily_total_mean_kwh,
    floor(median(peak_hour))::INT AS median_peak_hour,
    100 * count(*) FILTER (peak_hour BETWEEN 17 AND 21) / nullif(count(*), 0) AS evening_peak_share"""

FEATURE_STATS = f"""
    WITH hourly AS (
        SELECT source_id, count(*) AS hourly_rows, {correlation_sql("active_power_kwh", "tavg_c")} AS r_load_temp_hourly
        FROM consumption_hourly LEFT JOIN {STATION_ONE_WEATHER} USING (ts) GROUP BY ALL
    ), daily AS (
        SELECT source_id, count(*) AS daily_rows, count(DISTINCT date_trunc('month', day)) AS monthly_rows,
               {PEAK_BEHAVIOUR}, {correlation_sql("mean_kw", "temp_c")} AS r_load_temp_daily,
               {correlation_sql("total_kwh", "hdh", "temp_c IS NOT NULL")} AS r_load_hdh_daily
        FROM ({CONSUMPTION_DAILY}) GROUP BY ALL
    )
    SELECT source_id, hourly_rows, daily_rows, monthly_rows, par_mean, load_factor_mean, daily_total_mean_kwh,
           median_peak_hour, evening_peak_share, r_load_temp_hourly, r_load_temp_daily, r_load_hdh_daily
    FROM hourly JOIN daily USING (source_id)"""

_TIME_BASED_LAGS = ", ".join(
    f"""(SELECT active_power_kwh FROM consumption_hourly
         WHERE source_id = hours.source_id AND ts = hours.ts - INTERVAL {lag} HOUR) AS lag_{lag}h"""
    for lag in (1, 24, 168)
)

FEATURES_BY_CLOCK = f"""
    SELECT source_id, ts, active_power_kwh, {_TIME_BASED_LAGS},
           CASE WHEN list_count(span) = 24 THEN list_avg(span) END AS roll_24h_mean,
           CASE WHEN list_count(span) = 24 THEN list_stddev_samp(span) END AS roll_24h_std
    FROM (SELECT *, list(active_power_kwh)
                    OVER (PARTITION BY source_id ORDER BY ts RANGE INTERVAL 23 HOUR PRECEDING) AS span
          FROM consumption_hourly) AS hours"""

WEATHER_FALLBACK_JOIN = f"""
    WITH chosen AS (
        SELECT ts, station_id, tavg_c FROM weather_hourly
        WHERE tavg_c IS NOT NULL
          AND (station_id = 1 OR station_id IN (SELECT station_id FROM station WHERE station_role = 'fallback'))
        QUALIFY row_number() OVER (PARTITION BY ts ORDER BY station_id <> 1, station_id) = 1
    )
    SELECT source_id, ts, active_power_kwh, station_id, tavg_c, {_DEGREE_HOURS}
    FROM consumption_hourly LEFT JOIN chosen USING (ts)"""
