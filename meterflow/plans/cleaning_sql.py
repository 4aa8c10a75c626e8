"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.cleaning`.

Unlike the jobs, these queries build the full grid of series and hours.
"""

from meterflow.plans.common_sql import (
    KEYS,
    MEASURES,
    IS_WHOLE_HOUR,
    deduplicated_feed_sql,
)

_FIRST_HOUR = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"
_LAST_HOUR = "TIMESTAMPTZ '2025-05-31 23:00:00+00'"


def _spike_scores_sql(name: str, by_hour: bool = False) -> str:
    main_col = MEASURES[name][0]
    window = f"(PARTITION BY {KEYS[name]} {', hour(ts)' if by_hour else ''})"
    return f"""(
        WITH centred AS (
            SELECT *, median({main_col}) OVER {window} AS median_value FROM {deduplicated_feed_sql(name)}
        ), spread AS (
            SELECT *, median(abs({main_col} - median_value)) OVER {window} AS exact_mad FROM centred
        )
        SELECT *, if(exact_mad = 0, 1e-9, exact_mad) AS mad, abs({main_col} - median_value) / (1.4826 * mad) AS z
        FROM spread)"""


def interpolated_grid_sql(
    name: str, strict: bool = False, by_hour: bool = False
) -> str:
    """Build a query for each series' hourly grid after interpolation, including masked hours."""
    key, measures = KEYS[name], MEASURES[name]
    main_col = measures[0]
    endpoints_sql = ", ".join(
        f"""last_value(if({m} IS NULL, NULL, {{'n': n, 'v': {m}}}) IGNORE NULLS) OVER earlier AS {m}_from,
            first_value(if({m} IS NULL, NULL, {{'n': n, 'v': {m}}}) IGNORE NULLS) OVER later AS {m}_to"""
        for m in measures
    )
    interpolated_sql = ", ".join(
        f"""CASE WHEN {m} IS NOT NULL THEN {m}
                 WHEN {f"{m}_to.n - 1" if strict else "n"} - {m}_from.n <= 3
                 THEN {m}_from.v + ({m}_to.v - {m}_from.v) * (n - {m}_from.n) / ({m}_to.n - {m}_from.n) END AS {m}"""
        for m in measures
    )
    text_cols_sql = """, sky_cond, coalesce(last_value(source_station IGNORE NULLS) OVER earlier,
                                    first_value(source_station IGNORE NULLS) OVER later) AS source_station"""
    windows = f"""
        WINDOW earlier AS (PARTITION BY {key} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               later AS (PARTITION BY {key} ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""
    return f"""(
        WITH despiked AS (
            SELECT * REPLACE (if(z > 6, NULL, {main_col}) AS {main_col}) FROM {_spike_scores_sql(name, by_hour)}
        ), grid AS (
            SELECT {key}, unnest(generate_series({_FIRST_HOUR}, {_LAST_HOUR}, INTERVAL 1 HOUR)) AS ts
            FROM (SELECT DISTINCT {key} FROM despiked)
        ), aligned AS (
            SELECT *, epoch(ts) / 3600 AS n FROM grid LEFT JOIN despiked USING ({key}, ts)
        ), anchored AS (
            SELECT *, {main_col} IS NOT NULL AS observed, {endpoints_sql} FROM aligned {windows}
        ), filled AS (
            SELECT {key}, ts, {interpolated_sql}, observed AS completeness {text_cols_sql if name == "weather" else ""}
            FROM anchored {windows}
        )
        SELECT * REPLACE (CASE WHEN completeness THEN 1 WHEN {main_col} IS NULL THEN 0 ELSE 0.5 END::DOUBLE AS completeness)
        FROM filled)"""


def cleaned(name: str, strict: bool = False, by_hour: bool = False) -> str:
    return f"SELECT * FROM {interpolated_grid_sql(name, strict, by_hour)} WHERE completeness > 0"


CLEAN_CONSUMPTION = cleaned("consumption")
CLEAN_GENERATION = cleaned("generation")
CLEAN_WEATHER = cleaned("weather")
CLEAN_CONSUMPTION_STRICT = cleaned("consumption", strict=True)
CLEAN_CONSUMPTION_BY_HOUR = cleaned("consumption", by_hour=True)

SERIES_QUALITY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, series_id, raw_rows, delivered - raw_rows AS repeats_dropped, off_grid_rows,
           spikes_removed, gaps_imputed, long_gaps_masked, clean_rows, mean_completeness
    FROM (SELECT {key} AS series_id, count(ts) AS delivered FROM {name}_raw GROUP BY ALL)
    JOIN (SELECT {key} AS series_id, count(*) AS raw_rows, count(*) FILTER (z > 6) AS spikes_removed,
                 count(*) FILTER (NOT ({IS_WHOLE_HOUR} AND ts BETWEEN {_FIRST_HOUR} AND {_LAST_HOUR})) AS off_grid_rows
          FROM {_spike_scores_sql(name)} GROUP BY ALL) USING (series_id)
    JOIN (SELECT {key} AS series_id, count(*) FILTER (completeness = 0.5) AS gaps_imputed,
                 count(*) FILTER (completeness = 0) AS long_gaps_masked,
                 count(*) FILTER (completeness > 0) AS clean_rows,
                 avg(completeness) FILTER (completeness > 0) AS mean_completeness
          FROM {interpolated_grid_sql(name)} GROUP BY ALL) USING (series_id)"""
    for name, key in KEYS.items()
)

_COUNTER_TOTALS = ", ".join(
    f"coalesce(sum({counter}), 0)::BIGINT AS {counter}"
    for counter in ("spikes_removed", "gaps_imputed", "long_gaps_masked", "clean_rows")
)

CLEANING_REPORT = f"""
    SELECT dataset, count(series_id) AS series, coalesce(sum(raw_rows), 0)::BIGINT AS raw_rows,
           count(series_id) * 2880 AS grid_rows, {_COUNTER_TOTALS},
           sum(mean_completeness * clean_rows) / sum(clean_rows) AS mean_completeness
    FROM (VALUES ('consumption'), ('generation'), ('weather')) AS datasets(dataset)
    LEFT JOIN ({SERIES_QUALITY_REPORT}) USING (dataset)
    GROUP BY ALL"""

REMOVED_SPIKES = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, {key} AS series_id, ts, {MEASURES[name][0]} AS value, median_value, mad, z
    FROM {_spike_scores_sql(name)} WHERE z > 6""" for name, key in KEYS.items())

MEDIAN_MAD = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, {key} AS series_id, median_value, exact_mad AS mad, count(z) AS readings,
           median_value - 6 * 1.4826 * s.mad AS lower_limit, median_value + 6 * 1.4826 * s.mad AS upper_limit
    FROM {_spike_scores_sql(name)} AS s WHERE median_value IS NOT NULL GROUP BY ALL"""
    for name, key in KEYS.items()
)

HOURLY_GRID = f"SELECT source_id, ts, active_power_kwh, completeness FROM {interpolated_grid_sql('consumption')}"

RESAMPLE_TO_HOUR = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, source_id, date_trunc('hour', ts) AS hour_ts, count(*) AS readings,
           count({main_col}) AS valid_readings, avg({main_col}) AS mean_kw, min({main_col}) AS min_kw, max({main_col}) AS max_kw
    FROM {deduplicated_feed_sql(name)} GROUP BY ALL"""
    for name, main_col in (
        ("consumption", "active_power_kwh"),
        ("generation", "power_kw"),
    )
)
