"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.consumption`."""

from meterflow.plans.common_sql import (
    MONTH,
    STATION_ONE_WEATHER,
    correlation_sql,
    season,
)
from meterflow.plans.features_sql import CONSUMPTION_DAILY

CONSUMPTION_SELECTION_KPIS = f"""
    SELECT source_id, day_type, count(*) AS hours, avg(active_power_kwh) AS mean_kw,
           max(active_power_kwh) AS peak_kw, avg(tavg_c) AS mean_temp_c
    FROM (SELECT *, unnest(['All', if(isodow(ts) > 5, 'Weekend', 'Weekday')]) AS day_type
          FROM consumption_hourly WHERE ts::DATE BETWEEN '2024-11-15' AND '2025-01-15')
    LEFT JOIN {STATION_ONE_WEATHER} USING (ts)
    GROUP BY ALL"""

LOAD_PROFILE = """
    SELECT source_id, hour(ts)::INT AS hour,
           avg(active_power_kwh) FILTER (isodow(ts) <= 5) AS weekday_kw,
           avg(active_power_kwh) FILTER (isodow(ts) > 5) AS weekend_kw
    FROM consumption_hourly
    GROUP BY ALL"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"avg(active_power_kwh) FILTER (hour(ts) = {hour}) AS h{hour:02}"
    for hour in range(24)
)
LOAD_HEATMAP = f"""
    SELECT source_id, dow::INT AS dow, {_HOUR_PIVOT_COLUMNS}
    FROM (SELECT source_id, unnest(range(7)) AS dow FROM consumption_hourly GROUP BY source_id)
    LEFT JOIN (SELECT *, isodow(ts) - 1 AS dow FROM consumption_hourly) USING (source_id, dow)
    GROUP BY ALL"""

MONTHLY_BY_SEASON = f"""
    SELECT source_id, {MONTH} AS month, {season("ts")} AS season, coalesce(sum(active_power_kwh), 0) AS total_kwh
    FROM consumption_hourly
    GROUP BY ALL"""

SUBMETER_MONTHLY = " UNION ALL ".join(f"""
    SELECT source_id, {MONTH} AS month, '{circuit}' AS circuit, coalesce(sum(sub_{circuit.lower()}_kwh), 0) AS kwh
    FROM consumption_hourly
    GROUP BY ALL""" for circuit in ("Kitchen", "Laundry", "Climate"))

TEMPERATURE_TREND = f"""
    WITH lines AS (
        SELECT source_id, count(*) AS days, min(temp_c) AS coldest, max(temp_c) AS warmest,
               regr_slope(total_kwh, temp_c) AS slope, regr_intercept(total_kwh, temp_c) AS intercept,
               {correlation_sql("total_kwh", "temp_c")} AS r
        FROM ({CONSUMPTION_DAILY})
        WHERE temp_c IS NOT NULL
        GROUP BY ALL
        HAVING days > 2 AND warmest - coldest > 1e-12
    )
    SELECT source_id, point_no, coldest + (warmest - coldest) * point_no / 99 AS temp_c,
           intercept + slope * temp_c AS trend_kwh, days, slope, intercept, r
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM lines)"""

CONSUMPTION_TREND_30 = f"""
    SELECT source_id, day, total_kwh,
           avg(total_kwh) OVER (PARTITION BY source_id ORDER BY day ROWS 29 PRECEDING) AS mean_30d_kwh
    FROM ({CONSUMPTION_DAILY})"""

DAILY_ROLLUP_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY day, source_id)::INT AS row_no, source_id, day, total_kwh, par,
           count(*) OVER () AS daily_rows, avg(total_kwh) OVER () AS mean_daily_kwh, avg(par) OVER () AS mean_par
    FROM ({CONSUMPTION_DAILY})
    QUALIFY row_no <= 5"""

FLEET_DAILY_PEAK = """
    WITH readings AS (
        SELECT *, ts::DATE AS day FROM consumption_hourly WHERE active_power_kwh IS NOT NULL
    ), fleet AS (
        SELECT day, ts, sum(active_power_kwh) AS kw, max(sum(active_power_kwh)) OVER (PARTITION BY day) AS top
        FROM readings GROUP BY day, ts
    )
    SELECT day, meters, count(*) AS hours, sum(kw) AS total_kwh, avg(kw) AS mean_kw, max(kw) AS peak_kw,
           (min(hour(ts)) FILTER (top - kw <= 1e-6))::INT AS peak_hour,
           max(kw) / nullif(avg(kw), 0) AS par, avg(kw) / nullif(max(kw), 0) AS load_factor
    FROM fleet JOIN (SELECT day, count(DISTINCT source_id) AS meters FROM readings GROUP BY ALL) USING (day)
    GROUP BY day, meters"""
