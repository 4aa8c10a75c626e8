"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.wind`."""

from meterflow.plans.features_sql import GENERATION_DAILY

_CURVE_POINTS = (
    "(FROM generation_hourly WHERE wind_speed_ms IS NOT NULL AND power_kw IS NOT NULL)"
)

GENERATION_KPIS = f"""
    SELECT *
    FROM (SELECT source_id, count(*) AS hours, avg(power_kw) AS mean_kw, max(power_kw) AS peak_kw
          FROM generation_hourly GROUP BY ALL)
    JOIN (SELECT source_id, 100 * avg(capacity_factor) AS capacity_factor_pct FROM ({GENERATION_DAILY}) GROUP BY ALL)
    USING (source_id)"""

CAPACITY_FACTOR_BY_MONTH = f"""
    SELECT source_id, month(day)::INT AS month, count(capacity_factor) AS days,
           100 * avg(capacity_factor) AS capacity_factor_pct
    FROM ({GENERATION_DAILY})
    GROUP BY ALL"""

GENERATION_TREND_30 = f"""
    SELECT source_id, day, gen_kwh,
           avg(gen_kwh) OVER (PARTITION BY source_id ORDER BY day ROWS 29 PRECEDING) AS mean_30d_kwh
    FROM ({GENERATION_DAILY})"""

POWER_CURVE = f"""
    SELECT source_id, round_even(wind_speed_ms, 0)::BIGINT AS wind_bin, count(*) AS hours, avg(power_kw) AS mean_kw
    FROM {_CURVE_POINTS}
    GROUP BY ALL"""

THEORETICAL_POWER_SHORTFALL = f"""
    SELECT *, curve_kwh - actual_kwh AS shortfall_kwh, actual_kwh / nullif(curve_kwh, 0) AS yield_ratio
    FROM (SELECT source_id, ts::DATE AS day, count(*) AS hours,
                 sum(CASE WHEN wind_speed_ms < 3 OR wind_speed_ms >= 25 THEN 0
                          WHEN wind_speed_ms >= 12 THEN 3600
                          ELSE 3600 * pow((wind_speed_ms - 3) / 9, 3) END) AS curve_kwh,
                 sum(power_kw) AS actual_kwh
          FROM {_CURVE_POINTS}
          GROUP BY ALL)"""
