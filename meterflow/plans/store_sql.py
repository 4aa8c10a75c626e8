"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.store`."""

from meterflow.plans.common_sql import MONTH, union_datasets_sql

_CONTENT_STATISTICS = "count(DISTINCT {key}) AS series, sum({main}) AS value_sum"

_LOAD_SUMMARY = union_datasets_sql(
    f"SELECT count(*) AS rows_loaded, {_CONTENT_STATISTICS}, 'success' AS status FROM {{name}}_hourly"
)
LOAD_STORE = f"SELECT * RENAME (dataset AS table_name) FROM ({_LOAD_SUMMARY})"

MONTHLY_CHUNK_SCAN = union_datasets_sql(f"""
    SELECT {{key}} AS series_id, {MONTH} AS month, count(*) AS row_count,
           min(ts) AS first_ts, max(ts) AS last_ts, sum({{main}}) AS value_sum
    FROM {{name}}_hourly
    WHERE ts >= '2024-11-15 00:00:00+00' AND ts < '2025-01-16 00:00:00+00'
    GROUP BY ALL""")

COMPACT_OLD_CHUNKS = union_datasets_sql(f"""
    SELECT {MONTH} AS month, {MONTH} <= '2024-10-01' AS compacted, count(*) AS row_count, {_CONTENT_STATISTICS}
    FROM {{name}}_hourly
    GROUP BY ALL""")

_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in "consumption_hourly generation_hourly weather_hourly data_source station ingest_watermark".split()
)
STORE_INVENTORY = f"SELECT *, row_number() OVER (ORDER BY table_name)::INT AS place FROM ({_ROW_COUNTS})"

MONTHLY_ENERGY_BY_PROVIDER = f"""
    SELECT coalesce(provider, 'unknown') AS provider, {MONTH} AS month, count(DISTINCT source_id) AS meters,
           count(*) AS hours, sum(active_power_kwh) AS total_kwh, max(active_power_kwh) AS peak_kw
    FROM consumption_hourly LEFT JOIN data_source USING (source_id)
    GROUP BY ALL"""
