"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.quality`."""

from meterflow.plans.common_sql import union_datasets_sql

CHECK_NOT_NULL = union_datasets_sql("""
    SELECT ingest_seq, column_name, received_at, count(*) AS copies
    FROM (SELECT *, 'ts' AS column_name FROM {name}_raw WHERE ts IS NULL
          UNION ALL SELECT *, '{key}' FROM {name}_raw WHERE {key} IS NULL)
    GROUP BY ALL""")

CHECK_PRIMARY_KEYS = union_datasets_sql("""
    SELECT {key} AS series_id, ts, count(*) AS row_count, count(DISTINCT ingest_seq) AS deliveries,
           min(ingest_seq) AS first_seq, count(DISTINCT coalesce({main}, 'NaN'::DOUBLE)) > 1 AS conflicting
    FROM {name}_raw
    WHERE {key} IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1""")

CHECK_FOREIGN_KEYS = union_datasets_sql("""
    SELECT {key} AS series_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {name}_raw ANTI JOIN {register} USING ({key})
    WHERE {key} IS NOT NULL
    GROUP BY ALL""")

GAP_REPORT = union_datasets_sql("""
    SELECT series_id, ts + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
           date_diff('hour', ts, next_ts) - 1 AS missing_hours
    FROM (SELECT {key} AS series_id, ts, lead(ts) OVER (PARTITION BY {key} ORDER BY ts) AS next_ts
          FROM {name}_hourly WHERE {main} IS NOT NULL)
    WHERE missing_hours > 0""")

_READINGS = union_datasets_sql(
    "SELECT source_id, ts, {main} AS value FROM {name}_hourly", with_weather=False
)
SOURCE_COVERAGE = f"""
    SELECT source_id, source_name, source_domain, provider, count(ts) AS hourly_rows,
           min(ts) AS first_ts, max(ts) AS last_ts, min(value) AS min_value, max(value) AS max_value,
           100 * count(ts) / (date_diff('hour', min(ts), max(ts)) + 1) AS coverage_pct
    FROM data_source LEFT JOIN ({_READINGS}) USING (source_id)
    GROUP BY ALL"""

# DuckDB's case mapping is one-to-one, so the sharp s must be expanded to "SS" explicitly.
SOURCE_NAME_KEYS = r"""
    SELECT *, count(*) OVER (PARTITION BY name_key) AS sources_with_key
    FROM (SELECT source_id,
                 upper(replace(regexp_replace(source_name, '[\t-\r\x85\pZ]', '', 'g'), 'ß', 'SS')) AS name_key
          FROM data_source)"""
