"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.loading`."""

from meterflow.plans.cleaning_sql import CLEAN_CONSUMPTION, cleaned
from meterflow.plans.common_sql import (
    GENERATION_STATISTICS,
    KEYS,
    LOAD_STATISTICS,
    MEASURES,
    IS_WHOLE_HOUR,
    deduplicated_feed_sql,
    monthly_rollup_sql,
)

UPSERT_CONSUMPTION = f"""
    WITH incoming AS (FROM ({CLEAN_CONSUMPTION}) SEMI JOIN data_source USING (source_id))
    SELECT *, 'kept' AS outcome FROM consumption_hourly ANTI JOIN incoming USING (source_id, ts)
    UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN consumption_hourly USING (source_id, ts)
    UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN consumption_hourly USING (source_id, ts)"""

# The merge audit, excluding the run id and timestamps, which differ between runs.
MERGE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset, count(*) AS rows_read,
           count(*) FILTER (known.{key} IS NOT NULL AND stored.ts IS NULL) AS rows_inserted,
           count(*) FILTER (known.{key} IS NOT NULL AND stored.ts IS NOT NULL) AS rows_updated,
           count(*) FILTER (known.{key} IS NULL) AS rows_rejected,
           rows_inserted + (SELECT count(*) FROM {name}_hourly) AS rows_after, 'success' AS status
    FROM ({cleaned(name)}) AS offered
    LEFT JOIN {"station" if name == "weather" else "data_source"} AS known ON known.{key} = offered.{key}
    LEFT JOIN {name}_hourly AS stored ON stored.{key} = offered.{key} AND stored.ts = offered.ts"""
    for name, key in KEYS.items()
)

INCREMENTAL_LOAD = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, source_id, last_loaded_ts AS old_mark,
           coalesce(max(ts) FILTER (is_new), last_loaded_ts) AS new_mark,
           count(*) FILTER (is_new) AS rows_loaded, count(*) FILTER (NOT is_new) AS hours_skipped,
           sum({MEASURES[name][0]}) FILTER (is_new) AS value_sum
    FROM (SELECT *, coalesce(ts > last_loaded_ts, true) AS is_new
          FROM {deduplicated_feed_sql(name, f"{IS_WHOLE_HOUR} AND ts <= received_at")}
          JOIN data_source USING (source_id) LEFT JOIN ingest_watermark USING (source_id))
    GROUP BY source_id, last_loaded_ts""" for name in ("consumption", "generation"))


def _upserted_facts_sql(name: str, now: str) -> str:
    columns = ", ".join(("source_id", "ts", *MEASURES[name]))
    return f"""(
        WITH landed AS {deduplicated_feed_sql(name, f"{IS_WHOLE_HOUR} AND received_at <= '{now}'")}
        SELECT {columns} FROM landed
        UNION ALL SELECT {columns} FROM {name}_hourly ANTI JOIN landed USING (source_id, ts))"""


def _refresh_rollup_sql(before_sql: str, after_sql: str, refresh_predicate: str) -> str:
    return f"""
        SELECT *, false AS refreshed FROM ({before_sql}) WHERE NOT ({refresh_predicate})
        UNION ALL SELECT *, true FROM ({after_sql}) WHERE {refresh_predicate}"""


def _refresh_daily_rollup_sql(name: str, statistics: str) -> str:
    before_sql, after_sql = (
        f"SELECT source_id, ts::DATE AS day, {statistics} FROM {facts} GROUP BY ALL"
        for facts in (
            f"{name}_hourly",
            _upserted_facts_sql(name, "2025-02-04 06:00:00+00"),
        )
    )
    return _refresh_rollup_sql(
        before_sql, after_sql, "day IN ('2025-02-02', '2025-02-03')"
    )


REFRESH_CONSUMPTION_DAILY = _refresh_daily_rollup_sql("consumption", LOAD_STATISTICS)
REFRESH_GENERATION_DAILY = _refresh_daily_rollup_sql(
    "generation", f"count(*) AS hours, {GENERATION_STATISTICS}"
)

_REFRESHED_MONTHS = _refresh_rollup_sql(
    monthly_rollup_sql("consumption_hourly"),
    monthly_rollup_sql(_upserted_facts_sql("consumption", "2025-03-04 06:00:00+00")),
    "month = '2025-02-01'",
)
REFRESH_CONSUMPTION_MONTHLY = f"SELECT * EXCLUDE (days) FROM ({_REFRESHED_MONTHS})"
