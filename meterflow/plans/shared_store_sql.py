"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.shared_store`."""

from meterflow.plans.cleaning_sql import cleaned
from meterflow.plans.common_sql import (
    KEYS,
    MEASURES,
    IS_WHOLE_HOUR,
    deduplicated_feed_sql,
)
from meterflow.plans.ingest_sql import INGEST_METER_CSV, METER_CSV_FILE_AUDIT

_LOAD_ORDER = "(VALUES (1, 'incremental'), (2, 'stream'), (3, 'upsert'), (4, 'csv')) AS turns(turn, job)"
_IS_REGISTERED = {
    "source_id": "source_id IN (SELECT source_id FROM data_source)",
    "station_id": "station_id IN (SELECT station_id FROM station)",
}
_IS_LOADABLE = f"{IS_WHOLE_HOUR} AND {_IS_REGISTERED['source_id']}"
_IS_VALID = f"coalesce({_IS_LOADABLE} AND ts <= received_at, false)"
_METERED_DATASETS = ("consumption", "generation")


def _written_rows_sql(step: int, name: str, from_clause: str) -> str:
    return f"SELECT {step} AS turn, '{name}' AS dataset, {KEYS[name]} AS id, ts, {MEASURES[name][0]} AS value {from_clause}"


_AFTER_WATERMARK = "LEFT JOIN ingest_watermark USING (source_id) WHERE coalesce(ts > last_loaded_ts, true)"
_KEEP_FIRST_LINE = (
    "QUALIFY row_number() OVER (PARTITION BY source_id, ts ORDER BY line_id) = 1"
)

# All rows written to the fact tables, tagged with their load step (``turn``). Step 0 is the initial state.
_WRITTEN_ROWS = " UNION ALL ".join(
    [
        *(_written_rows_sql(0, name, f"FROM {name}_hourly") for name in KEYS),
        *(
            _written_rows_sql(
                1,
                name,
                f"FROM {deduplicated_feed_sql(name, _IS_VALID)} {_AFTER_WATERMARK}",
            )
            for name in _METERED_DATASETS
        ),
        _written_rows_sql(
            2, "consumption", f"FROM {deduplicated_feed_sql('consumption', _IS_VALID)}"
        ),
        *(
            _written_rows_sql(
                3, name, f"FROM ({cleaned(name)}) WHERE {_IS_REGISTERED[key]}"
            )
            for name, key in KEYS.items()
        ),
        _written_rows_sql(
            4,
            "consumption",
            f"FROM ({INGEST_METER_CSV}) WHERE {_IS_LOADABLE} {_KEEP_FIRST_LINE}",
        ),
    ]
)

SHARED_STORE_RUN = f"""
    WITH facts AS (
        SELECT job, dataset, id AS source_id, ts, value
        FROM ({_WRITTEN_ROWS}) AS writes JOIN {_LOAD_ORDER} ON writes.turn <= turns.turn
        WHERE dataset <> 'weather'
        QUALIFY row_number() OVER (PARTITION BY job, dataset, id, ts ORDER BY writes.turn DESC) = 1
    ), days AS (
        SELECT job, dataset, source_id, ts::DATE AS day,
               count(*) AS hours, sum(value) AS total, avg(value) AS mean, max(value) AS peak
        FROM facts GROUP BY ALL
    )
    SELECT job, dataset, source_id, date_trunc('month', day)::DATE AS month, sum(hours)::BIGINT AS hours,
           count(*) AS days, sum(total) AS total_kwh, avg(mean) AS mean_kw, max(peak) AS peak_kw
    FROM days GROUP BY ALL"""

_INPUT_COUNTS = " UNION ALL ".join(
    [
        *(
            f"SELECT {step}, '{name}', count(*), count(*) FILTER (NOT {_IS_VALID}) FROM {name}_raw"
            for step, name in (
                (1, "consumption"),
                (1, "generation"),
                (2, "consumption"),
            )
        ),
        *(
            f"SELECT 3, '{name}', count(*), count(*) FILTER (NOT {_IS_REGISTERED[key]}) FROM ({cleaned(name)})"
            for name, key in KEYS.items()
        ),
        f"""SELECT 4, 'consumption', coalesce(sum(lines_read), 0)::BIGINT,
                   coalesce(sum(lines_read - skipped), 0)::BIGINT
                   - (SELECT count(*) FROM ({INGEST_METER_CSV}) WHERE {_IS_LOADABLE})
            FROM ({METER_CSV_FILE_AUDIT})""",
    ]
)

# The audit of the four loads, excluding run ids and timestamps, which differ between runs.
AUDIT_COUNTS = f"""
    WITH writes AS (
        SELECT turn, dataset, turn = min(turn) OVER (PARTITION BY dataset, id, ts) AS is_first FROM ({_WRITTEN_ROWS})
    )
    SELECT job, offered.dataset, rows_read,
           count(*) FILTER (writes.turn = offered.turn AND is_first) AS rows_inserted,
           count(*) FILTER (writes.turn = offered.turn AND NOT is_first) AS rows_updated,
           rows_rejected, rows_read - rows_rejected - rows_inserted - rows_updated AS rows_skipped,
           count(*) FILTER (writes.turn <= offered.turn AND is_first) AS rows_after, 'success' AS status
    FROM ({_INPUT_COUNTS}) AS offered(turn, dataset, rows_read, rows_rejected)
    JOIN {_LOAD_ORDER} USING (turn) LEFT JOIN writes USING (dataset)
    GROUP BY job, offered.dataset, rows_read, rows_rejected"""
