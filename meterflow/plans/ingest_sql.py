"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.ingest`."""

from meterflow.plans.common_sql import CONSUMPTION_MEASURES, KEYS, MEASURES


def _feed_profile_sql(dataset_name: str, file_format: str) -> str:
    measures = MEASURES[dataset_name]
    text_columns = ("sky_cond", "source_station") if dataset_name == "weather" else ()
    columns = (
        "ingest_seq",
        "received_at",
        "ts",
        KEYS[dataset_name],
        *measures,
        *text_columns,
    )
    return f"""
        SELECT '{dataset_name}' AS dataset, '{file_format}' AS file_format, count(*) AS row_count,
               {" + ".join(f"count(*) - count({column})" for column in columns)} AS null_cells,
               {" + ".join(f"count(*) FILTER (isnan({measure}))" for measure in measures)} AS nan_cells,
               count(DISTINCT ts) AS distinct_ts, min(ts) AS first_ts, max(ts) AS last_ts,
               sum({measures[0]}) FILTER (NOT isnan({measures[0]})) AS value_sum,
               {"coalesce(sum(length(sky_cond)), 0)" if text_columns else "0"}::BIGINT AS sky_chars
        FROM {dataset_name}_raw"""


LAND_RAW_FEEDS = " UNION ALL ".join(
    [
        *(_feed_profile_sql(dataset_name, "csv") for dataset_name in MEASURES),
        _feed_profile_sql("weather", "parquet"),
    ]
)

_CLASSIFIED_LINES = r"""
    WITH split AS (
        SELECT *, trim(line_text, e' \t\r') AS line,
               [trim(field, e' \t\r') FOR field IN string_split(line_text, ',')] AS fields
        FROM meter_csv_lines
    ), timed AS (
        SELECT *,
               CASE WHEN regexp_full_match(fields[1],
                        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
                        AND fields[1] NOT LIKE '0000%'
                    THEN try_cast(fields[1] AS TIMESTAMPTZ) END AS ts
        FROM split
    )
    SELECT *,
           CASE WHEN line IS NULL OR line = '' OR starts_with(line, 'time,') THEN 'skipped'
                WHEN len(fields) <> 9 THEN 'bad_shape'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(fields[2], '\d{1,18}') THEN 'bad_source'
                WHEN NOT list_bool_and([
                    field IN ('', 'NaN') OR (
                        regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND coalesce(isfinite(try_cast(field AS DOUBLE)), false))
                    FOR field IN fields[3:9]]) THEN 'bad_measure'
                ELSE 'loaded' END AS status
    FROM timed"""

_TYPED_MEASURES = ", ".join(
    f"try_cast(nullif(fields[{field_index}], 'NaN') AS DOUBLE) AS {measure}"
    for field_index, measure in enumerate(CONSUMPTION_MEASURES, 3)
)

INGEST_METER_CSV = f"""
    SELECT line_id, ts, try_cast(fields[2] AS BIGINT) AS source_id, {_TYPED_MEASURES}
    FROM ({_CLASSIFIED_LINES})
    WHERE status = 'loaded'"""

METER_CSV_FILE_AUDIT = f"""
    SELECT file_name, count(*) AS lines_read,
           count(*) FILTER (status = 'skipped') AS skipped,
           count(*) FILTER (status = 'bad_shape') AS bad_shape,
           count(*) FILTER (status = 'bad_time') AS bad_time,
           count(*) FILTER (status = 'bad_source') AS bad_source,
           count(*) FILTER (status = 'bad_measure') AS bad_measure,
           count(*) FILTER (status = 'loaded') AS rows_loaded,
           min(ts) FILTER (status = 'loaded') AS first_ts,
           max(ts) FILTER (status = 'loaded') AS last_ts
    FROM ({_CLASSIFIED_LINES})
    GROUP BY ALL"""
