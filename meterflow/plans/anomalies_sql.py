"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.anomalies`."""

CANDIDATE_CONDITION = "(abs(z) > 3.5 AND abs(residual) > 0.3)"
SPIKE_CONDITION = "(abs(z) > 6 AND abs(residual) > 0.6)"

_SERIES_WINDOW = "(PARTITION BY source_id ORDER BY ts)"
_BASELINE_WINDOW = "(PARTITION BY source_id, month(ts), hour(ts))"

_READINGS = f"""(
    SELECT source_id, ts, active_power_kwh AS value, row_number() OVER {_SERIES_WINDOW} - 1 AS row_no
    FROM consumption_hourly
    WHERE active_power_kwh IS NOT NULL)"""

_FAULT_JOIN_CONDITION = "faults.source_id = readings.source_id AND row_no >= start_row AND row_no < start_row::BIGINT + n_rows"

_INJECTED = f"""(
    SELECT readings.source_id, ts, row_no, readings.value AS original,
           readings.value * coalesce(product(factor), 1) AS value, count(factor) > 0 AS is_injected
    FROM {_READINGS} AS readings LEFT JOIN fault_scenarios AS faults ON {_FAULT_JOIN_CONDITION}
    GROUP BY readings.source_id, ts, row_no, readings.value)"""


def _build_flags_sql(readings_sql: str) -> str:
    return f"""(
        WITH centred AS (
            SELECT *, value - median(value) OVER {_BASELINE_WINDOW} AS residual FROM {readings_sql}
        ), scored AS (
            SELECT *, coalesce(residual / nullif(1.4826 * median(abs(residual)) OVER {_BASELINE_WINDOW}, 0), 0) AS z
            FROM centred
        )
        SELECT *, {SPIKE_CONDITION} OR {CANDIDATE_CONDITION} AND (lag({CANDIDATE_CONDITION}, 1, false) OVER {_SERIES_WINDOW}
                                              OR lead({CANDIDATE_CONDITION}, 1, false) OVER {_SERIES_WINDOW}) AS is_anomaly
        FROM scored)"""


_FLAGS = _build_flags_sql(_READINGS)

ANOMALY_FLAGS = f"SELECT source_id, ts, value, residual, z, is_anomaly FROM {_FLAGS}"

ANOMALY_LOG = f"""
    SELECT source_id, strftime(ts, '%Y-%m-%d %H:%M') AS time_text, value AS value_kw FROM {_FLAGS} WHERE is_anomaly"""

ANOMALY_BY_HOUR = f"""
    SELECT source_id, hour::INT AS hour, count(*) FILTER (is_anomaly) AS flagged
    FROM (SELECT source_id, unnest(range(24)) AS hour FROM {_READINGS} GROUP BY source_id)
    LEFT JOIN (SELECT *, hour(ts) AS hour FROM {_FLAGS}) USING (source_id, hour)
    GROUP BY ALL"""

ANOMALY_ZOOM = f"""
    WITH flags AS {_FLAGS}, meters AS (
        SELECT source_id, count(*) AS n, list(row_no ORDER BY ts) FILTER (is_anomaly) AS flagged FROM flags GROUP BY ALL
    )
    SELECT source_id, ts, row_no, value, is_anomaly
    FROM flags JOIN meters USING (source_id)
    WHERE row_no - coalesce(flagged[len(flagged) // 3 + 1], n // 2) BETWEEN -360 AND 359"""

ANOMALY_EPISODES = f"""
    SELECT source_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings,
           sum(residual) AS deviation_kwh, max(abs(z)) AS max_abs_z
    FROM (SELECT *, row_no - row_number() OVER {_SERIES_WINDOW} AS episode FROM {_FLAGS} WHERE is_anomaly)
    GROUP BY source_id, episode"""

ANOMALY_BASELINE = f"""
    SELECT source_id, month(ts)::INT AS month, hour(ts)::INT AS hour, count(*) AS readings,
           median(value) AS median_kwh, median(abs(value - centre)) AS mad_kwh
    FROM (SELECT *, median(value) OVER {_BASELINE_WINDOW} AS centre FROM {_READINGS})
    GROUP BY ALL"""

ANOMALY_INJECTED_SERIES = f"SELECT * EXCLUDE (row_no) FROM {_INJECTED}"

ANOMALY_EVALUATION = f"""
    WITH counts AS (
        SELECT source_id, count(*) FILTER (is_injected) AS injected_hours,
               count(*) FILTER (is_anomaly) AS flagged_hours,
               count(*) FILTER (is_injected AND is_anomaly) AS true_positives
        FROM {_build_flags_sql(_INJECTED)} GROUP BY ALL
    ), rates AS (
        SELECT *, flagged_hours - true_positives AS false_positives,
               injected_hours - true_positives AS false_negatives,
               true_positives / greatest(flagged_hours, 1) AS precision,
               true_positives / greatest(injected_hours, 1) AS recall
        FROM counts
    )
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM rates"""

ANOMALY_EVENT_RECALL = f"""
    SELECT scenario_id, faults.source_id, fault_kind, count(ts) AS rows_hit,
           count(*) FILTER (is_anomaly) AS rows_flagged, coalesce(bool_or(is_anomaly), false) AS detected,
           date_diff('hour', min(ts), min(ts) FILTER (is_anomaly)) AS delay_hours
    FROM fault_scenarios AS faults LEFT JOIN {_build_flags_sql(_INJECTED)} AS readings ON {_FAULT_JOIN_CONDITION}
    GROUP BY ALL"""
