"""DuckDB reference queries for the final output of each job in :mod:`meterflow.streaming.jobs`."""

from meterflow.plans.anomalies_sql import (
    ANOMALY_BASELINE,
    CANDIDATE_CONDITION,
    SPIKE_CONDITION,
)
from meterflow.plans.common_sql import (
    GENERATION_STATISTICS,
    LOAD_STATISTICS,
    IS_WHOLE_HOUR,
    deduplicated_feed_sql,
    monthly_rollup_sql,
)

_IS_ON_TIME = f"{IS_WHOLE_HOUR} AND received_at BETWEEN ts AND ts + INTERVAL 3 DAY"
_METER_HOURS = deduplicated_feed_sql("consumption", _IS_ON_TIME)

STREAM_INGEST_CONSUMPTION = f"""
    SELECT source_id, ts, * EXCLUDE (source_id, ts)
    FROM {deduplicated_feed_sql("consumption", f"{IS_WHOLE_HOUR} AND ts <= received_at")}
    WHERE source_id IN (SELECT source_id FROM data_source)"""

STREAM_CONSUMPTION_DAILY = f"""
    SELECT source_id, ts::DATE AS day, count(*) AS hours, {LOAD_STATISTICS}, sum(sub_kitchen_kwh) AS kitchen_kwh,
           sum(sub_laundry_kwh) AS laundry_kwh, sum(sub_climate_kwh) AS climate_kwh
    FROM {_METER_HOURS}
    GROUP BY ALL"""

STREAM_CONSUMPTION_MONTHLY = monthly_rollup_sql(_METER_HOURS)

STREAM_GENERATION_DAILY = f"""
    SELECT source_id, ts::DATE AS day, count(*) AS hours, {GENERATION_STATISTICS}
    FROM {deduplicated_feed_sql("generation", _IS_ON_TIME)}
    GROUP BY ALL"""

STREAM_ANOMALY_ALERTS = f"""
    WITH scored AS (
        SELECT source_id, ts, active_power_kwh AS value, active_power_kwh - median_kwh AS residual,
               residual / nullif(1.4826 * mad_kwh, 0) AS z
        FROM (SELECT *, month(ts) AS month, hour(ts) AS hour FROM {_METER_HOURS})
        JOIN ({ANOMALY_BASELINE}) USING (source_id, month, hour)
    ), candidates AS (FROM scored WHERE {CANDIDATE_CONDITION})
    SELECT *, if({SPIKE_CONDITION}, 'spike', 'sustained') AS reason
    FROM candidates AS this
    WHERE {SPIKE_CONDITION} OR EXISTS (
        FROM candidates WHERE source_id = this.source_id AND abs(date_diff('hour', ts, this.ts)) = 1)"""

STREAM_CONSUMPTION_WEATHER = f"""
    SELECT source_id, ts, active_power_kwh, tavg_c,
           if(tavg_c < 18, 18 - tavg_c, 0) AS hdh, if(tavg_c > 24, tavg_c - 24, 0) AS cdh
    FROM {_METER_HOURS} JOIN {deduplicated_feed_sql("weather", f"{_IS_ON_TIME} AND station_id = 1")} USING (ts)"""

STREAM_SETTLED_DAYS = f"""
    SELECT source_id, ts::DATE AS day, count(*) AS hours, {LOAD_STATISTICS}
    FROM {_METER_HOURS}
    WHERE ts::DATE < (SELECT max(ts)::DATE - 3 FROM {_METER_HOURS})
    GROUP BY ALL"""
