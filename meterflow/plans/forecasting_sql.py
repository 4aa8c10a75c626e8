"""DuckDB reference queries for the jobs in :mod:`meterflow.plans.forecasting` that do not fit a model."""

from meterflow.plans.features_sql import FEATURES_HOURLY, PAST_ONLY_FEATURES

_FEATURES = """lag_1h lag_24h lag_168h roll_24h_mean roll_24h_std
               hour_sin hour_cos doy_sin doy_cos is_weekend hdh cdh""".split()


def _supervised_set_sql(features_query: str) -> str:
    return f"""
        SELECT source_id, ts,
               if(ts > max(ts) OVER (PARTITION BY source_id) - INTERVAL 60 DAY, 'test', 'train') AS split,
               active_power_kwh AS target, {", ".join(_FEATURES)}
        FROM ({features_query})
        WHERE active_power_kwh + {" + ".join(_FEATURES)} IS NOT NULL"""


SUPERVISED_SET = _supervised_set_sql(FEATURES_HOURLY)
PAST_ONLY_SUPERVISED_SET = _supervised_set_sql(PAST_ONLY_FEATURES)

_SERIES_WITH_TRAINING_DATA = f"(FROM ({SUPERVISED_SET}) QUALIFY bool_or(split = 'train') OVER (PARTITION BY source_id))"

FORECAST_SEASONAL_NAIVE = f"""
    SELECT source_id, ts, target AS actual, lag_168h AS predicted FROM {_SERIES_WITH_TRAINING_DATA} WHERE split = 'test'"""

_SCALER_STATISTICS = ", ".join(
    f"avg({name}) AS {name}_mean, stddev_pop({name}) AS {name}_std"
    for name in _FEATURES
)
_SCALED_COLUMNS = ", ".join(
    f"({name} - {name}_mean) / if({name}_std < 1e-9, 1, {name}_std) AS {name}"
    for name in _FEATURES
)

SCALED_FEATURES = f"""
    WITH supervised AS ({SUPERVISED_SET})
    SELECT source_id, ts, split, target, {_SCALED_COLUMNS}
    FROM supervised
    JOIN (SELECT source_id, {_SCALER_STATISTICS} FROM supervised WHERE split = 'train' GROUP BY ALL) USING (source_id)"""

SEQUENCE_WINDOWS = f"""
    WITH sequences AS (
        SELECT source_id, ts, split, target, min(ts) OVER steps AS first_ts, max(ts) OVER steps AS last_ts,
               list({" + ".join(_FEATURES)}) OVER steps AS step_sums
        FROM ({SCALED_FEATURES})
        WINDOW steps AS (PARTITION BY source_id, split ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
    )
    SELECT * EXCLUDE (step_sums), list_sum([step_sum * k FOR step_sum, k IN step_sums]) AS weighted_sum
    FROM sequences
    WHERE len(step_sums) = 168"""
