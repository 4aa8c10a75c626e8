"""Reference ridge forecasts, computed per meter in pandas from the SQL version of the supervised dataset."""

import math
from functools import cache

import numpy as np
import pandas as pd

from meterflow.plans.forecasting_sql import PAST_ONLY_SUPERVISED_SET, SUPERVISED_SET
from tests.support import run_sql


@cache
def supervised(folder: str, past_only: bool = False) -> pd.DataFrame:
    df = run_sql(
        folder, PAST_ONLY_SUPERVISED_SET if past_only else SUPERVISED_SET
    ).to_pandas()
    return df.sort_values(["source_id", "ts"], ignore_index=True)


def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df.loc[:, "lag_1h":"cdh"]])


def fit_ridge_weights(df: pd.DataFrame) -> np.ndarray:
    """Fit ridge weights by least squares on the training set, augmented with one row per penalised weight."""
    train_df = df[df.split == "train"]
    penalty = np.eye(13)[1:]
    return np.linalg.lstsq(
        np.vstack([build_design_matrix(train_df), penalty]),
        np.append(train_df.target, np.zeros(12)),
        rcond=None,
    )[0]


def get_trainable_meters(folder: str, past_only: bool) -> list[pd.DataFrame]:
    return [
        meter_df
        for _, meter_df in supervised(folder, past_only).groupby("source_id")
        if (meter_df.split == "train").any()
    ]


def fitted(folder: str, past_only: bool = False) -> pd.DataFrame:
    """Return all rows of trainable meters with their ridge and seasonal naive predictions."""
    meter_dfs = get_trainable_meters(folder, past_only)
    df = pd.concat(
        meter_df.assign(
            ridge=build_design_matrix(meter_df) @ fit_ridge_weights(meter_df)
        )
        for meter_df in meter_dfs
    )
    return df.assign(actual=df.target, seasonal_naive=df.lag_168h)


def predict_holdout(folder: str, past_only: bool = False) -> pd.DataFrame:
    return fitted(folder, past_only).query("split == 'test'")[
        ["source_id", "ts", "actual", "seasonal_naive", "ridge"]
    ]


def compute_errors(forecasts_df: pd.DataFrame) -> pd.DataFrame:
    df = forecasts_df.melt(
        ["source_id", "ts", "actual"], var_name="model", value_name="predicted"
    )
    return df.assign(error=df.predicted - df.actual)


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def compute_scores(
    forecasts_df: pd.DataFrame, group_cols: tuple[str, ...] = ("source_id", "model")
) -> pd.DataFrame:
    df = compute_errors(forecasts_df)
    df = df.assign(
        miss=df.error.abs(),
        percent=100 * df.error.abs() / np.maximum(df.actual.abs(), 0.3),
    )
    return df.groupby(list(group_cols), as_index=False).agg(
        hours=("error", "size"),
        mae_kw=("miss", "mean"),
        rmse_kw=("error", root_mean_square),
        mape_pct=("percent", "mean"),
    )


def forecast_day_ahead(folder: str) -> pd.DataFrame:
    consumption_df = run_sql(folder, "FROM consumption_hourly ORDER BY ts").to_pandas()
    weather_df = run_sql(
        folder,
        "FROM weather_hourly WHERE station_id = 1 AND tavg_c IS NOT NULL ORDER BY ts",
    ).to_pandas()
    forecasts = []
    for meter_df in get_trainable_meters(folder, past_only=True):
        source_id = meter_df.source_id.iloc[0]
        weights = fit_ridge_weights(meter_df)
        history_df = consumption_df[consumption_df.source_id == source_id].tail(168)
        loads = list(history_df.active_power_kwh)
        origin = history_df.ts.iloc[-1]
        if np.isnan(loads).any():
            continue
        temp_c = weather_df[weather_df.ts <= origin].tavg_c.iloc[-1]
        for step in range(1, 25):
            ts = origin + pd.Timedelta(hours=step)
            lag_features = [
                loads[-1],
                loads[-24],
                loads[-168],
                np.mean(loads[-24:]),
                np.std(loads[-24:], ddof=1),
            ]
            cyclic_features = [
                trig_fn(math.tau * phase)
                for phase in (ts.hour / 24, ts.dayofyear / 365)
                for trig_fn in (np.sin, np.cos)
            ]
            loads.append(
                weights
                @ [
                    1,
                    *lag_features,
                    *cyclic_features,
                    ts.weekday() > 4,
                    max(18 - temp_c, 0),
                    max(temp_c - 24, 0),
                ]
            )
            forecasts.append(
                {"source_id": source_id, "step": step, "ts": ts, "predicted": loads[-1]}
            )
    return pd.DataFrame(
        forecasts, columns=["source_id", "step", "ts", "predicted"]
    ).astype({"ts": consumption_df.ts.dtype})


def find_residual_anomalies(folder: str) -> pd.DataFrame:
    anomaly_dfs = []
    for _, meter_df in fitted(folder, past_only=True).groupby("source_id"):
        meter_df = meter_df.assign(
            predicted=meter_df.ridge, residual=meter_df.actual - meter_df.ridge
        )
        median_abs_error = meter_df[meter_df.split == "train"].residual.abs().median()
        test_df = meter_df.assign(
            z=(
                meter_df.residual / (1.4826 * median_abs_error)
                if median_abs_error >= 1e-9
                else 0.0
            )
        ).query("split == 'test'")
        magnitudes = list(zip(test_df.z.abs(), test_df.residual.abs(), strict=True))
        candidates = {
            i for i, (z, kwh) in enumerate(magnitudes) if z > 3.5 and kwh > 0.3
        }
        spikes = {i for i, (z, kwh) in enumerate(magnitudes) if z > 6 and kwh > 0.6}
        sustained = {i for i in candidates if {i - 1, i + 1} & candidates}
        anomaly_dfs.append(test_df.iloc[sorted(spikes | sustained)])
    return pd.concat(anomaly_dfs)[["source_id", "ts", "actual", "predicted", "z"]]
