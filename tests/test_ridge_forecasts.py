"""Tests comparing the ridge regression jobs with a brute-force reference implementation."""

import numpy as np
import pandas as pd
import pytest
from meterflow.forecasting.ridge import TERMS, fit_ridge
from meterflow.forecasting.supervised import FEATURES
from meterflow.plans import forecasting, model_registry
from tests import brute_force
from tests.support import assert_same_rows, ts_at, read_export, run_sql, stop, to_pandas


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _select_ridge_forecasts(forecasts: pd.DataFrame) -> pd.DataFrame:
    return forecasts.drop(columns="seasonal_naive").rename(
        columns={"ridge": "predicted"}
    )


def _expected_coefficients(pdf: pd.DataFrame) -> dict:
    return {
        "term": TERMS,
        "weight": brute_force.fit_ridge_weights(pdf),
        "train_rows": (pdf.split == "train").sum(),
    }


def test_ridge(spark, folder):
    assert_same_rows(
        forecasting.forecast_ridge(spark, folder),
        _select_ridge_forecasts(brute_force.predict_holdout(folder)),
        1e-7,
    )


def test_past_only_ridge(spark, odd_dir):
    expected = _select_ridge_forecasts(
        brute_force.predict_holdout(odd_dir, past_only=True)
    )
    assert_same_rows(
        forecasting.forecast_ridge_past_only(spark, odd_dir), expected, 1e-7
    )


def test_day_ahead(spark, folder):
    assert_same_rows(
        forecasting.forecast_day_ahead(spark, folder),
        brute_force.forecast_day_ahead(folder),
        1e-7,
    )


def test_residual_anomalies(spark, folder):
    assert_same_rows(
        forecasting.forecast_residual_anomalies(spark, folder),
        brute_force.find_residual_anomalies(folder),
        1e-6,
    )


def test_residual_anomalies_of_oversized_series(spark, odd_dir, task_rows):
    task_rows(1000)
    assert_same_rows(
        forecasting.forecast_residual_anomalies(spark, odd_dir),
        brute_force.find_residual_anomalies(odd_dir),
        1e-6,
    )


def test_pooled_coefficients(spark, odd_dir):
    expected = _expected_coefficients(brute_force.supervised(odd_dir))
    assert_same_rows(
        forecasting.fleet_ridge_coefficients(spark, odd_dir),
        pd.DataFrame(expected),
        1e-7,
    )


def test_coefficients_per_meter(spark, odd_dir):
    expected = [
        pd.DataFrame(
            {
                "source_id": meter_pdf.source_id.iloc[0],
                **_expected_coefficients(meter_pdf),
            }
        )
        for meter_pdf in brute_force.get_trainable_meters(odd_dir, past_only=False)
    ]
    assert_same_rows(
        forecasting.meter_ridge_coefficients(spark, odd_dir), pd.concat(expected), 1e-7
    )


def test_leaderboard_result_and_export(spark, odd_dir, tmp_path):
    expected = brute_force.compute_scores(
        brute_force.predict_holdout(odd_dir)
    ).sort_values("model", ascending=False)
    expected["place"] = (
        expected.rmse_kw.round(3)
        .groupby(expected.source_id)
        .rank(method="first")
        .astype(int)
    )
    assert_same_rows(
        forecasting.forecast_leaderboard(spark, odd_dir, tmp_path), expected, 1e-7
    )
    expected_export = expected.round({"mae_kw": 3, "rmse_kw": 3, "mape_pct": 1})
    assert_same_rows(read_export(tmp_path, "forecast_leaderboard"), expected_export)


def test_final_week_result_and_export(spark, odd_dir, tmp_path):
    expected = brute_force.predict_holdout(odd_dir).groupby("source_id").tail(168)
    expected.insert(2, "row_no", expected.groupby("source_id").cumcount() + 1)
    assert_same_rows(
        forecasting.forecast_final_week(spark, odd_dir, tmp_path), expected, 1e-7
    )
    assert read_export(tmp_path, "forecast_final_week").shape == expected.shape


def test_error_histogram(spark, odd_dir):
    expected = []
    for model, errors_pdf in brute_force.compute_errors(
        brute_force.predict_holdout(odd_dir)
    ).groupby("model"):
        counts, edges = np.histogram(errors_pdf.error, 40)
        bins = {
            "bin": range(1, 41),
            "lower_kw": edges[:-1],
            "upper_kw": edges[1:],
            "hours": counts,
        }
        expected.append(pd.DataFrame({"model": model} | bins))
    assert_same_rows(
        forecasting.forecast_error_histogram(spark, odd_dir), pd.concat(expected), 1e-7
    )


def test_calibration(spark, odd_dir):
    actual = to_pandas(forecasting.forecast_calibration(spark, odd_dir)).set_index(
        ["source_id", "model"]
    )
    groups = brute_force.compute_errors(brute_force.predict_holdout(odd_dir)).groupby(
        ["source_id", "model"]
    )
    assert len(actual) == len(groups)
    for key, pdf in groups:
        slope_and_corr = [np.nan, np.nan]
        if pdf.actual.nunique() > 1:
            slope_and_corr = [
                np.polyfit(pdf.actual, pdf.predicted, 1)[0],
                pdf.actual.corr(pdf.predicted),
            ]
        expected = [
            pdf.actual.min(),
            pdf.actual.max(),
            pdf.error.mean(),
            *slope_and_corr,
        ]
        assert list(actual.loc[key]) == pytest.approx(expected, abs=1e-7, nan_ok=True)


def test_saved_models_forecast_new_hours_without_retraining(
    spark, small_dir, tmp_path, monkeypatch
):
    forecasts = to_pandas(
        model_registry.forecast_from_saved_models(spark, small_dir, tmp_path)
    )
    merged_pdf = brute_force.supervised(str(tmp_path / "store"), past_only=True)
    watermarks = (
        run_sql(small_dir, "FROM consumption_hourly")
        .to_pandas()
        .groupby("source_id")
        .ts.max()
    )
    expected = []
    for meter_pdf in brute_force.get_trainable_meters(small_dir, past_only=True):
        meter_id = meter_pdf.source_id.iloc[0]
        new_pdf = merged_pdf[
            (merged_pdf.source_id == meter_id) & (merged_pdf.ts > watermarks[meter_id])
        ]
        predicted = brute_force.build_design_matrix(
            new_pdf
        ) @ brute_force.fit_ridge_weights(meter_pdf)
        metadata = {
            "trained_until": meter_pdf.ts[meter_pdf.split == "train"].max(),
            "model_version": "v1",
        }
        expected.append(
            new_pdf[["source_id", "ts"]].assign(
                actual=new_pdf.target, predicted=predicted, **metadata
            )
        )
    assert len(forecasts) > 0
    assert_same_rows(forecasts, pd.concat(expected), 1e-7)

    monkeypatch.setattr(model_registry, "fit_ridge", stop)
    assert_same_rows(
        model_registry.forecast_from_saved_models(
            spark, small_dir, tmp_path, version="v1"
        ),
        forecasts,
    )
    assert spark.read.parquet(
        f"{tmp_path}/store/new_hour_forecasts.parquet"
    ).count() == len(forecasts)


def test_final_week_selects_requested_models_and_rejects_unknown_names(
    spark, small_dir
):
    final_week_df = forecasting.forecast_final_week(
        spark, small_dir, models=["seasonal_naive"]
    )
    assert final_week_df.columns == [
        "source_id",
        "ts",
        "row_no",
        "actual",
        "seasonal_naive",
    ]
    with pytest.raises(ValueError, match="choose one or more"):
        forecasting.forecast_final_week(spark, small_dir, models=["crystal_ball"])


@pytest.mark.parametrize(
    "job",
    [
        forecasting.forecast_error_histogram,
        forecasting.forecast_day_ahead,
        forecasting.fleet_ridge_coefficients,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_ridge_weights_are_finite_for_large_constant_readings(spark):
    df = spark.range(500).selectExpr(
        "1L AS source_id", *(f"3e12D AS {name}" for name in ("target", *FEATURES))
    )
    assert np.isfinite(fit_ridge(df).first().weights).all()


def _make_forecasts(spark, **errors: list[float | None]):
    rows = [
        (1, ts_at(hour), 0.0, *row)
        for hour, row in enumerate(zip(*errors.values(), strict=True))
    ]
    model_fields = ", ".join(f"{model} double" for model in errors)
    return spark.createDataFrame(
        rows, f"source_id long, ts timestamp, actual double, {model_fields}"
    )
