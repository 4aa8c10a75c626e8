"""Tests for the trained forecasting models: holdout accuracy, input sensitivity and data leakage."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow.forecasting import network, sequences
from meterflow.forecasting.holdout import ALL_MODELS, MODELS, forecast_whole_fleet
from meterflow.forecasting.network import Network, TrainingConfig, fit_network
from meterflow.forecasting.supervised import FEATURES, hold_back
from meterflow.operators.series import run_per_series
from meterflow.plans import forecasting
from meterflow.plans.forecasting_sql import SEQUENCE_WINDOWS
from meterflow.sources.files import materialize
from tests import brute_force
from tests.brute_force import root_mean_square
from tests.odd_tables import NEWCOMER, STUCK
from tests.support import (
    add_file,
    assert_same_rows,
    read_export,
    read_report,
    collect_records,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def stage(spark, data_dir, tmp_path_factory):
    """Run the forecasting stage on the sample tables and return its output directory and forecasts."""
    out_dir = tmp_path_factory.mktemp("forecasts")
    return out_dir, to_pandas(forecasting.forecast_run(spark, data_dir, out_dir))


def _make_supervised_df(spark, pdf):
    is_new = pdf.split.eq("test").groupby(pdf.source_id).transform("all")
    return materialize(
        spark.createDataFrame(
            pa.Table.from_pandas(pdf.assign(is_new=is_new), preserve_index=False)
        )
    )


def _make_validation_split(spark, pdf):
    return materialize(
        run_per_series(_make_supervised_df(spark, pdf), partial(hold_back, percent=10))
    )


def test_each_model_outperforms_simpler_model(stage, data_dir):
    _, forecasts = stage
    assert_same_rows(
        forecasts.drop(columns="nonlinear"), brute_force.predict_holdout(data_dir), 1e-7
    )
    naive_rmse, ridge_rmse, nonlinear_rmse = (
        root_mean_square(forecasts[model] - forecasts.actual) for model in MODELS
    )
    assert np.isfinite(forecasts.nonlinear).all()
    assert nonlinear_rmse < 0.9 * ridge_rmse and ridge_rmse < 0.7 * naive_rmse


def test_stage_writes_forecasts_summary_and_statistics(stage, data_dir):
    out_dir, forecasts = stage
    scores = brute_force.compute_scores(forecasts)
    assert read_export(out_dir, "forecasts").shape == forecasts.shape
    summary = read_export(out_dir, "evaluation_summary").query("model != 'sequence'")
    assert_same_rows(summary, scores.round({"mae_kw": 3, "rmse_kw": 3, "mape_pct": 1}))

    rmse = scores.set_index(["source_id", "model"]).rmse_kw
    statistics = read_report(out_dir, "model_stats")
    assert set(statistics.source_id) == set(forecasts.source_id)
    for meter in statistics.itertuples():
        examples = brute_force.supervised(data_dir).query(
            f"source_id == {meter.source_id}"
        )
        rmses = [rmse[meter.source_id, model] for model in MODELS]
        rounded_rmses = [round(value, 3) for value in rmses]
        assert (meter.train_hours, meter.test_hours) == tuple(
            examples.split.value_counts()[["train", "test"]]
        )
        assert meter.split_date == str(examples.ts.max().date() - timedelta(days=60))
        assert [
            meter.naive_rmse,
            meter.ridge_rmse,
            meter.nonlinear_rmse,
        ] == pytest.approx(rmses)
        assert meter.best_model == MODELS[rounded_rmses.index(min(rounded_rmses))]
        meter_scores = scores[scores.source_id == meter.source_id].set_index("model")
        expected = [
            meter_scores.mae_kw.ridge,
            meter_scores.mape_pct.seasonal_naive,
            meter_scores.mape_pct[meter.best_model],
        ]
        assert [meter.ridge_mae, meter.naive_mape, meter.best_mape] == pytest.approx(
            expected
        )
        assert meter.improvement_pct == round(
            100 * (1 - min(rounded_rmses) / rounded_rmses[0])
        )


def test_baseline_is_best_model_for_stuck_meter(spark, odd_dir):
    statistics = {
        row["source_id"]: row
        for row in collect_records(forecasting.forecast_model_stats(spark, odd_dir))
    }
    assert (statistics[STUCK]["best_model"], statistics[STUCK]["improvement_pct"]) == (
        "seasonal_naive",
        None,
    )


def test_fleet_model_generalizes_to_new_meters(spark, odd_dir):
    forecasts = to_pandas(forecasting.fleet_nonlinear_forecast(spark, odd_dir))
    examples = brute_force.supervised(odd_dir)
    expected = examples.assign(
        actual=examples.target,
        baseline=examples.lag_168h,
        is_new=~examples.source_id.isin(examples.source_id[examples.split == "train"]),
    )
    compared_columns = ["source_id", "ts", "actual", "baseline", "is_new"]
    assert_same_rows(
        forecasts[compared_columns], expected.query("split == 'test'")[compared_columns]
    )
    for subset in (forecasts, forecasts[forecasts.source_id == NEWCOMER]):
        assert root_mean_square(subset.predicted - subset.actual) < root_mean_square(
            subset.baseline - subset.actual
        )


def test_fleet_model_is_independent_of_test_targets_and_row_order(spark, small_dir):
    examples = brute_force.supervised(small_dir)
    perturbed = examples.assign(
        target=examples.target.where(examples.split == "train", 99.0)
    ).sample(frac=1, random_state=0)
    before_df, after_df = (
        forecast_whole_fleet(_make_validation_split(spark, pdf)).drop("actual")
        for pdf in (examples, perturbed)
    )
    assert_same_rows(before_df, after_df, 1e-5)


def test_sequence_model_outperforms_baseline_and_appears_in_summary(
    spark, stage, data_dir
):
    out_dir, _ = stage
    forecasts = to_pandas(forecasting.forecast_sequence_model(spark, data_dir, out_dir))
    expected_sql = f"""
        SELECT source_id, ts, target AS actual FROM ({SEQUENCE_WINDOWS})
        QUALIFY bool_or(split = 'train') OVER (PARTITION BY source_id) AND split = 'test'"""
    assert_same_rows(
        forecasts[["source_id", "ts", "actual"]], run_sql(data_dir, expected_sql)
    )
    model_rmse, baseline_rmse = (
        root_mean_square(forecasts[name] - forecasts.actual)
        for name in ("predicted", "baseline")
    )
    assert model_rmse < 0.7 * baseline_rmse
    assert set(read_export(out_dir, "evaluation_summary").model) == {
        *MODELS,
        "sequence",
    }


def test_sequence_forecast_has_no_leakage_from_target_row(spark, small_dir):
    examples = brute_force.supervised(small_dir)
    perturbed = examples.copy()
    perturbed.loc[examples.groupby("source_id").ts.idxmax(), ["target", *FEATURES]] = 99

    def fit_and_forecast(pdf):
        scaled_df = materialize(
            run_per_series(_make_supervised_df(spark, pdf), sequences.sequence_rows)
        )
        return sequences.forecast_test_sequences(
            scaled_df, sequences.fit_sequence_network(scaled_df)
        ).drop("actual", "baseline")

    assert_same_rows(fit_and_forecast(examples), fit_and_forecast(perturbed), 1e-5)


def test_sequence_arrays_contain_preceding_rows(spark, odd_dir):
    examples = brute_force.supervised(odd_dir).groupby(["source_id", "split"]).head(5)
    supervised_df = _make_supervised_df(spark, examples)
    windows = collect_records(
        run_per_series(
            supervised_df,
            lambda df, series: sequences.build_sequence_arrays(df, series, look_back=3),
        )
    )
    assert len(windows) == 2 * examples.groupby(["source_id", "split"]).ngroups
    for row in windows:
        preceding = examples[
            (examples.source_id == row["source_id"])
            & (examples.split == row["split"])
            & (examples.ts < row["ts"])
        ]
        assert row["sequence"] == preceding.tail(3)[list(FEATURES)].to_numpy().tolist()


@pytest.mark.parametrize(
    "job", [forecasting.fleet_nonlinear_forecast, forecasting.forecast_sequence_model]
)
def test_forecast_is_empty_without_training_rows(spark, small_dir, job):
    assert job(spark, small_dir, test_days=10_000).collect() == []


@pytest.mark.parametrize(
    ("job", "train_hours"),
    [
        (forecasting.fleet_nonlinear_forecast, 5),
        (forecasting.forecast_sequence_model, 175),
    ],
)
def test_model_outperforms_baseline_with_few_training_examples(
    spark, data_dir, tmp_path, job, train_hours
):
    history_interval = f"INTERVAL {168 + train_hours + 60 * 24} HOUR"
    recent_sql = f"FROM consumption_hourly QUALIFY ts > max(ts) OVER (PARTITION BY source_id) - {history_interval}"
    add_file(tmp_path, "consumption_hourly", run_sql(data_dir, recent_sql))
    add_file(tmp_path, "weather_hourly", run_sql(data_dir, "FROM weather_hourly"))
    forecasts = to_pandas(job(spark, tmp_path))
    model_rmse, baseline_rmse = (
        root_mean_square(forecasts[name] - forecasts.actual)
        for name in ("predicted", "baseline")
    )
    assert model_rmse < 0.9 * baseline_rmse


def test_weight_averaging_across_shards_learns_nonlinear_function(spark):
    df = spark.range(50_000).selectExpr(
        "id % 7 AS source_id", "id AS ts", "sin(id) AS x", "cos(id * 1.7) AS y"
    )
    inputs = F.array("x", "y").cast("array<float>")
    label = F.col("x") * F.col("y")
    training_columns = {
        "inputs": inputs,
        "label": label,
        "target": label,
        "scale": F.lit(1.0),
        "baseline": F.lit(0.0),
    }
    model = fit_network(
        df.withColumns(training_columns | {"is_validation": F.col("ts") % 10 == 0}),
        width=2,
    )
    assert df.agg(F.avg(F.abs(model.predict(inputs) - label))).first()[0] < 0.02


def test_sequence_forecast_is_sensitive_to_every_time_step_and_feature():
    rng = np.random.default_rng(0)
    untrained = Network.untrained(
        sequences.LOOK_BACK * len(FEATURES), sequences.SEQUENCE_TRAINING_CONFIG
    )
    model = replace(untrained, weights=rng.normal(size=len(untrained.weights)))
    sequence = rng.normal(size=(1, sequences.LOOK_BACK, len(FEATURES))) + 20
    perturbed = sequence + np.eye(sequence.size).reshape(-1, *sequence.shape[1:])
    before, after = (
        sequences.predict_sequences(model, values).to_numpy()
        for values in (sequence, perturbed)
    )
    assert (np.abs(after - before) > 1e-9).all()


def test_early_stopping_triggers_exactly_at_patience_limit(spark, small_dir):
    epochs = to_pandas(forecasting.forecast_early_stopping(spark, small_dir))
    train = brute_force.supervised(small_dir).query("split == 'train'")
    model_configs = {
        "nonlinear": (0, 10, 0.0001, 10, 400),
        "sequence": (168, 15, 0, 5, 30),
    }
    for model, (
        look_back,
        validation_pct,
        tolerance,
        patience,
        max_epochs,
    ) in model_configs.items():
        examples = train[train.groupby("source_id").cumcount() >= look_back]
        by_meter = examples.groupby("source_id")
        validation = examples[
            100 * by_meter.cumcount(ascending=False)
            < validation_pct * by_meter.ts.transform("size")
        ]
        history = epochs[epochs.model == model].sort_values("epoch")
        assert list(history.epoch) == list(range(1, len(history) + 1))
        assert set(history.fit_rows) == {len(examples) - len(validation)}
        assert set(history.validation_rows) == {len(validation)}
        assert history.baseline_mse.max() == pytest.approx(
            root_mean_square(validation.target - validation.lag_168h) ** 2
        )

        mse_threshold = history.validation_mse.cummin().shift(
            fill_value=np.inf
        ) - tolerance * validation.target.var(ddof=0)
        assert list(history.improved) == list(history.validation_mse < mse_threshold)
        stalled_epochs = history.epoch - history.epoch.where(history.improved).ffill()
        assert (stalled_epochs.iloc[:-1] < patience).all() and (
            stalled_epochs.iloc[-1] == patience or len(history) == max_epochs
        )
        assert history.validation_mse.min() < history.baseline_mse.max()


def test_all_models_are_ranked_by_rmse_of_exported_forecasts(
    spark, small_dir, tmp_path
):
    ranking = to_pandas(
        forecasting.forecast_model_selection(spark, small_dir, tmp_path)
    )
    forecasts = read_export(tmp_path, "forecasts")
    for row in ranking.itertuples():
        meter_forecasts = forecasts[
            (forecasts.source_id == row.source_id) & forecasts[row.model].notna()
        ]
        rmses = [
            root_mean_square(meter_forecasts[model] - meter_forecasts.actual)
            for model in (row.model, "seasonal_naive")
        ]
        assert [row.hours, row.rmse_kw, row.baseline_rmse_kw] == pytest.approx(
            [len(meter_forecasts), *rmses]
        )
    by_precedence = ranking.sort_values(
        "model", key=lambda models: models.map(ALL_MODELS.index)
    )
    expected_ranks = (
        by_precedence.rmse_kw.round(3)
        .groupby(by_precedence.source_id)
        .rank(method="first")
    )
    assert set(ranking.model) == set(ALL_MODELS) and list(by_precedence.place) == list(
        expected_ranks
    )

    best_models = ranking.query("place == 1")[
        ["source_id", "model", "rmse_kw", "mape_pct"]
    ]
    reported = read_report(tmp_path, "model_stats")[
        ["source_id", "best_model", "best_rmse", "best_mape"]
    ]
    assert_same_rows(reported.set_axis(best_models.columns, axis=1), best_models)
    forecasting.forecast_run(spark, small_dir, tmp_path)
    assert set(read_export(tmp_path, "evaluation_summary").model) == set(ALL_MODELS)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    untrained = Network.untrained(3, TrainingConfig(hidden=(5, 4)))
    weights = rng.normal(size=len(untrained.weights))
    inputs = rng.normal(size=(9, 3))
    labels = rng.normal(size=9)

    def compute_loss(trial_weights: np.ndarray) -> float:
        output = network._forward_pass(
            Network(untrained.sizes, trial_weights).layers(), inputs
        )[-1][:, 0]
        return np.mean((output - labels) ** 2) / 2

    numerical_gradient = [
        (compute_loss(weights + delta) - compute_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert network._compute_gradient(
        Network(untrained.sizes, weights).layers(), inputs, labels
    ) == pytest.approx(numerical_gradient, abs=1e-6)
