"""Jobs that train demand models on stored consumption, then publish and evaluate their forecasts."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.config import TEST_DAYS
from meterflow.forecasting import evaluation, holdout, sequences
from meterflow.forecasting.day_ahead import forecast_recursively
from meterflow.forecasting.holdout import (
    ALL_MODELS,
    MODELS,
    NAIVE,
    NONLINEAR,
    RIDGE,
    SEQUENCE,
)
from meterflow.forecasting.network import DEFAULT_TRAINING_CONFIG, TrainingConfig
from meterflow.forecasting.nonlinear import fit_fleet_network
from meterflow.forecasting.ridge import fit_pooled_ridge, fit_ridge, weights_by_term
from meterflow.forecasting.supervised import (
    hold_back,
    is_train,
    scale_features,
    supervised_from_features,
    supervised_rows,
)
from meterflow.operators.frames import round_columns
from meterflow.operators.series import SeriesJob, SeriesLayout, run_per_series
from meterflow.session import run_concurrently
from meterflow.sources.files import (
    frees_scratch,
    create_literal_df,
    materialize,
    scratch_scope,
)
from meterflow.sources.schemas import CONSUMPTION, WEATHER
from meterflow.sources.tables import Tables
from meterflow.sources.workspace import Workspace

FORECASTS = "forecasts"
EVALUATION_SUMMARY = "evaluation_summary"
MODEL_STATS = "model_stats"

# Default models for comparisons; both are exact and need no iterative training.
EXACT_MODELS = (NAIVE, RIDGE)

# The default training configs with relaxed early stopping, for studying how the validation error plateaus.
PATIENT_TRAINING = replace(
    DEFAULT_TRAINING_CONFIG, tolerance=0.0001, patience=10, max_epochs=400
)
PATIENT_SEQUENCE_TRAINING = replace(
    sequences.SEQUENCE_TRAINING_CONFIG, tolerance=0.0, patience=5, max_epochs=30
)

_EPOCHS = """model string, epoch int, fit_rows bigint, validation_rows bigint,
             baseline_mse double, validation_mse double, improved boolean"""

# Builds the supervised rows and applies a downstream job that reuses their shuffle.
SupervisedSource = Callable[[SeriesJob], DataFrame]


def make_source_from_facts(
    facts: Tables, test_days: int = TEST_DAYS, past_only: bool = False
) -> SupervisedSource:
    return partial(_build_supervised_rows, facts, test_days, past_only)


def make_source_from_features(
    features: DataFrame, test_days: int = TEST_DAYS
) -> SupervisedSource:
    def source(then: SeriesJob) -> DataFrame:
        def job(df: DataFrame, layout: SeriesLayout) -> DataFrame:
            return then(supervised_from_features(df, layout, test_days), layout)

        return run_per_series(features, job)

    return source


def run_forecast_stage(
    source: SupervisedSource,
    workspace: Workspace,
    test_days: int = TEST_DAYS,
    *,
    with_sequence: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Fit the models, then publish and return their hold-out forecasts and per-meter statistics."""
    spark = workspace.spark
    models = ALL_MODELS if with_sequence else MODELS
    with scratch_scope(spark):
        supervised = _materialize_training_table(source)
        forecasts = holdout.forecast_all_models(supervised)
        if with_sequence:
            forecasts = _add_sequence_forecasts(
                forecasts, sequences.build_sequence_rows_from_stored(supervised)
            )
        forecasts = workspace.store.replace(FORECASTS, forecasts)
        meter_stats = evaluation.model_statistics(supervised, forecasts, test_days)
        statistics, *_ = run_concurrently(
            spark,
            lambda: workspace.publish_and_report(MODEL_STATS, meter_stats),
            lambda: workspace.export(FORECASTS, forecasts, gzip=True),
            lambda: _publish_scores(workspace, forecasts, models),
        )
    return forecasts, statistics


def predict_holdout(
    facts: Tables,
    models: Sequence[str],
    test_days: int = TEST_DAYS,
    past_only: bool = False,
) -> DataFrame:
    """Return the selected models' hold-out forecasts for every meter, with one column per model.

    The sequence model has no forecasts for the first 168 hours of a hold-out period.
    """
    if not models or set(models) - set(ALL_MODELS):
        raise ValueError(f"choose one or more of {ALL_MODELS}, not {models!r}")
    source = make_source_from_facts(facts, test_days, past_only)
    if NONLINEAR in models:
        forecasts = holdout.forecast_all_models(_materialize_training_table(source))
    elif RIDGE in models:
        forecasts = source(holdout.forecast_per_meter)
    else:
        forecasts = source(lambda supervised, _: holdout.forecast_baseline(supervised))
    if SEQUENCE in models:
        forecasts = _add_sequence_forecasts(
            forecasts, _materialize_sequence_table(source)
        )
    return forecasts.select("source_id", "ts", "actual", *models)


def _build_supervised_rows(
    facts: Tables,
    test_days: int,
    past_only: bool = False,
    then: SeriesJob = lambda df, _: df,
) -> DataFrame:
    """Build the supervised rows from the fact tables and apply ``then`` without another shuffle."""
    weather = facts.hourly(WEATHER)

    def job(consumption: DataFrame, layout: SeriesLayout) -> DataFrame:
        return then(
            supervised_rows(
                consumption, weather, layout, test_days=test_days, past_only=past_only
            ),
            layout,
        )

    return run_per_series(facts.hourly(CONSUMPTION), job)


def _materialize_training_table(
    source: SupervisedSource,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    *,
    only_train: bool = False,
) -> DataFrame:
    """Materialize the numbered supervised rows once for reuse by all models."""

    def add_validation_split(df: DataFrame, layout: SeriesLayout) -> DataFrame:
        return hold_back(
            df.filter(is_train()) if only_train else df,
            layout,
            config.validation_percent,
        )

    return materialize(source(add_validation_split))


def _materialize_sequence_table(source: SupervisedSource) -> DataFrame:
    return materialize(source(sequences.sequence_rows))


def _fit_predict_sequence(sequence_df: DataFrame) -> DataFrame:
    return sequences.forecast_test_sequences(
        sequence_df, sequences.fit_sequence_network(sequence_df)
    )


def _add_sequence_forecasts(forecasts: DataFrame, sequence_df: DataFrame) -> DataFrame:
    predictions = _fit_predict_sequence(sequence_df).select(
        "source_id", "ts", F.col("predicted").alias(SEQUENCE)
    )
    return forecasts.join(predictions, ["source_id", "ts"], "left")


def _publish_scores(
    workspace: Workspace, forecasts: DataFrame, models: Sequence[str]
) -> None:
    """Upsert scores into the evaluation summary by model, preserving the scores of other models."""
    scores = evaluation.model_scores(forecasts, models)
    if workspace.store.has(EVALUATION_SUMMARY):
        other_scores = workspace.store.read(EVALUATION_SUMMARY).filter(
            ~F.col("model").isin(*models)
        )
        scores = scores.unionByName(materialize(other_scores))
    workspace.export(
        EVALUATION_SUMMARY,
        _round_scores(workspace.store.replace(EVALUATION_SUMMARY, scores)),
    )


def _round_scores(scores: DataFrame) -> DataFrame:
    return round_columns(scores, mae_kw=3, rmse_kw=3, mape_pct=1)


def forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Run the forecasting stage and return the baseline, ridge and non-linear hold-out forecasts."""
    source = make_source_from_facts(Tables(spark, data_dir), test_days)
    forecasts, _ = run_forecast_stage(source, Workspace(spark, out_dir), test_days)
    return forecasts


def forecast_model_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Run the forecasting stage and return each meter's RMSEs, best model and improvement over the baseline."""
    source = make_source_from_facts(Tables(spark, data_dir), test_days)
    _, statistics = run_forecast_stage(source, Workspace(spark, out_dir), test_days)
    split_columns = ("source_id", "train_hours", "test_hours", "split_date")
    return statistics.select(
        *split_columns,
        *evaluation.RMSE_COLUMNS.values(),
        "best_model",
        "improvement_pct",
    )


def forecast_model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Run the forecasting stage including the sequence model, and publish a per-meter ranking of all four models."""
    source = make_source_from_facts(Tables(spark, data_dir), test_days)
    workspace = Workspace(spark, out_dir)
    forecasts, _ = run_forecast_stage(source, workspace, test_days, with_sequence=True)
    return workspace.store.replace(
        "model_ranking",
        evaluation.leaderboard(forecasts, ALL_MODELS, with_baseline=True),
    )


@frees_scratch
def forecast_early_stopping(
    spark: SparkSession,
    data_dir: str,
    test_days: int = TEST_DAYS,
    nonlinear: TrainingConfig = PATIENT_TRAINING,
    sequence: TrainingConfig = PATIENT_SEQUENCE_TRAINING,
) -> DataFrame:
    """Train both networks with early stopping on a validation split, and return the validation error per epoch."""
    supervised = _materialize_training_table(
        make_source_from_facts(Tables(spark, data_dir), test_days),
        nonlinear,
        only_train=True,
    )
    networks = run_concurrently(
        spark,
        lambda: fit_fleet_network(supervised, nonlinear),
        lambda: sequences.fit_sequence_network(
            sequences.build_sequence_rows_from_stored(supervised, sequence), sequence
        ),
    )
    trained_networks = [
        (model, network)
        for model, network in zip((NONLINEAR, SEQUENCE), networks, strict=True)
        if network
    ]
    epochs = [
        {"model": model, **epoch._asdict()}
        for model, network in trained_networks
        for epoch in network.history
    ]
    return create_literal_df(spark, epochs, StructType.fromDDL(_EPOCHS))


def supervised_set(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return the hourly rows with a target and all twelve features, split chronologically into train and test."""
    return _build_supervised_rows(Tables(spark, data_dir), test_days).drop("is_new")


def scaled_features(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return the supervised rows with features standardized using each meter's training statistics."""
    return _build_supervised_rows(
        Tables(spark, data_dir), test_days, then=scale_features
    )


def sequence_windows(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return one row per 168-step lookback window, with its target, time range and checksum."""

    def build_windows(supervised: DataFrame, layout: SeriesLayout) -> DataFrame:
        return sequences.compute_sequence_checksums(
            scale_features(supervised, layout), layout
        )

    return _build_supervised_rows(
        Tables(spark, data_dir), test_days, then=build_windows
    )


def forecast_seasonal_naive(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast each hold-out hour with the seasonal naive baseline: the reading one week earlier."""
    return predict_holdout(
        Tables(spark, data_dir), [NAIVE], test_days
    ).withColumnRenamed(NAIVE, "predicted")


def forecast_ridge(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast the hold-out period with a per-meter ridge regression."""
    return predict_holdout(
        Tables(spark, data_dir), [RIDGE], test_days
    ).withColumnRenamed(RIDGE, "predicted")


def forecast_ridge_past_only(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return next-hour ridge forecasts whose rolling features exclude the target hour to avoid leakage."""
    forecasts = predict_holdout(
        Tables(spark, data_dir), [RIDGE], test_days, past_only=True
    )
    return forecasts.withColumnRenamed(RIDGE, "predicted")


@frees_scratch
def forecast_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = EXACT_MODELS,
) -> DataFrame:
    """Score the selected models by MAE, RMSE and floored MAPE, and rank them for each meter."""
    workspace = Workspace(spark, out_dir)
    ranking = evaluation.leaderboard(
        predict_holdout(Tables(spark, data_dir), models), models
    )
    ranking = workspace.store.replace("forecast_leaderboard", ranking)
    workspace.export("forecast_leaderboard", _round_scores(ranking))
    return ranking


def forecast_error_histogram(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = EXACT_MODELS,
    bins: int = 40,
) -> DataFrame:
    """Return a histogram of each selected model's errors across the fleet."""
    return evaluation.error_histogram(
        materialize(predict_holdout(Tables(spark, data_dir), models)), models, bins
    )


@frees_scratch
def forecast_final_week(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = EXACT_MODELS,
) -> DataFrame:
    """Export each meter's last week of actual demand alongside the selected models' forecasts."""
    final_week = evaluation.final_rows(
        predict_holdout(Tables(spark, data_dir), models), models
    )
    return Workspace(spark, out_dir).publish_and_export(
        "forecast_final_week", final_week
    )


def forecast_calibration(
    spark: SparkSession, data_dir: str, models: Sequence[str] = EXACT_MODELS
) -> DataFrame:
    """Measure each selected model's bias and peak underestimation per meter."""
    return evaluation.calibration(
        predict_holdout(Tables(spark, data_dir), models), models
    )


def forecast_day_ahead(
    spark: SparkSession, data_dir: str, hours: int = 24, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast the hours after each meter's last reading by applying its next-hour model recursively."""
    inputs = Tables(spark, data_dir)
    supervised = _build_supervised_rows(inputs, test_days, past_only=True)
    models = fit_ridge(supervised.filter(is_train()))
    return forecast_recursively(
        inputs.hourly(CONSUMPTION), inputs.hourly(WEATHER), models, hours
    )


def forecast_residual_anomalies(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return the hold-out hours whose next-hour forecast residuals are outliers."""
    return _build_supervised_rows(
        Tables(spark, data_dir),
        test_days,
        past_only=True,
        then=holdout.residual_anomalies,
    )


def fleet_ridge_coefficients(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return the coefficients of a ridge model pooled over all meters, which show the drivers of demand."""
    supervised = _build_supervised_rows(Tables(spark, data_dir), test_days)
    return weights_by_term(fit_pooled_ridge(supervised.filter(is_train())))


def meter_ridge_coefficients(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return each meter's ridge coefficients, such as its additional load per heating degree."""
    return weights_by_term(
        fit_ridge(
            _build_supervised_rows(Tables(spark, data_dir), test_days).filter(
                is_train()
            )
        )
    )


def fleet_nonlinear_forecast(
    spark: SparkSession, data_dir: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast all meters with the shared neural network, including those too new for a per-meter model."""
    with scratch_scope(spark) as keep:
        return keep(
            holdout.forecast_whole_fleet(
                _materialize_training_table(
                    make_source_from_facts(Tables(spark, data_dir), test_days)
                )
            )
        )


@frees_scratch
def forecast_sequence_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Publish the sequence model's forecasts (168-step lookback) and add its scores to the evaluation summary."""
    workspace = Workspace(spark, out_dir)
    forecasts = _fit_predict_sequence(
        _materialize_sequence_table(
            make_source_from_facts(Tables(spark, data_dir), test_days)
        )
    )
    forecasts = workspace.store.replace("sequence_forecasts", forecasts)
    _publish_scores(
        workspace, forecasts.withColumnRenamed("predicted", SEQUENCE), [SEQUENCE]
    )
    return forecasts
