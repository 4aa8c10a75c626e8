"""Forecasts for each meter's hold-out period, as a table with ``actual`` and one column per model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.forecasting.nonlinear import fit_fleet_network, fleet_prediction
from meterflow.forecasting.ridge import fit_and_predict, fit_ridge, ridge_prediction
from meterflow.forecasting.supervised import BASELINE, is_test, is_train
from meterflow.functions.stats import robust_z
from meterflow.operators.anomalies import DEFAULT_RULE, AlertRule
from meterflow.operators.series import SeriesLayout
from meterflow.session import run_concurrently
from meterflow.sources.files import materialize

# Ordered from simplest to most complex, which is also the tie-breaking order.
NAIVE = "seasonal_naive"
RIDGE = "ridge"
NONLINEAR = "nonlinear"
MODELS = (NAIVE, RIDGE, NONLINEAR)

# The sequence model wins ties because it is the only one that uses no features from the target hour.
SEQUENCE = "sequence"
ALL_MODELS = (SEQUENCE, *MODELS)

# A median absolute error below this threshold is floating-point noise from a perfect fit.
_MIN_ERROR = 1e-9


def forecast_all_models(supervised: DataFrame) -> DataFrame:
    """Fit all three models on the training split and forecast the test split, for meters that have both.

    Training runs eagerly and scans ``supervised`` repeatedly. Flag the validation rows and materialize it first.
    """
    train_df = supervised.filter(is_train())
    ridge_models, network = run_concurrently(
        supervised.sparkSession,
        lambda: materialize(fit_ridge(train_df)),
        lambda: fit_fleet_network(train_df),
    )
    # The hold-out period has a fixed length, so no meter can skew this join.
    test_df = supervised.filter(is_test()).join(ridge_models, "source_id")
    return test_df.select(
        "source_id",
        "ts",
        F.col("target").alias("actual"),
        F.col(BASELINE).alias(NAIVE),
        ridge_prediction().alias(RIDGE),
        fleet_prediction(network).alias(NONLINEAR),
    )


def forecast_baseline(supervised: DataFrame) -> DataFrame:
    """Return only the seasonal-naive forecast of :func:`forecast_all_models`, which requires no fitting."""
    test_df = supervised.filter(is_test() & ~F.col("is_new"))
    return test_df.select(
        "source_id", "ts", F.col("target").alias("actual"), F.col(BASELINE).alias(NAIVE)
    )


def forecast_per_meter(supervised: DataFrame, series: SeriesLayout) -> DataFrame:
    """Return the seasonal-naive and ridge forecasts of :func:`forecast_all_models` without training the network."""
    predictions = fit_and_predict(
        supervised.withColumn(NAIVE, F.col(BASELINE)), series, wanted=is_test()
    )
    return predictions.select(
        "source_id",
        "ts",
        F.col("target").alias("actual"),
        NAIVE,
        F.col("predicted").alias(RIDGE),
    )


def forecast_whole_fleet(supervised: DataFrame) -> DataFrame:
    """Return the non-linear forecast for every materialized test row, including new meters with no training rows."""
    network = fit_fleet_network(supervised.filter(is_train()))
    return supervised.filter(is_test() & F.lit(network is not None)).select(
        "source_id",
        "ts",
        F.col("target").alias("actual"),
        F.col(BASELINE).alias("baseline"),
        "is_new",
        fleet_prediction(network).alias("predicted"),
    )


def residual_anomalies(
    supervised: DataFrame, series: SeriesLayout, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return test rows whose ridge residual is anomalous relative to the meter's median absolute training error."""
    predictions = fit_and_predict(
        supervised, series, wanted=F.lit(True)
    ).withColumnRenamed("target", "actual")
    residuals = predictions.withColumn("residual", F.col("actual") - F.col("predicted"))
    with_median_error = series.with_median(
        residuals, "usual", F.when(is_train(), F.abs("residual"))
    )
    median_abs_error = F.when(F.col("usual") >= _MIN_ERROR, F.col("usual"))
    # The hold-out period has a fixed length, so each window partition is bounded in size.
    meter_window = Window.partitionBy("source_id").orderBy("ts")
    return (
        with_median_error.filter(is_test())
        .withColumn("z", robust_z(F.col("residual"), median_abs_error))
        .withColumn("is_anomaly", rule.is_anomaly(meter_window))
        .filter("is_anomaly")
        .select("source_id", "ts", "actual", "predicted", "z")
    )
