"""Versioned per-meter demand models, used to forecast newly loaded hours without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.config import TEST_DAYS
from meterflow.forecasting.ridge import fit_ridge, ridge_prediction
from meterflow.forecasting.supervised import is_train
from meterflow.operators.cleaning import CleaningRules
from meterflow.operators.series import SeriesLayout
from meterflow.plans.cleaning import DEFAULT_RULES
from meterflow.plans.forecasting import make_source_from_facts
from meterflow.plans.loading import merge_feeds
from meterflow.sources.files import frees_scratch, scratch_table
from meterflow.sources.schemas import CONSUMPTION, WEATHER
from meterflow.sources.tables import OutputTables, Tables
from meterflow.sources.workspace import Workspace

DEMAND_MODELS = "demand_models"
NEW_HOUR_FORECASTS = "new_hour_forecasts"


def save_models(facts: Tables, store: OutputTables, test_days: int = TEST_DAYS) -> str:
    """Fit a next-hour ridge model per meter, register the models as a new version, and return the version name.

    Each model stores its ``weights``, its training period and ``known_until``, the meter's latest hour in the facts.
    """
    version = f"v{len(store.parts(DEMAND_MODELS, 'model_version')) + 1}"
    latest_hours = (
        facts.hourly(CONSUMPTION)
        .groupBy("source_id")
        .agg(F.max("ts").alias("known_until"))
    )
    with scratch_table(
        make_source_from_facts(facts, test_days, past_only=True)(
            lambda df, _: df.filter(is_train())
        )
    ) as train:
        periods = train.groupBy("source_id").agg(
            F.min("ts").alias("trained_from"), F.max("ts").alias("trained_until")
        )
        models = (
            fit_ridge(train).join(periods, "source_id").join(latest_hours, "source_id")
        )
        store.replace_part(DEMAND_MODELS, models, "model_version", version)
    return version


def forecast_new_hours(store: OutputTables, version: str) -> DataFrame:
    """Forecast the stored hours after ``known_until`` with a saved model version, overwriting its earlier forecasts."""
    if version not in store.parts(DEMAND_MODELS, "model_version"):
        raise ValueError(f"no models are saved as {version!r}")
    models = store.read_part(DEMAND_MODELS, "model_version", version)

    def forecast(supervised: DataFrame, layout: SeriesLayout) -> DataFrame:
        new_hours = layout.attach(supervised, models).filter(
            F.col("ts") > F.col("known_until")
        )
        predicted = ridge_prediction().alias("predicted")
        return new_hours.select(
            "source_id",
            "ts",
            F.col("target").alias("actual"),
            predicted,
            "trained_until",
        )

    forecasts = make_source_from_facts(store, past_only=True)(forecast)
    published = store.replace_part(
        NEW_HOUR_FORECASTS, forecasts, "model_version", version
    )
    return published.withColumn("model_version", F.lit(version))


@frees_scratch
def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = "",
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the meter and weather feeds into the store, and forecast the new hours from saved models.

    If no ``version`` is given, first fit models on the hourly input tables and save them.
    """
    inputs = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    version = version or save_models(inputs, workspace.store)
    merge_feeds(inputs, workspace, [CONSUMPTION, WEATHER], rules)
    return forecast_new_hours(workspace.store, version)
