"""Jobs that clean the raw feeds and report data quality metrics."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import Period
from meterflow.operators import feeds
from meterflow.operators.cleaning import CleaningRules, FeedCleaner
from meterflow.operators.frames import run_per_dataset, round_columns
from meterflow.sources.files import frees_scratch
from meterflow.sources.schemas import (
    CONSUMPTION,
    GENERATION,
    METERED_DATASETS,
    WEATHER,
    Dataset,
)
from meterflow.sources.tables import Tables
from meterflow.sources.workspace import Workspace

# Jobs clean this delivery period unless the caller passes other rules.
DEFAULT_RULES = CleaningRules(Period(date(2025, 2, 1), date(2025, 5, 31)))


def run_cleaning_stage(
    inputs: Tables, workspace: Workspace, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean all feeds into ``cleaned/`` and CSV, then write and return one row of metrics per dataset."""

    def clean_dataset(dataset: Dataset) -> DataFrame:
        cleaner = FeedCleaner(inputs.raw(dataset), dataset, rules)
        cleaner.store_scores()
        hourly_df = workspace.cleaned.replace(dataset.hourly_table, cleaner.hourly())
        workspace.export(dataset.hourly_table, hourly_df, gzip=True)
        return cleaner.total_counters(hourly_df)

    report_df = workspace.cleaned.replace(
        "cleaning_report", run_per_dataset(workspace.spark, clean_dataset)
    )
    workspace.write_report(
        "cleaning_report", round_columns(report_df, mean_completeness=4)
    )
    return report_df


@frees_scratch
def cleaning_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean all three feeds and report counts of removed, imputed and masked readings per dataset."""
    return run_cleaning_stage(Tables(spark, data_dir), Workspace(spark, out_dir), rules)


@frees_scratch
def clean_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the meter feed as hourly facts, with duplicates and spikes removed and short gaps interpolated."""
    return _publish_cleaned(
        Tables(spark, data_dir), Workspace(spark, out_dir), CONSUMPTION, rules
    )


def clean_consumption_by_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the cleaned meter feed, using hour-of-day spike thresholds to preserve real evening peaks."""
    return clean_consumption(
        spark, data_dir, out_dir, replace(rules, spikes_by_hour=True)
    )


@frees_scratch
def clean_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the turbine feed as hourly facts. Wind direction is interpolated linearly, ignoring wraparound."""
    return _publish_cleaned(
        Tables(spark, data_dir), Workspace(spark, out_dir), GENERATION, rules
    )


@frees_scratch
def clean_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the weather feed as hourly facts, propagating ``source_station`` across gaps."""
    return _publish_cleaned(
        Tables(spark, data_dir), Workspace(spark, out_dir), WEATHER, rules
    )


def _publish_cleaned(
    inputs: Tables, workspace: Workspace, dataset: Dataset, rules: CleaningRules
) -> DataFrame:
    return workspace.cleaned.replace(
        dataset.hourly_table, FeedCleaner(inputs.raw(dataset), dataset, rules).hourly()
    )


def clean_consumption_strict(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the meter feed, fully masking any gap that exceeds the interpolation limit."""
    return FeedCleaner(
        Tables(spark, data_dir).raw(CONSUMPTION),
        CONSUMPTION,
        replace(rules, strict=True),
    ).hourly()


def series_quality_report(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return cleaning metrics per meter, turbine and station, to help identify failing devices."""
    inputs = Tables(spark, data_dir)
    return run_per_dataset(
        spark,
        lambda dataset: _build_main_measure_cleaner(
            inputs, dataset, rules
        ).series_counters(),
    )


def removed_spikes(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the readings removed as sensor spikes, with their median, MAD and z-score."""
    inputs = Tables(spark, data_dir)
    return run_per_dataset(
        spark,
        lambda dataset: _build_main_measure_cleaner(inputs, dataset, rules).spikes(),
    )


def median_mad(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the exact median, MAD and derived spike thresholds per meter, turbine and station."""
    inputs = Tables(spark, data_dir)
    return run_per_dataset(
        spark,
        lambda dataset: _build_main_measure_cleaner(
            inputs, dataset, rules
        ).spike_limits(),
    )


def hourly_grid(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each meter's load for every hour of the period, marked as observed, imputed or missing."""
    return _build_main_measure_cleaner(
        Tables(spark, data_dir), CONSUMPTION, rules
    ).full_grid()


def _build_main_measure_cleaner(
    inputs: Tables, dataset: Dataset, rules: CleaningRules
) -> FeedCleaner:
    pruned_dataset = replace(dataset, measures=(dataset.main,), notes=(), labels=())
    return FeedCleaner(
        inputs.raw(dataset).select(*pruned_dataset.raw_schema.names),
        pruned_dataset,
        rules,
    )


def resample_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample meter and turbine readings of any resolution to hourly mean, minimum and maximum."""
    inputs = Tables(spark, data_dir)
    return run_per_dataset(
        spark,
        lambda dataset: feeds.resample_to_hour(inputs.raw(dataset), dataset),
        METERED_DATASETS,
    )


def approx_median_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cheap estimate of each meter's median and MAD directly from the raw feed."""
    estimates_df = feeds.estimate_median_mad(
        Tables(spark, data_dir).raw(CONSUMPTION), CONSUMPTION
    )
    return estimates_df.withColumnsRenamed(
        {"median_value": "median_kwh", "mad": "mad_kwh"}
    )
