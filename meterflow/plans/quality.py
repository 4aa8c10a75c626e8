"""Data quality checks on the feeds, store and source registry. They report issues without modifying the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import constraints, register
from meterflow.operators.frames import run_per_dataset, union_all
from meterflow.operators.gaps import list_gaps
from meterflow.operators.series import run_per_series
from meterflow.sources.files import frees_scratch
from meterflow.sources.schemas import METERED_DATASETS, Dataset
from meterflow.sources.tables import Tables
from meterflow.sources.workspace import Workspace


def check_not_null(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feed rows with a null timestamp or series id."""
    inputs = Tables(spark, data_dir)
    violations = run_per_dataset(
        spark,
        lambda dataset: constraints.null_key_violations(inputs.raw(dataset), dataset),
    )
    return Workspace(spark, out_dir).store.replace("null_key_violations", violations)


@frees_scratch
def check_primary_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the duplicate (series id, timestamp) keys in each feed."""
    inputs = Tables(spark, data_dir)
    violations = run_per_dataset(
        spark,
        lambda dataset: constraints.primary_key_violations(
            inputs.raw(dataset), dataset
        ),
    )
    return Workspace(spark, out_dir).store.replace("primary_key_violations", violations)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the unregistered meters, turbines and stations that appear in the feeds."""
    inputs = Tables(spark, data_dir)

    def find_unregistered(dataset: Dataset) -> DataFrame:
        return constraints.foreign_key_violations(
            inputs.raw(dataset), dataset, inputs.read(dataset.register)
        )

    return Workspace(spark, out_dir).store.replace(
        "foreign_key_violations", run_per_dataset(spark, find_unregistered)
    )


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours within each stored series where the primary measure is missing."""

    def find_gaps(dataset: Dataset) -> DataFrame:
        hourly = Tables(spark, data_dir).hourly(dataset)
        readings = hourly.filter(F.col(dataset.main).isNotNull()).select(
            dataset.key, "ts"
        )
        return run_per_series(readings, list_gaps, dataset.key).withColumnRenamed(
            dataset.key, "series_id"
        )

    return run_per_dataset(spark, find_gaps)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time coverage and value range of the stored readings for each registered meter and turbine."""
    inputs = Tables(spark, data_dir)
    readings = union_all(
        inputs.hourly(dataset).select(
            "source_id", "ts", F.col(dataset.main).alias("value")
        )
        for dataset in METERED_DATASETS
    )
    return register.compute_source_coverage(inputs.read("data_source"), readings)


def source_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's name normalized for case and whitespace, and the number of sources that share it."""
    return register.count_duplicate_names(Tables(spark, data_dir).read("data_source"))
