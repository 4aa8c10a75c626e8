"""Helpers for reshaping and joining DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import concurrent_map
from meterflow.sources.schemas import DATASETS, Dataset

# More than a century of hourly rows; tens of megabytes for a table with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def run_per_dataset(
    spark: SparkSession,
    job: Callable[[Dataset], DataFrame],
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Run ``job`` on each dataset concurrently and union the results, labelled with a ``dataset`` column."""
    results = concurrent_map(spark, job, datasets)
    return union_all(
        prepend_labels(df, dataset=dataset.name)
        for dataset, df in zip(datasets, results, strict=True)
    )


def round_columns(df: DataFrame, **decimals: int) -> DataFrame:
    """Round each named column to the given number of decimal places, using half-even rounding."""
    return df.withColumns(
        {name: F.bround(name, scale) for name, scale in decimals.items()}
    )


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table of at most ``max_rows`` rows; leave larger ones to a shuffle join."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def complete_domain(
    df: DataFrame, key: str, column: str, values: Sequence[int]
) -> DataFrame:
    """Return a row per key for each of the given ``values`` of ``column``; other columns are null in added rows.

    The input must have at most one row per key and value, so a key never collects more than ``len(values)`` rows.
    """
    other_columns = [name for name in df.columns if name not in (key, column)]
    rows_by_value = F.map_from_entries(
        F.collect_list(F.struct(column, F.struct(*other_columns)))
    )
    return (
        df.groupBy(key)
        .agg(rows_by_value.alias("present"))
        .withColumn(column, F.explode(F.lit(list(values))))
        .select(key, column, F.try_element_at("present", F.col(column)).alias("row"))
        .select(key, column, "row.*")
    )
