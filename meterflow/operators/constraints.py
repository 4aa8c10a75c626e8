"""Check raw feeds against the store's constraints. Violations are returned as rows rather than raised."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.stats import nan_to_null
from meterflow.operators.feeds import drop_null_keys
from meterflow.operators.series import SeriesLayout, run_per_series
from meterflow.sources.schemas import Dataset


def null_key_violations(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per ``ingest_seq`` and null key column."""
    ts_is_null = F.col("ts").isNull()
    key_is_null = F.col(dataset.key).isNull()
    null_columns = F.array_compact(
        F.array(F.when(ts_is_null, "ts"), F.when(key_is_null, dataset.key))
    )
    return (
        raw.filter(ts_is_null | key_is_null)
        .withColumn("column_name", F.explode(null_columns))
        .groupBy("ingest_seq", "column_name")
        .agg(F.min("received_at").alias("received_at"), F.count("*").alias("copies"))
    )


def primary_key_violations(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return duplicate (series, timestamp) keys and whether their main values conflict."""

    def filter_duplicate_candidates(df: DataFrame, series: SeriesLayout) -> DataFrame:
        # The distinct count needs two shuffles, so filter out unique keys first unless the series is oversized.
        if not series.is_whole:
            return df
        row_count = F.count("*").over(Window.partitionBy(dataset.key, "ts"))
        return (
            series.gather(df)
            .withColumn("copies", row_count)
            .filter("copies > 1")
            .drop("copies")
        )

    value = nan_to_null(dataset.main)
    is_partly_null = F.count(value).between(1, F.count("*") - 1)
    return (
        run_per_series(
            drop_null_keys(raw, dataset), filter_duplicate_candidates, dataset.key
        )
        .groupBy(F.col(dataset.key).alias("series_id"), "ts")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("ingest_seq").alias("deliveries"),
            F.min("ingest_seq").alias("first_seq"),
            (is_partly_null | ~F.min(value).eqNullSafe(F.max(value))).alias(
                "conflicting"
            ),
        )
        .filter(F.col("row_count") > 1)
    )


def foreign_key_violations(
    raw: DataFrame, dataset: Dataset, registry: DataFrame
) -> DataFrame:
    """Return unregistered series that have readings. Aggregates first, so only one row per series is joined."""
    return (
        raw.filter(F.col(dataset.key).isNotNull())
        .groupBy(dataset.key)
        .agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(registry, dataset.key, "left_anti")
        .withColumnRenamed(dataset.key, "series_id")
    )
