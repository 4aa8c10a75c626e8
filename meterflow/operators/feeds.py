"""Validation and deduplication rules for raw feeds, shared by batch and streaming jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import epoch_hour, epoch_hour_to_timestamp, is_whole_hour
from meterflow.functions.stats import nan_to_null
from meterflow.operators.frames import MAX_BROADCAST_ROWS
from meterflow.operators.series import SeriesLayout, run_per_series
from meterflow.sources.schemas import Dataset

# How long after its event time a reading may arrive and still update the live tables.
ALLOWED_LATENESS = timedelta(days=3)


def drop_null_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop rows with a null series key or timestamp."""
    return raw.filter(F.col(dataset.key).isNotNull() & F.col("ts").isNotNull())


def deduplicate_readings(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the first ingested row per series and timestamp, converting NaN measures to null.

    Uses an aggregation rather than a ranking window, so any number of duplicates are combined
    before the shuffle.
    """

    def first_ingested_value(name: str) -> Column:
        value = F.min_by(name, "ingest_seq")
        return (nan_to_null(value) if name in dataset.measures else value).alias(name)

    aggregations = [
        first_ingested_value(name)
        for name in raw.columns
        if name not in (dataset.key, "ts")
    ]
    return drop_null_keys(raw, dataset).groupBy(dataset.key, "ts").agg(*aggregations)


def deduplicate_partitioned(
    df: DataFrame, dataset: Dataset, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`deduplicate_readings`, for rows already partitioned by their non-null keys or ``partition_columns``."""
    keys = [dataset.key, "ts"]
    arrival_rank = F.row_number().over(
        Window.partitionBy(*partition_columns, *keys).orderBy("ingest_seq")
    )
    return (
        df.withColumn("_arrival", arrival_rank)
        .filter("_arrival = 1")
        .withColumns(
            {name: nan_to_null(name) for name in df.columns if name in dataset.measures}
        )
        .select(*keys, *df.drop(*keys).columns)
    )


def deduplicate_feed(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Like :func:`deduplicate_readings`, for large feeds with few duplicates.

    An aggregation would buffer every row at twice its width on both sides of the shuffle, so it is used only for
    oversized series, whose duplicates could overload a task. The rest are shuffled as is into bounded partitions.
    """

    def deduplicate(df: DataFrame, series: SeriesLayout) -> DataFrame:
        if not series.is_whole:
            return deduplicate_readings(df, dataset)
        return deduplicate_partitioned(
            df.repartition(series.tasks, dataset.key, "ts"), dataset
        )

    return run_per_series(drop_null_keys(raw, dataset), deduplicate, dataset.key)


def deduplicate_series(
    raw: DataFrame, dataset: Dataset, series: SeriesLayout
) -> DataFrame:
    """Like :func:`deduplicate_readings`, for use as the first of several per-series steps.

    When no series is oversized, duplicates can safely be shuffled too, so all steps share one shuffle and sort.
    """
    if not series.is_whole:
        return deduplicate_readings(raw, dataset)
    prev_ts = F.lag("ts").over(
        Window.partitionBy(dataset.key).orderBy("ts", "ingest_seq")
    )
    return (
        series.gather(drop_null_keys(raw, dataset))
        .withColumn("is_repeat", F.col("ts").eqNullSafe(prev_ts))
        .filter("NOT is_repeat")
        .drop("is_repeat")
        .withColumns({name: nan_to_null(name) for name in dataset.measures})
    )


def filter_on_time_hourly_readings(
    raw: DataFrame, dataset: Dataset, lateness: timedelta | None = None
) -> DataFrame:
    """Keep on-the-hour readings received at or after their event time, and within ``lateness`` of it if given.

    Lateness is evaluated per row from ``received_at``, not against a watermark, so the result does
    not depend on the order in which rows are read.
    """
    readings = drop_null_keys(raw, dataset).filter(
        is_whole_hour() & (F.col("ts") <= F.col("received_at"))
    )
    if lateness is None:
        return readings
    return readings.filter(
        F.unix_micros("received_at") - F.unix_micros("ts")
        <= lateness // timedelta(microseconds=1)
    )


def with_rejection_reason(
    raw: DataFrame, dataset: Dataset, registry: DataFrame, *registry_columns: str
) -> DataFrame:
    """Add ``registry_columns`` and a ``reason`` column naming the first failed check, or null for valid rows.

    The rows are not shuffled unless the registry is too large to broadcast.
    """
    lookup = registry.select(
        dataset.key, *registry_columns, F.lit(True).alias("_registered")
    )
    if lookup.count() <= MAX_BROADCAST_ROWS:
        joined = raw.join(F.broadcast(lookup), dataset.key, "left")
    else:
        joined = run_per_series(
            raw, lambda df, series: series.attach(df, lookup, "left"), dataset.key
        )
    reason = (
        F.when(F.col(dataset.key).isNull(), "missing_id")
        .when(F.col("ts").isNull(), "missing_time")
        .when(~is_whole_hour(), "off_the_hour")
        .when(F.col("ts") > F.col("received_at"), "ahead_of_receipt")
        .when(F.col("_registered").isNull(), "unregistered")
    )
    return joined.select(*raw.columns, *registry_columns, reason.alias("reason"))


def resample_to_hour(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Aggregate the main measure (a rate) by hour, so that sub-hourly readings are not lost in grid alignment."""

    def resample(df: DataFrame, series: SeriesLayout) -> DataFrame:
        by_hour = deduplicate_series(df, dataset, series).groupBy(
            dataset.key, epoch_hour_to_timestamp(epoch_hour()).alias("hour_ts")
        )
        return by_hour.agg(
            F.count("*").alias("readings"),
            F.count(dataset.main).alias("valid_readings"),
            F.avg(dataset.main).alias("mean_kw"),
            F.min(dataset.main).alias("min_kw"),
            F.max(dataset.main).alias("max_kw"),
        )

    return run_per_series(raw, resample, dataset.key)


def estimate_median_mad(
    raw: DataFrame, dataset: Dataset, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median and MAD of the main measure per series, with a relative rank error of ``1 / accuracy``.

    Duplicates are included. Quantile sketches merge across tasks, so rows of oversized series are not shuffled.
    """

    def estimate(df: DataFrame, series: SeriesLayout) -> DataFrame:
        readings = df.select(dataset.key, F.col(dataset.main).alias("value")).dropna()
        with_median = series.with_totals(
            readings, {"median_value": F.percentile_approx("value", 0.5, accuracy)}
        )
        return with_median.groupBy(dataset.key).agg(
            F.count("*").alias("readings"),
            F.first("median_value").alias("median_value"),
            F.percentile_approx(
                F.abs(F.col("value") - F.col("median_value")), 0.5, accuracy
            ).alias("mad"),
        )

    return run_per_series(raw, estimate, dataset.key)
