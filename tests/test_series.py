"""Tests that oversized series are sliced and produce the same results as unsliced series."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.operators import series as series_module
from meterflow.operators.blocks import (
    BLOCK_COLUMN,
    apply_blockwise_window,
    assign_overlapping_blocks,
)
from meterflow.operators.medians import compute_exact_medians
from meterflow.operators.rolling import with_rolling_moments
from meterflow.operators.series import (
    ROWS_PER_TASK_SETTING,
    SlicedSeries,
    UnslicedSeries,
    run_per_series,
    split_by_size,
)
from meterflow.plans import cleaning
from meterflow.sources.files import materialize
from meterflow.sources.filesystem import get_shared_folder
from tests.support import assert_same_rows, list_data_files, to_pandas


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data where series 0 holds half of the rows.

    Every series starts before 1970 and has gaps, including one that spans several years.
    """
    return spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, if(id % 10 = 1, 2 + id % 7, 1)) AS source_id",
        "timestamp_seconds(3600 * (id - 700 + if(id > 2000, 50000, 0))) AS ts",
        "if(id % 13 = 0, NULL, sin(id)) AS value",
    )


def every_step(rows, series):
    def add_lag_and_lead(df, window):
        return df.withColumns(
            {
                "back": F.lag("value", 70).over(window),
                "next": F.lead("value", 2).over(window),
            }
        )

    rows = series.with_neighbours(rows, add_lag_and_lead, behind=70, ahead=2)
    rows = series.with_counts_before(
        series.numbered(rows), {"positive": F.col("value") > 0}
    )
    return series.with_median(
        series.with_totals(rows, {"total": F.sum("value")}), "median", F.col("value")
    )


def test_only_oversized_series_are_sliced(skewed, task_rows):
    assert [type(layout) for _, layout in split_by_size(skewed)] == [UnslicedSeries]
    task_rows(1000)
    assert [
        (type(layout), layout.longest, split_df.count())
        for split_df, layout in split_by_size(skewed)
    ] == [
        (UnslicedSeries, 43, 300),
        (SlicedSeries, 1500, 2700),
    ]


def test_small_series_stay_unsliced_when_many_are_oversized(spark, task_rows):
    task_rows(2)
    df = spark.range(7003).selectExpr("if(id < 3003, id div 3, id) AS source_id")
    split_counts = [
        (type(layout), split_df.count()) for split_df, layout in split_by_size(df)
    ]
    assert split_counts == [(UnslicedSeries, 4000), (SlicedSeries, 3003)]


def test_publishing_job_cleans_up_scratch_tables(spark, odd_dir, task_rows):
    task_rows(1000)
    scratch_dir = f"{get_shared_folder(spark).removeprefix('file:')}/scratch"
    files_before = list_data_files(scratch_dir)
    assert cleaning.clean_consumption(spark, odd_dir).count() > 0
    assert list_data_files(scratch_dir) == files_before


@pytest.mark.parametrize(
    "at_once", [1000, 1], ids=["one part", "too many for one broadcast"]
)
def test_sliced_results_match_unsliced_results(skewed, task_rows, monkeypatch, at_once):
    expected = to_pandas(run_per_series(skewed, every_step))
    task_rows(320)
    monkeypatch.setattr(series_module, "BROADCAST_SERIES", at_once)
    assert_same_rows(run_per_series(skewed, every_step), expected)


def test_oversized_series_is_never_shuffled_into_single_partition(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, 1600)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    max_partition_sizes = []

    def materialize_spy(df):
        partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
        max_partition_sizes.append(np.bincount(partition_ids).max())
        return materialize(df)

    monkeypatch.setattr(series_module, "materialize", materialize_spy)
    df = session.range(4000, numPartitions=4).selectExpr(
        "0 AS source_id", "timestamp_seconds(3600 * id) AS ts", "sin(id) AS value"
    )
    materialize_spy(run_per_series(df, every_step))
    assert len(max_partition_sizes) > 4 and max(max_partition_sizes) < 2000


@pytest.mark.parametrize("source_id", [0, 2], ids=["many", "few"])
def test_null_key_rows_appear_in_exactly_one_split(skewed, task_rows, source_id):
    task_rows(100)
    null_key_df = skewed.replace(source_id, None, "source_id")
    assert sum(split_df.count() for split_df, _ in split_by_size(null_key_df)) == 3000


def test_blocks_are_bounded_and_include_overlap_rows(spark):
    df = spark.range(-50, 50).where("id % 7 != 0").withColumn("key", F.lit(1))

    def add_rolling_sum(input_df, window):
        return input_df.withColumn("sum", F.sum("id").over(window.rangeBetween(-6, 2)))

    counts_df = (
        assign_overlapping_blocks(df, F.col("id"), size=10, behind=6, ahead=2)
        .groupBy(BLOCK_COLUMN)
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) <= 18
    actual = apply_blockwise_window(
        df, ["key"], F.col("id"), add_rolling_sum, behind=6, ahead=2, size=10
    )
    assert_same_rows(
        actual, add_rolling_sum(df, Window.partitionBy("key").orderBy("id"))
    )


@pytest.mark.parametrize("task_rows", [1000, 1], ids=["one pass", "three passes"])
def test_range_narrowing_returns_exact_medians(spark, task_rows):
    rng = np.random.default_rng(3)
    groups = [
        rng.normal(size=60_000),
        rng.standard_cauchy(size=30_001),
        np.repeat([1.0, 2.0], 10_000),
        np.concatenate([np.zeros(10_000), rng.uniform(size=10_000)]),
        np.concatenate([np.zeros(10_001), -rng.uniform(size=10_000)]),
        np.concatenate([rng.normal(size=5000) - 1e300, rng.normal(size=5000)]),
        2.0 ** np.arange(-500, 500),
        *(rng.integers(4, size=size).astype(float) for size in range(1, 40)),
    ]
    keys = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
    nulls_df = spark.range(-1, 3).selectExpr("id AS key", "double(NULL) AS _value")
    df = spark.createDataFrame(
        pa.table({"key": keys, "_value": np.concatenate(groups)})
    ).union(nulls_df)
    bounds_per_pass = []

    def join_bounds(input_df, bounds_df):
        bounds_per_pass.append(materialize(bounds_df))
        return input_df.join(bounds_per_pass[-1], "key")

    medians = compute_exact_medians(
        df.repartition(5),
        ["key"],
        join_bounds,
        largest_group=60_000,
        task_rows=task_rows,
    )
    assert dict(medians.collect()) == {-1: None} | {
        key: np.median(group) for key, group in enumerate(groups)
    }
    _, low, high = bounds_per_pass[-1].where("key = 0").first()
    assert np.count_nonzero((low <= groups[0]) & (groups[0] <= high)) <= max(
        task_rows, 10
    )


@pytest.mark.parametrize("span", [1, 7, 24])
def test_rolling_moments_match_per_window_statistics(spark, span):
    values = np.random.default_rng(1).normal(1e6, 1, 300)
    values[40:80], values[100:140], values[[5, 200]], values[230] = (
        np.nan,
        0.1,
        np.nan,
        1e15,
    )
    df = spark.createDataFrame(
        pa.table({"id": range(300), "value": pa.array(values, from_pandas=True)})
    )
    windows = [pd.Series(values[max(end - span, 0) : end]) for end in range(1, 301)]
    expected = to_pandas(df).assign(
        rolling_count=[window.count() for window in windows],
        rolling_mean=[window.mean() for window in windows],
        rolling_std=[window.std() for window in windows],
    )
    assert_same_rows(
        with_rolling_moments(df, "value", Window.orderBy("id"), span), expected
    )
