from datetime import date

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions.clock import Period
from meterflow.operators.cleaning import CleaningRules, FeedCleaner
from meterflow.operators.gaps import fill_gaps
from meterflow.plans import cleaning
from meterflow.sources.files import read_csv
from meterflow.sources.schemas import DATASETS, WEATHER, Dataset
from meterflow.sources.tables import Tables
from tests.support import (
    NAN,
    assert_same_rows,
    ts_at,
    collect_column,
    delivered,
    hourly_rows,
    read_report,
    collect_records,
    table,
    to_pandas,
)

LOAD_COLUMN = "active_power_kwh"
METER_DATASET = Dataset("consumption", "source_id", "data_source", (LOAD_COLUMN,))
FIVE_DAYS = Period(date(2025, 2, 1), date(2025, 2, 5))
VALUES_WITH_GAPS = [None, 1.0, None, None, None, None, None, 7.0, None, 2.0, None]


def make_cleaner(spark, rows: list[dict], **rule_options) -> FeedCleaner:
    return FeedCleaner(
        table(spark, "consumption_raw", delivered(rows)),
        METER_DATASET,
        CleaningRules(FIVE_DAYS, **rule_options),
    )


def test_interpolates_start_of_long_gap_and_does_not_extrapolate(spark):
    hourly = collect_records(
        make_cleaner(spark, hourly_rows(VALUES_WITH_GAPS)).hourly(), "ts"
    )
    assert [row["ts"] for row in hourly] == [
        ts_at(hour) for hour in (1, 2, 3, 4, 7, 8, 9)
    ]
    assert [row[LOAD_COLUMN] for row in hourly] == [1, 2, 3, 4, 7, 4.5, 2]
    assert [row["completeness"] for row in hourly] == [1, 0.5, 0.5, 0.5, 1, 0.5, 1]


def test_strict_mode_masks_entire_long_gap(spark):
    cleaner = make_cleaner(spark, hourly_rows(VALUES_WITH_GAPS), strict=True)
    assert collect_column(cleaner.hourly(), LOAD_COLUMN) == [1, 7, 4.5, 2]
    assert cleaner.series_counters().select("gaps_imputed", "clean_rows").first() == (
        1,
        4,
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["absent", "absent", None, -1.5, 8.0]), max_size=30),
        min_size=20,
        max_size=40,
    ),
    st.integers(1, 4),
)
def test_fill_gaps_matches_pandas_interpolation_on_full_grid(spark, series, max_hours):
    rows = [
        row
        for source_id, loads in enumerate(series)
        for row in hourly_rows([0.0, *loads], source_id)
    ]
    grid = pd.DataFrame(rows).astype({"ts": "datetime64[us, UTC]"})
    loads = pd.to_numeric(grid[LOAD_COLUMN], errors="coerce").groupby(grid.source_id)
    grid[LOAD_COLUMN] = loads.transform(
        lambda values: values.interpolate(limit=max_hours, limit_area="inside")
    )
    sparse_df = table(
        spark,
        "consumption_hourly",
        [row for row in rows if row[LOAD_COLUMN] != "absent"],
    )
    assert_same_rows(
        fill_gaps(sparse_df, METER_DATASET, max_hours).drop("completeness"),
        grid.dropna(),
    )


def test_dataset_period_overrides_default_period(spark):
    second_day = Period(date(2025, 2, 2), date(2025, 2, 2))
    cleaner = make_cleaner(
        spark, hourly_rows([1.0] * 30), own_periods={"consumption": second_day}
    )
    assert collect_column(cleaner.full_grid(), "completeness") == [1] * 6 + [0] * 18


def test_deduplication_keeps_first_ingested_row_even_if_nan(spark):
    rows = hourly_rows([1.0, NAN, 3.0]) + hourly_rows([2.0, 2.5, 2.0])
    assert collect_column(make_cleaner(spark, rows).hourly(), LOAD_COLUMN) == [1, 2, 3]


def test_any_deviation_from_constant_series_is_flagged_as_spike(spark):
    (spike,) = collect_records(
        make_cleaner(spark, hourly_rows([5.0, 5.0, 5.001, 5.0])).spikes()
    )
    assert (spike["ts"], spike["median_value"], spike["mad"]) == (ts_at(2), 5, 1e-9)


def test_mad_of_constant_series_is_reported_as_zero(spark):
    (limits,) = collect_records(
        make_cleaner(spark, hourly_rows([5.0, 5.0, 5.0])).spike_limits()
    )
    assert limits["mad"] == 0 and limits["lower_limit"] < 5 < limits["upper_limit"]


@pytest.mark.parametrize("limit", [10**6, 100], ids=["whole", "sliced"])
def test_spikes_by_hour_ignores_recurring_evening_peak(spark, task_rows, limit):
    task_rows(limit)
    loads = [(9 if hour % 24 == 19 else 1) + hour // 24 / 10 for hour in range(120)]
    loads[27] = 9.0
    assert (
        len(collect_column(make_cleaner(spark, hourly_rows(loads)).spikes(), "ts")) == 6
    )
    assert collect_column(
        make_cleaner(spark, hourly_rows(loads), spikes_by_hour=True).spikes(), "ts"
    ) == [ts_at(27)]


def test_counters_include_dropped_rows_and_series(spark):
    rows = (
        hourly_rows({-1: 900.0, 0: 1.0, 0.5: 1.2, 2: 1.4, 120: 1.1})
        + hourly_rows([7.0])
        + hourly_rows([None], 2)
    )
    cleaner = make_cleaner(spark, [*rows, {"source_id": 3}, {"ts": ts_at(0)}])
    assert [
        list(row.values())
        for row in collect_records(cleaner.series_counters(), "series_id")
    ] == [
        [1, 5, 1, 3, 1, 1, 117, 3, pytest.approx(2.5 / 3)],
        [2, 1, 0, 0, 0, 0, 120, 0, None],
    ]


def test_gap_filling_fills_source_station_but_not_sky_condition(spark):
    observations = [
        (0, 1.0, "fog", None),
        (1, None, "", "primary"),
        (3, 4.0, None, None),
        (4, 5.0, "clear", "fallback"),
    ]
    rows = [
        {
            "station_id": 1,
            "ts": ts_at(hour),
            "tavg_c": temp_c,
            "sky_cond": sky_cond,
            "source_station": source_station,
        }
        for hour, temp_c, sky_cond, source_station in observations
    ]
    cleaner = FeedCleaner(
        table(spark, "weather_raw", delivered(rows)), WEATHER, CleaningRules(FIVE_DAYS)
    )
    hourly = collect_records(cleaner.hourly(), "ts")
    assert [row["source_station"] for row in hourly] == ["primary"] * 4 + ["fallback"]
    assert [row["sky_cond"] for row in hourly] == ["fog", "", None, None, "clear"]


def test_stage_writes_csv_datasets_and_json_report(spark, odd_dir, tmp_path):
    report = to_pandas(cleaning.cleaning_report(spark, odd_dir, tmp_path))
    assert (report.clean_rows == report.grid_rows - report.long_gaps_masked).all()
    assert_same_rows(
        read_report(tmp_path, "cleaning_report"), report.round({"mean_completeness": 4})
    )
    for dataset in DATASETS:
        exported_df = read_csv(
            spark, f"{tmp_path}/exports/{dataset.hourly_table}", dataset.hourly_schema
        )
        assert_same_rows(
            exported_df, Tables(spark, f"{tmp_path}/cleaned").hourly(dataset)
        )
