"""Check that approximate aggregates and samples stay within their documented error bounds."""

import numpy as np
import pytest
from meterflow.plans import cleaning, consumption, wind
from tests.support import assert_same_rows, collect_records, run_sql, to_pandas

CURVE_POINTS = """
    SELECT source_id, ts, wind_speed_ms, power_kw FROM generation_hourly
    WHERE wind_speed_ms IS NOT NULL AND power_kw IS NOT NULL"""


def assert_quantile(estimate: float, values, quantile: float, slack: int = 0) -> None:
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (quantile + 0.002) * len(values) + slack
    assert np.sum(values > estimate) <= (1.002 - quantile) * len(values) + slack


@pytest.mark.parametrize(("tables", "limit"), [("data_dir", 10**6), ("odd_dir", 2500)])
def test_approx_median_and_mad_are_within_error_bounds(
    spark, request, task_rows, tables, limit
):
    input_dir = request.getfixturevalue(tables)
    task_rows(limit)
    valid_readings_sql = "FROM consumption_raw WHERE source_id IS NOT NULL AND NOT isnan(active_power_kwh)"
    loads_by_meter = (
        run_sql(input_dir, valid_readings_sql)
        .to_pandas()
        .groupby("source_id")
        .active_power_kwh
    )
    estimates = collect_records(
        cleaning.approx_median_mad(spark, input_dir), "source_id"
    )
    for estimate, (source_id, values) in zip(estimates, loads_by_meter, strict=True):
        assert (estimate["source_id"], estimate["readings"]) == (source_id, len(values))
        assert_quantile(estimate["median_kwh"], values, 0.5)
        assert_quantile(estimate["mad_kwh"], abs(values - estimate["median_kwh"]), 0.5)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_fleet_load_bands_are_within_error_bounds(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    readings = run_sql(
        input_dir, "FROM consumption_hourly WHERE active_power_kwh IS NOT NULL"
    ).to_pandas()
    groups = readings.active_power_kwh.groupby(
        [readings.ts.dt.month, readings.ts.dt.hour]
    )
    bands = collect_records(
        consumption.approx_fleet_load_bands(spark, input_dir), "month", "hour"
    )
    for band, (key, values) in zip(bands, groups, strict=True):
        assert (band["month"], band["hour"], band["readings"]) == (*key, len(values))
        for column, quantile in (
            ("p05_kwh", 0.05),
            ("p50_kwh", 0.5),
            ("p95_kwh", 0.95),
        ):
            assert_quantile(band[column], values, quantile, slack=1)


def test_sample_is_representative_subset_of_expected_size(spark, data_dir):
    population = run_sql(data_dir, CURVE_POINTS).to_pandas()
    sample = to_pandas(wind.power_curve_sample(spark, data_dir))
    assert len(sample) == len(sample.drop_duplicates().merge(population)) == 5000
    for column in ("ts", "wind_speed_ms", "power_kw"):
        assert (
            abs(sample[column].mean() - population[column].mean())
            < 0.05 * population[column].std()
        )


def test_sample_returns_all_rows_when_input_is_small(spark, odd_dir):
    assert_same_rows(
        wind.power_curve_sample(spark, odd_dir), run_sql(odd_dir, CURVE_POINTS)
    )
