"""Tests for the physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from meterflow.operators import rollups
from meterflow.plans import cleaning, consumption, forecasting
from meterflow.session import session_settings
from meterflow.sources.schemas import CONSUMPTION, WEATHER
from meterflow.sources.tables import Tables
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    """Disable automatic broadcast joins so only the library's row-count-based broadcast hints apply."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def inputs(spark, small_dir) -> Tables:
    return Tables(spark, small_dir)


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def get_shuffled_columns(plan: str) -> list[list[str]]:
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_consumption_strict,
        forecasting.supervised_set,
        forecasting.sequence_windows,
        forecasting.forecast_seasonal_naive,
        consumption.load_profile,
    ],
)
def test_job_uses_single_shuffle(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert steps(plan, "Exchange") == 1
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_ridge_forecast_shuffles_readings_once(spark, small_dir):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(forecasting.forecast_ridge(spark, small_dir))
    assert (
        len([columns for columns in get_shuffled_columns(plan) if "ts" in columns]) == 1
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_daily_rollup_scans_readings_once_without_shuffling_them(inputs):
    plan = get_physical_plan(
        rollups.daily_consumption_calendar(
            inputs.hourly(CONSUMPTION), inputs.hourly(WEATHER)
        )
    )
    assert len(re.findall("ReadSchema: .*active_power_kwh", plan)) == 1
    assert not any("ts" in columns for columns in get_shuffled_columns(plan))


def test_cleaning_sorts_once(spark, small_dir):
    assert (
        steps(
            get_physical_plan(cleaning.clean_consumption_strict(spark, small_dir)),
            "Sort",
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        consumption.load_profile(spark, small_dir, consumption.EARLY_WINTER)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)
    assert (
        "ReadSchema: struct<source_id:bigint,ts:timestamp,active_power_kwh:double>"
        in plan
    )
