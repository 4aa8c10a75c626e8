from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from meterflow.functions import clock
from meterflow.functions.calendar import cyclical_features, season
from meterflow.functions.clock import Grain, Period
from meterflow.functions.energy import degree_hours, standard_curve_kw
from meterflow.functions.stats import pearson
from meterflow.functions.text import name_key
from meterflow.sources.files import create_literal_df
from meterflow.sources.schemas import DOUBLE, STRING, TIMESTAMP, build_struct_type


def evaluate(spark, expression, data_type, values: list) -> list:
    df = create_literal_df(
        spark, [{"x": value} for value in values], build_struct_type(x=data_type)
    )
    return [result for (result,) in df.select(expression).collect()]


def test_clock_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    clock_functions = (
        clock.utc_date,
        clock.utc_hour,
        clock.utc_month,
        clock.is_whole_hour,
        clock.utc_minute_text,
    )
    assert evaluate(
        spark, F.struct(*(func("x") for func in clock_functions)), TIMESTAMP, timestamps
    ) == [
        (date(1969, 12, 31), 23, date(1969, 12, 1), False, "1969-12-31 23:59"),
        (date(2024, 3, 1), 0, date(2024, 3, 1), True, "2024-03-01 00:00"),
    ]


def test_months_map_to_seasons(spark):
    months = [datetime(2024, month, 1, tzinfo=UTC) for month in range(1, 13)]
    expected = (
        ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
    )
    assert evaluate(spark, season(clock.utc_date("x")), TIMESTAMP, months) == expected


def test_cyclical_encoding_wraps_on_last_day_of_leap_year(spark):
    days = [datetime(2024, 12, 31, tzinfo=UTC), datetime(2025, 1, 1, tzinfo=UTC)]
    last_day_sin, first_day_sin = evaluate(
        spark, cyclical_features("x")["doy_sin"], TIMESTAMP, days
    )
    assert last_day_sin == pytest.approx(first_day_sin)


def test_degree_hours_are_null_when_temperature_is_null(spark):
    degree_hours_col = F.struct(*degree_hours("x").values())
    assert evaluate(spark, degree_hours_col, DOUBLE, [None, 10.0, 20.0, 30.0]) == [
        (None, None),
        (8, 0),
        (0, 0),
        (0, 6),
    ]


def test_standard_power_curve_at_boundary_wind_speeds(spark):
    wind_speeds = [None, -1.0, 3.0, 7.5, 12.0, 24.9, 25.0]
    assert evaluate(spark, standard_curve_kw(F.col("x")), DOUBLE, wind_speeds) == [
        None,
        0,
        0,
        450,
        3600,
        3600,
        0,
    ]


def test_name_key_is_unicode_aware_and_idempotent(spark):
    keys = evaluate(
        spark, name_key("x"), STRING, [" maß\u00a0i\t1\u0085", "ﬁé-", "\u2028"]
    )
    assert keys == ["MASSI1", "FIÉ-", ""]
    assert evaluate(spark, name_key("x"), STRING, keys) == keys


def test_correlation_is_null_when_one_column_is_constant(spark):
    x = F.col("x")
    y_columns = [-2 * x, F.lit(0.1), 0.1 * x / x, F.when(x == 3, x)]
    (correlations,) = evaluate(
        spark,
        F.struct(*(pearson(x, y) for y in y_columns)),
        DOUBLE,
        [1.0, 3.0, None, 7.0],
    )
    assert correlations == (pytest.approx(-1), None, None, None)


def test_periods_and_grains():
    period = Period(date(2024, 1, 31), date(2024, 3, 1))
    assert period.hours == 31 * 24
    assert Grain.MONTH.covering(period) == [date(2024, month, 1) for month in (1, 2, 3)]
    assert Grain.MONTH.period(date(2024, 2, 10)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert Grain.WEEK.period(date(2025, 1, 5)) == Period(
        date(2024, 12, 30), date(2025, 1, 5)
    )
    with pytest.raises(ValueError, match="before it starts"):
        Period(period.last_day, period.first_day)
