from datetime import date

import pytest

from meterflow.functions.clock import Period
from meterflow.operators import rollups
from meterflow.operators.frames import broadcast_if_small
from meterflow.operators.weather import join_latest_temperature
from meterflow.plans import consumption
from tests.support import (
    add_file,
    ts_at,
    collect_column,
    hourly_rows,
    get_physical_plan,
    collect_records,
    table,
)


def test_daily_rollup_handles_tied_peaks_zero_load_and_missing_days(spark):
    hourly_df = table(
        spark,
        "consumption_hourly",
        hourly_rows({8: 1.0, 19: 4.0, 20: 4.0, 21: None, 50: 0.0}),
    )
    daily = collect_records(
        rollups.daily_consumption_calendar(
            hourly_df, table(spark, "weather_hourly", [])
        ),
        "day",
    )
    assert [
        (
            row["total_kwh"],
            row["mean_kw"],
            row["peak_hour"],
            row["load_factor"],
            row["hdh"],
        )
        for row in daily
    ] == [
        (9, 3, 19, 0.75, 0),
        (0, None, None, None, 0),
        (0, 0, 2, None, 0),
    ]


def test_period_and_day_type_filters_select_full_days(spark, tmp_path):
    add_file(
        tmp_path,
        "consumption_hourly",
        hourly_rows({23: 1.0, 24: 2.0, 47: 4.0, 48: 8.0, 71: 16.0, 72: 32.0}),
    )
    sunday_and_monday = Period(date(2025, 2, 2), date(2025, 2, 3))

    def get_total_kwh(period: Period | None, day_type: str) -> float:
        return (
            consumption.monthly_by_season(spark, tmp_path, period, day_type)
            .first()
            .total_kwh
        )

    assert get_total_kwh(sunday_and_monday, "All") == 2 + 4 + 8 + 16
    assert get_total_kwh(sunday_and_monday, "Weekend") == 2 + 4
    assert get_total_kwh(None, "Weekday") == 8 + 16 + 32
    with pytest.raises(ValueError, match="day type"):
        get_total_kwh(None, "Holiday")


def test_latest_temperature_is_forward_filled_but_not_backfilled(spark):
    observations = [(1, 1, 10.0), (1, 2, None), (2, 3, 99.0), (1, 5, 20.0)]
    rows = [
        {"station_id": station_id, "ts": ts_at(hour), "tavg_c": temp_c}
        for station_id, hour, temp_c in observations
    ]
    hourly_df = table(
        spark, "consumption_hourly", hourly_rows(dict.fromkeys([0, 1, 4, 5, 900], 1.0))
    )
    joined_df = join_latest_temperature(hourly_df, table(spark, "weather_hourly", rows))
    assert collect_column(joined_df, "tavg_c") == [None, 10, 10, 20, 20]


def test_only_small_lookup_is_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_dfs = [
        session.range(99).join(broadcast_if_small(session.range(row_count), 10), "id")
        for row_count in (10, 11)
    ]
    assert ["Broadcast" in get_physical_plan(df) for df in joined_dfs] == [True, False]
