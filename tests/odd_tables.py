"""A small synthetic utility dataset that covers as many edge cases as possible without violating table constraints."""

import math
import random
from datetime import UTC, datetime, timedelta

from meterflow.sources.schemas import CONSUMPTION, GENERATION, WEATHER, Dataset
from tests.support import NAN, START, ts_at

DAY = 24
STORED_HOURS = range(-110 * DAY, 2 * DAY)
FEED_HOURS = range(-3, 75 * DAY)

# Five households with daily seasonality; IDs may be negative or exceed the precision of a double.
HOUSEHOLDS = (1, 2, -3, 2**40, 2**60 + 1)
STUCK, IDLE, STEPPED, EXPORTER, SILENT, ONE_ROW, PAUSED, NEWCOMER, UNREGISTERED = range(
    11, 20
)
TURBINES = (101, 102, 103)
STATIONS = (1, 0, 4, 6)

# Synthetic meter CSV lines, most of them deliberately malformed.
VALID_LINE = "2025-06-01 10:00:00,7,1,2,3,4,5,6,7"
METER_LINES = [
    None,
    "",
    " \t\r",
    " time,source_id",
    "Time,source_id,a,b,c,d,e,f,g",
    VALID_LINE,
    VALID_LINE,
    VALID_LINE + "\r",
    VALID_LINE + "\n",
    VALID_LINE + ",",
    VALID_LINE + ",8,9,10",
    " 2024-02-29T23:59:59Z ,\t000000000000000007 , -.5 ,+5.,1e3,1E-400,,NaN,0",
    *(
        VALID_LINE.replace("2025-06-01 10:00:00", timestamp)
        for timestamp in (
            "2025-03-09 02:30:00",
            "2025-06-01T10:00:00+18:00",
            "2025-06-01 10:00:00-00:30",
            "2025-06-01T10:00:00+18:01",
            "2025-06-01T10:00:00+01:60",
            "2025-06-01T10:00:00+0100",
            "2025-06-01t10:00:00z",
            "2025-02-29 10:00:00",
            "2025-06-01 24:00:00",
            "2025-06-01 10:00:60",
            "2025-06-01 10:00:00.5",
            "2025-06-01",
            "",
        )
    ),
    *(
        VALID_LINE.replace(",7,", f",{source_id},")
        for source_id in ("", "-7", "7.0", "٧", "1" * 18, "1" * 19)
    ),
    *(
        VALID_LINE[:-1] + value
        for value in ("nan", "inf", "1e999", "1d", "0x10", ".", "1e", "1 2", "9" * 4000)
    ),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    tables = {
        "data_source": _make_sources(),
        "station": [
            {"station_id": station_id, "station_name": "Field", "station_role": role}
            for station_id, role in (
                (1, None),
                (0, "fallback"),
                (4, "Fallback"),
                (9, "fallback"),
            )
        ],
        "ingest_watermark": [
            {"source_id": source_id, "last_loaded_ts": watermark, "updated_at": START}
            for source_id, watermark in (
                (1, ts_at(30)),
                (2, None),
                (-3, ts_at(10**5)),
                (101, ts_at(5.5)),
                (999, ts_at(0)),
            )
        ],
        "fault_scenarios": _make_scenarios(),
        "meter_csv_lines": [
            {
                "line_id": index,
                "file_name": "aA"[index % 2],
                "line_no": index // 2 + 1,
                "line_text": text,
            }
            for index, text in enumerate(METER_LINES)
        ],
    }
    for dataset, make_series in (
        (CONSUMPTION, _make_meter_series),
        (GENERATION, _make_turbine_series),
        (WEATHER, _make_station_series),
    ):
        hourly_rows = _rows(dataset, make_series(rng, STORED_HOURS), rng)
        tables[dataset.hourly_table] = [
            row | {"completeness": rng.choice([1.0, 1.0, 0.5, None])}
            for row in hourly_rows
        ]
        tables[dataset.raw_table] = _make_raw_feed(
            dataset, _rows(dataset, make_series(rng, FEED_HOURS), rng), rng
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_meter_series(
    draw: random.Random, hours: range
) -> dict[int, dict[int, float | None]]:
    def make_load_profile(scale: float) -> dict[int, float]:
        return {
            hour: scale
            * (1.2 + math.sin(math.tau * hour / DAY))
            * draw.lognormvariate(0, 0.2)
            for hour in hours
        }

    meters = {
        source_id: make_load_profile(scale)
        for scale, source_id in enumerate(HOUSEHOLDS, 1)
    }
    meters[STEPPED] = {
        hour: math.floor(load * 8) / 8 for hour, load in make_load_profile(0.4).items()
    }
    meters[EXPORTER] = {
        hour: load - 1.2
        for hour, load in make_load_profile(1).items()
        if hour in hours[-400:]
    }
    meters[PAUSED] = {
        hour: load
        for hour, load in make_load_profile(1).items()
        if hour not in hours[200:-100]
    }
    meters[NEWCOMER] = {
        hour: load
        for hour, load in make_load_profile(20).items()
        if hour in hours[-300:]
    }
    meters = {
        source_id: _inject_gaps_and_spikes(loads, draw)
        for source_id, loads in meters.items()
    }
    return meters | {
        STUCK: dict.fromkeys(hours[5:], 0.7),
        IDLE: dict.fromkeys(hours[-100:], 0.0) | {hours[-50]: 4.0},
        SILENT: dict.fromkeys(hours[-60:]),
        ONE_ROW: {hours[-1]: 1.0},
        UNREGISTERED: dict.fromkeys(range(30), 2.0),
    }


def _make_turbine_series(
    draw: random.Random, hours: range
) -> dict[int, dict[int, float | None]]:
    running = {
        hour: draw.uniform(-20, 3700) for hour in hours if hour not in hours[300:-200]
    }
    idle = dict.fromkeys(hours[:80], 0.0)
    return dict(
        zip(
            TURBINES,
            (_inject_gaps_and_spikes(running, draw), idle, dict.fromkeys(hours[:30])),
            strict=True,
        )
    )


def _make_station_series(
    draw: random.Random, hours: range
) -> dict[int, dict[int, float | None]]:
    def make_temperatures(span: range) -> dict[int, float | None]:
        return _inject_gaps_and_spikes(
            {hour: 14 + 15 * math.sin(hour / 90) + draw.gauss(0, 1) for hour in span},
            draw,
        )

    return {
        station_id: make_temperatures(hours[:-7] if station_id == 1 else hours[::2])
        for station_id in STATIONS
    }


def _inject_gaps_and_spikes(
    values: dict[int, float], draw: random.Random
) -> dict[int, float | None]:
    """Inject a few spikes, plus gaps (missing rows or nulls) of each relevant length, into `values` in place."""
    hours = list(values)
    for hour in draw.sample(hours, 4):
        values[hour] *= draw.choice([9, -4])
    for gap_length in (1, 2, 3, 4, 5, 30):
        gap_start = draw.choice(hours)
        for hour in range(gap_start, gap_start + gap_length):
            if values.pop(hour, None) is not None and draw.random() < 0.3:
                values[hour] = None
    return values


def _rows(
    dataset: Dataset, series: dict[int, dict[int, float | None]], draw: random.Random
) -> list[dict]:
    def sample_measure() -> float | None:
        return None if draw.random() < 0.2 else draw.randrange(56) / 2

    return [
        {dataset.key: series_id, "ts": ts_at(hour), dataset.main: value}
        | {name: sample_measure() for name in dataset.measures[1:]}
        | {
            name: draw.choice([None, "", ' a,"b"\n', "grésil 🌧"])
            for name in dataset.notes
        }
        | {
            name: draw.choice([None, None, None, "primary", "fallback"])
            for name in dataset.labels
        }
        for series_id, values in series.items()
        for hour, value in values.items()
    ]


def _make_raw_feed(
    dataset: Dataset, rows: list[dict], draw: random.Random
) -> list[dict]:
    """Build a raw feed from `rows`, adding duplicates, replays, bad timestamps, null keys, NaNs and varied arrival delays."""
    faults = [
        {},
        {dataset.main: 3.0},
        {dataset.main: NAN},
        {dataset.main: None},
        {dataset.measures[1]: NAN},
        {"ts": None},
        {dataset.key: None},
        {dataset.key: None, "ts": None},
        {"ts": datetime(1969, 12, 31, 23, tzinfo=UTC)},
        {"ts": datetime(2035, 1, 1, tzinfo=UTC)},
    ]
    faulty_rows = [
        row | draw.choice(faults) for row in draw.choices(rows, k=len(rows) // 8)
    ]
    high_frequency_rows = [
        rows[0] | {"ts": ts_at(draw.uniform(0, 50)), dataset.main: draw.uniform(0, 3)}
        for _ in rows[3::4]
    ]
    deliveries = (
        rows
        + faulty_rows
        + high_frequency_rows
        + [rows[1] | {"ts": ts_at(7) + timedelta(microseconds=1)}]
    )
    draw.shuffle(deliveries)
    delays = [timedelta(hours=hours) for hours in (-1, 0, 72, 72.001, 500, *[1] * 60)]
    feed = [
        row
        | {
            "ingest_seq": 3 * index,
            "received_at": (row["ts"] or START) + draw.choice(delays),
        }
        for index, row in enumerate(deliveries)
    ]
    extreme_ts_rows = [
        rows[0] | {"ingest_seq": -index, "received_at": START, "ts": ts}
        for index, ts in enumerate(
            [datetime(1, 1, 1, tzinfo=UTC), datetime(9999, 12, 31, 23, tzinfo=UTC)], 1
        )
    ]
    return feed + extreme_ts_rows + draw.choices(feed, k=len(feed) // 20)


def _make_sources() -> list[dict]:
    names = [
        "Straße 1",
        "STRASSE\t1",
        "stra\u00a0sse 1",
        "Néw-1",
        "\u2003\u3000",
        "\u200b",
    ]
    providers = [None, "North", "north ", "unknown"]
    registered_ids = [*HOUSEHOLDS, *range(STUCK, UNREGISTERED), *TURBINES[:2], 999]
    return [
        {
            "source_id": source_id,
            "source_name": names[index % len(names)],
            "source_domain": "generation" if index % 5 == 0 else "consumption",
            "provider": providers[index % len(providers)],
        }
        for index, source_id in enumerate(registered_ids)
    ]


def _make_scenarios() -> list[dict]:
    """Build fault scenarios that overlap, are duplicated, are empty, or extend past either end of their series."""
    scenarios = [
        (1, "outage", 500, 6, 0.05),
        (1, "outage", 503, 5, 0.03),
        (1, "spike", 505, 1, 4.0),
        (2, "spike", 700, 1, 3.5),
        (2, "spike", 700, 1, 3.5),
        (2, "spike", 900, 0, 3.5),
        (2, "spike", 950, -3, 3.5),
        (-3, "outage", -2, 5, 0.0),
        (-3, "outage", 2600, 2**31 - 1, 0.5),
        (-3, "spike", 10**6, 1, 4.0),
        (STUCK, "spike", 100, 1, 1.0),
        (999, "spike", 1, 1, 4.0),
    ]
    columns = (
        "scenario_id",
        "source_id",
        "fault_kind",
        "start_row",
        "n_rows",
        "factor",
    )
    return [
        dict(zip(columns, (index, *scenario), strict=True))
        for index, scenario in enumerate(scenarios)
    ]
