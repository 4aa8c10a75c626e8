"""SQL fragments shared by the DuckDB reference queries.

The queries expect the input tables as views and the session time zone set to UTC. They favour
readability over speed, and share no code with the jobs they are compared against.
"""

# Each dataset's name, series key, main measure and register table.
_DATASETS = (
    {
        "name": "consumption",
        "key": "source_id",
        "main": "active_power_kwh",
        "register": "data_source",
    },
    {
        "name": "generation",
        "key": "source_id",
        "main": "power_kw",
        "register": "data_source",
    },
    {"name": "weather", "key": "station_id", "main": "tavg_c", "register": "station"},
)

CONSUMPTION_MEASURES = (
    "active_power_kwh",
    "reactive_power_kvarh",
    "voltage_v",
    "intensity_a",
    "sub_kitchen_kwh",
    "sub_laundry_kwh",
    "sub_climate_kwh",
)
GENERATION_MEASURES = (
    "power_kw",
    "theoretical_power_kw",
    "wind_speed_ms",
    "wind_dir_deg",
)
WEATHER_MEASURES = ("tavg_c", "tmax_c", "tmin_c", "wind_speed_ms", "precip_mm")
MEASURES = {
    "consumption": CONSUMPTION_MEASURES,
    "generation": GENERATION_MEASURES,
    "weather": WEATHER_MEASURES,
}
KEYS = {dataset["name"]: dataset["key"] for dataset in _DATASETS}

IS_WHOLE_HOUR = "ts = date_trunc('hour', ts)"
MONTH = "date_trunc('month', ts)::DATE"
STATION_ONE_WEATHER = "(FROM weather_hourly WHERE station_id = 1)"

LOAD_STATISTICS = """
    sum(active_power_kwh) AS total_kwh, avg(active_power_kwh) AS mean_kw,
    max(active_power_kwh) AS peak_kw, min(active_power_kwh) AS min_kw"""

GENERATION_STATISTICS = """
    sum(power_kw) AS gen_kwh, avg(power_kw) AS mean_kw, max(power_kw) AS peak_kw,
    avg(power_kw) / 3600 AS capacity_factor, avg(wind_speed_ms) AS mean_wind_ms"""


def union_datasets_sql(template: str, with_weather: bool = True) -> str:
    """Render the query template for each dataset and union the results, adding a ``dataset`` column."""
    return " UNION ALL ".join(
        f"SELECT '{dataset['name']}' AS dataset, * FROM ({template.format(**dataset)})"
        for dataset in _DATASETS
        if with_weather or dataset["name"] != "weather"
    )


def deduplicated_feed_sql(name: str, condition: str = "true") -> str:
    """Build a query for the first ingested row matching ``condition`` per series and timestamp, with NaN as null."""
    nan_to_null_sql = ", ".join(
        f"if(isnan({measure}), NULL, {measure}) AS {measure}"
        for measure in MEASURES[name]
    )
    return f"""(
        SELECT * REPLACE ({nan_to_null_sql})
        FROM {name}_raw
        WHERE {KEYS[name]} IS NOT NULL AND ts IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {KEYS[name]}, ts ORDER BY ingest_seq) = 1)"""


def monthly_rollup_sql(hourly_table: str) -> str:
    return f"""
        SELECT source_id, date_trunc('month', day)::DATE AS month, count(*) AS days,
               sum(total_kwh) AS total_kwh, avg(mean_kw) AS mean_kw, max(peak_kw) AS peak_kw
        FROM (SELECT source_id, ts::DATE AS day, {LOAD_STATISTICS} FROM {hourly_table} GROUP BY ALL)
        GROUP BY ALL"""


def season(time_col: str) -> str:
    return f"""
        CASE WHEN month({time_col}) IN (3, 4, 5) THEN 'spring' WHEN month({time_col}) IN (6, 7, 8) THEN 'summer'
             WHEN month({time_col}) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END"""


def correlation_sql(x: str, y: str, condition: str = "true") -> str:
    """Build SQL for Pearson's r over non-null pairs; null if either column is constant within float tolerance."""
    pair_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL AND {condition})"
    has_variance = " AND ".join(
        f"max({col}) {pair_filter} - min({col}) {pair_filter} > 1e-12" for col in (x, y)
    )
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) {pair_filter} END"
