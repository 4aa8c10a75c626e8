"""Definitions of the three datasets and the schemas of all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_struct_type(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """A group of time series that share a schema.

    Attributes:
        key: the column that identifies a series.
        register: the dimension table that lists the known series.
        measures: numeric columns. The first is the main measure, which is used for spike
            and gap detection.
        notes: string columns that apply to a single reading.
        labels: string columns whose values apply until they change, and are therefore forward-filled across gaps.
    """

    name: str
    key: str
    register: str
    measures: tuple[str, ...]
    notes: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def main(self) -> str:
        return self.measures[0]

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def hourly_table(self) -> str:
        return f"{self.name}_hourly"

    @property
    def raw_schema(self) -> StructType:
        """Schema of the raw feed. Rows with the same ``ingest_seq`` are duplicates of one delivery."""
        return build_struct_type(
            ingest_seq=BIGINT,
            received_at=TIMESTAMP,
            ts=TIMESTAMP,
            **{self.key: BIGINT},
            **dict.fromkeys(self.measures, DOUBLE),
            **dict.fromkeys(self.notes + self.labels, STRING),
        )

    @property
    def hourly_schema(self) -> StructType:
        """Schema of the cleaned fact table, which has at most one row per series and whole hour, and no NaN."""
        return build_struct_type(
            **{self.key: BIGINT},
            ts=TIMESTAMP,
            **dict.fromkeys(self.measures, DOUBLE),
            completeness=DOUBLE,
            **dict.fromkeys(self.notes + self.labels, STRING),
        )


# Columns for a household's sub-metered circuits, keyed by report label.
CIRCUITS = {
    "Kitchen": "sub_kitchen_kwh",
    "Laundry": "sub_laundry_kwh",
    "Climate": "sub_climate_kwh",
}

CONSUMPTION = Dataset(
    name="consumption",
    key="source_id",
    register="data_source",
    measures=(
        "active_power_kwh",
        "reactive_power_kvarh",
        "voltage_v",
        "intensity_a",
        *CIRCUITS.values(),
    ),
)
GENERATION = Dataset(
    name="generation",
    key="source_id",
    register="data_source",
    measures=("power_kw", "theoretical_power_kw", "wind_speed_ms", "wind_dir_deg"),
)
WEATHER = Dataset(
    name="weather",
    key="station_id",
    register="station",
    measures=("tavg_c", "tmax_c", "tmin_c", "wind_speed_ms", "precip_mm"),
    notes=("sky_cond",),
    labels=("source_station",),
)
DATASETS = (CONSUMPTION, GENERATION, WEATHER)
METERED_DATASETS = (CONSUMPTION, GENERATION)
DIMENSION_TABLES = ("data_source", "station")

# Energy consumed in one hour, which equals that hour's mean load in kW.
LOAD_COLUMN = CONSUMPTION.main

SCHEMAS = {
    **{dataset.raw_table: dataset.raw_schema for dataset in DATASETS},
    **{dataset.hourly_table: dataset.hourly_schema for dataset in DATASETS},
    "data_source": build_struct_type(
        source_id=BIGINT,
        source_name=STRING,
        source_domain=STRING,
        provider=STRING,
        license=STRING,
        native_resolution=STRING,
    ),
    "station": build_struct_type(
        station_id=BIGINT,
        station_name=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        country=STRING,
        station_role=STRING,
    ),
    "ingest_watermark": build_struct_type(
        source_id=BIGINT, last_loaded_ts=TIMESTAMP, updated_at=TIMESTAMP
    ),
    "fault_scenarios": build_struct_type(
        scenario_id=BIGINT,
        source_id=BIGINT,
        fault_kind=STRING,
        start_row=INT,
        n_rows=INT,
        factor=DOUBLE,
    ),
    "meter_csv_lines": build_struct_type(
        line_id=BIGINT, file_name=STRING, line_no=INT, line_text=STRING
    ),
}
