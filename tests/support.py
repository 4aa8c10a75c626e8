"""Test helpers for building small input datasets and comparing results."""

from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from meterflow.sources.files import create_literal_df
from meterflow.sources.schemas import SCHEMAS

START = datetime(2025, 2, 1, tzinfo=UTC)
NAN = float("nan")


def ts_at(hours: float, start: datetime = START) -> datetime:
    return start + timedelta(hours=hours)


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the input table's schema, filling omitted columns with nulls."""
    return create_literal_df(spark, rows, SCHEMAS[table_name])


def hourly_rows(
    values,
    source_id: int = 1,
    start: datetime = START,
    measure: str = "active_power_kwh",
) -> list[dict]:
    """Build one row per hour from a list of values or a mapping of hour offsets to values."""
    values_by_hour = values.items() if isinstance(values, dict) else enumerate(values)
    return [
        {"source_id": source_id, "ts": ts_at(hour, start), measure: value}
        for hour, value in values_by_hour
    ]


def delivered(rows: list[dict], first_seq: int = 1) -> list[dict]:
    """Add a sequential `ingest_seq` and a `received_at` one hour after `ts`, unless a row already sets them."""
    return [
        {
            "ingest_seq": seq,
            "received_at": (row.get("ts") or START) + timedelta(hours=1),
        }
        | row
        for seq, row in enumerate(rows, first_seq)
    ]


def add_file(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> None:
    """Add one Parquet file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    # Write to a temporary name and rename atomically so a running stream never reads a partial file.
    pq.write_table(rows, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "**" / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
                )
        return connection.sql(statement).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(data, DataFrame):
        data = data.toArrow()
    return data.to_pandas() if isinstance(data, pa.Table) else data


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries with UTC timestamps, sorted by `sort_columns` if given."""
    collected = df.toArrow()
    return (
        collected.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else collected
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *sort_columns: str) -> list:
    return [row[column] for row in collect_records(df, *(sort_columns or ("ts",)))]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: pd.api.types.is_float_dtype(actual[name])
    )
    actual, expected = (
        pdf.sort_values(sort_columns).reset_index(drop=True)
        for pdf in (actual, expected)
    )
    non_float_columns = [
        name for name in actual.columns if not pd.api.types.is_float_dtype(actual[name])
    ]
    pd.testing.assert_frame_equal(
        actual[non_float_columns],
        expected[non_float_columns],
        check_dtype=False,
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=tolerance
    )


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def read_export(out_dir: Path, name: str) -> pd.DataFrame:
    return pd.concat(
        [
            pd.read_csv(path)
            for path in sorted(list_data_files(out_dir / "exports" / name))
        ]
    )


def read_report(out_dir: Path, name: str) -> pd.DataFrame:
    files = [
        path
        for path in sorted(list_data_files(out_dir / "reports" / name))
        if path.stat().st_size
    ]
    return pd.concat(
        [pd.read_json(path, lines=True, precise_float=True) for path in files]
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def stop(*_args, **_options) -> None:
    """Raise InterruptedError to simulate a job being killed at the patched step."""
    raise InterruptedError("stopped by the test")
