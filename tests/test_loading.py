import re
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from meterflow.plans import ingest, loading, loading_sql
from meterflow.sources.chunks import ChunkedTable
from meterflow.sources.workspace import Workspace
from tests.support import (
    START,
    add_file,
    assert_same_rows,
    ts_at,
    delivered,
    hourly_rows,
    run_sql,
    stop,
    table,
)

LOAD_COLUMN = "active_power_kwh"


@pytest.fixture
def inputs(tmp_path):
    """Create inputs where meter 1's stored rows overlap its feed by one hour, meter 2 is unregistered and there is no weather feed."""
    input_dir = tmp_path / "in"
    add_file(input_dir, "data_source", [{"source_id": 1}])
    add_file(
        input_dir,
        "consumption_hourly",
        [row | {"voltage_v": 230.0} for row in hourly_rows({-1: 7.0, 0: 8.0})],
    )
    add_file(
        input_dir,
        "consumption_raw",
        delivered(hourly_rows([1.0, 2.0, 3.0]) + hourly_rows([5.0], source_id=2)),
    )
    watermarks = [
        {"source_id": 1, "last_loaded_ts": START},
        {"source_id": 9, "updated_at": START},
    ]
    add_file(input_dir, "ingest_watermark", watermarks)
    for table_name in (
        "generation_raw",
        "generation_hourly",
        "weather_hourly",
        "station",
    ):
        add_file(input_dir, table_name, [])
    return input_dir


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, tmp_path / "out")


def test_upsert_recovers_from_interrupted_swap(spark, inputs, workspace, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChunkedTable, "_swap_in", stop)
        loading.upsert_consumption(spark, inputs, workspace.root)
    assert_same_rows(
        loading.upsert_consumption(spark, inputs, workspace.root),
        loading.upsert_consumption(spark, inputs),
    )


def test_later_runs_preserve_previously_loaded_and_quarantined_rows(
    spark, inputs, workspace, tmp_path
):
    second_batch_dir = tmp_path / "later"
    add_file(second_batch_dir, "data_source", [{"source_id": 1}])
    add_file(second_batch_dir, "generation_raw", [])
    add_file(
        second_batch_dir, "consumption_raw", delivered(hourly_rows([6.0], source_id=3))
    )
    for batch_index, input_dir in enumerate((inputs, second_batch_dir)):
        lines = [
            f"2025-06-01 0{batch_index}:00:00,1,1,,,,,,",
            f"made-up junk {batch_index}",
        ]
        rows = [
            {"line_id": i, "file_name": input_dir.name, "line_text": line}
            for i, line in enumerate(lines)
        ]
        add_file(input_dir, "meter_csv_lines", rows)
        for job in (
            loading.incremental_load,
            ingest.ingest_meter_csv,
            loading.upsert_consumption,
        ):
            job(spark, input_dir, workspace.root)
    for table_name in (
        "consumption_invalid",
        "consumption_rejected",
        "meter_csv_readings",
        "meter_csv_quarantine",
    ):
        assert workspace.store.read(table_name).count() == 2


def test_audit_counts_match_reference_sql(spark, odd_dir):
    audit_df = loading.upsert_load_audit(spark, odd_dir).drop(
        "run_id", "started_at", "ended_at"
    )
    assert_same_rows(audit_df, run_sql(odd_dir, loading_sql.MERGE_COUNTS))
