import re
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.functions.clock import Period
from meterflow.plans import consumption
from meterflow.session import session_settings
from meterflow.sources.chunks import ChunkedTable
from meterflow.sources.files import write_parquet
from meterflow.sources.schemas import CONSUMPTION
from meterflow.sources.workspace import Workspace
from tests.support import (
    collect_column,
    list_data_files,
    hourly_rows,
    get_physical_plan,
    table,
)

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
LOAD_COLUMN = "active_power_kwh"


@pytest.fixture
def facts(spark, tmp_path) -> ChunkedTable:
    """Return a fact table with two hourly readings in January and two in February."""
    facts = Workspace(spark, tmp_path).store.facts(CONSUMPTION)
    facts.replace_all(
        table(
            spark, "consumption_hourly", hourly_rows({-2: 1.0, -1: 2.0, 0: 3.0, 1: 4.0})
        )
    )
    return facts


def simulate_crash_during_swap(facts: ChunkedTable, monkeypatch) -> None:
    """Interrupt a rewrite that doubles January's loads, after the old rows are deleted but before they are replaced."""

    def truncate_january_and_fail(self, *_):
        write_parquet(
            table(self.spark, "consumption_hourly", []), f"{self.path}/chunk={JANUARY}"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChunkedTable, "_swap_in", truncate_january_and_fail)
        facts.rewrite_chunks(
            [JANUARY], lambda df: df.withColumn(LOAD_COLUMN, 2 * F.col(LOAD_COLUMN))
        )


def test_next_rewrite_recovers_interrupted_rewrite_exactly_once(facts, monkeypatch):
    simulate_crash_during_swap(facts, monkeypatch)
    for _ in range(2):
        facts.rewrite_chunks(
            [JANUARY], lambda df: df.withColumn(LOAD_COLUMN, F.col(LOAD_COLUMN) + 10)
        )
    assert collect_column(facts.read(), LOAD_COLUMN) == [22, 24, 3, 4]


def test_full_load_discards_interrupted_rewrite(spark, facts, monkeypatch):
    simulate_crash_during_swap(facts, monkeypatch)
    facts.replace_all(table(spark, "consumption_hourly", hourly_rows([9.0])))
    facts.recover()
    assert collect_column(facts.read(), LOAD_COLUMN) == [9]


def test_swap_does_not_coalesce_staged_files_into_single_sort_task(
    spark, facts, task_rows
):
    task_rows(400)
    df = table(
        spark,
        "consumption_hourly",
        [row for meter_id in range(800) for row in hourly_rows([1.0], meter_id)],
    )
    with session_settings(
        spark,
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        facts.rewrite_chunks([FEBRUARY], lambda _: df)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in list_data_files(f"{facts.path}/chunk={FEBRUARY}")
    ]
    assert sum(row_counts) == 800 and max(row_counts) <= 400


def test_replace_chunks_clears_chunk_with_no_new_rows(spark, facts):
    facts.replace_chunks(
        [JANUARY, FEBRUARY], table(spark, "consumption_hourly", hourly_rows([9.0]))
    )
    assert collect_column(facts.read(), LOAD_COLUMN) == [9]


def test_read_range_prunes_partitions(facts):
    january_df = facts.read_range(
        datetime(2025, 1, 31, 23, tzinfo=UTC), datetime(2025, 2, 1, tzinfo=UTC)
    )
    assert collect_column(january_df, LOAD_COLUMN) == [2]
    assert (
        "<= 2025-01-31)]"
        in get_physical_plan(january_df).partition("PartitionFilters")[2]
    )


def test_job_prunes_store_partitions_outside_period(spark, facts, tmp_path):
    profile_df = consumption.load_profile(
        spark, f"{tmp_path}/store", Period(FEBRUARY, FEBRUARY)
    )
    assert collect_column(profile_df, "weekend_kw", "hour") == [3, 4]
    assert re.search(
        r"PartitionFilters: .*chunk#\d+ = 2025-02-01", get_physical_plan(profile_df)
    )
