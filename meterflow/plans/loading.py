"""Upserts, incremental loads and rollup refreshes for a populated store.

When rerun with the same ``out_dir``, each job resumes from the existing tables. With a new ``out_dir``,
it starts from the input tables, which are never modified.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import Grain, timestamp_literal
from meterflow.operators import loading, rollups
from meterflow.operators.cleaning import CleaningRules, FeedCleaner
from meterflow.operators.frames import prepend_labels, union_all
from meterflow.operators.loading import DAILY_REFRESH, MONTHLY_REFRESH, RefreshPolicy
from meterflow.plans.audit import Load, audit_rows, audited_loads
from meterflow.plans.cleaning import DEFAULT_RULES
from meterflow.plans.store import stored_facts
from meterflow.session import concurrent_map, run_concurrently
from meterflow.sources.chunks import ChunkedTable
from meterflow.sources.files import (
    frees_scratch,
    create_literal_df,
    materialize,
    scratch_scope,
)
from meterflow.sources.schemas import (
    CONSUMPTION,
    DATASETS,
    GENERATION,
    METERED_DATASETS,
    Dataset,
)
from meterflow.sources.tables import OutputTables, Tables
from meterflow.sources.workspace import Workspace

MARK_HISTORY = "ingest_watermark_history"


def merge_feeds(
    inputs: Tables,
    workspace: Workspace,
    datasets: Sequence[Dataset],
    rules: CleaningRules,
) -> DataFrame:
    """Clean the feeds, upsert them into the affected monthly partitions, and return their audit rows.

    Rows from unregistered series are quarantined in ``<dataset>_rejected``. A failed feed does not stop
    the others: it is audited as ``failed``, then its error is raised.
    """
    spark = workspace.spark
    is_registered = F.col("registered").isNotNull()

    def merge_feed(load: Load) -> None:
        dataset = load.dataset
        with load.attempt(), scratch_scope(spark):
            registered_keys = inputs.read(dataset.register).select(
                dataset.key, F.lit(True).alias("registered")
            )
            cleaned = FeedCleaner(inputs.raw(dataset), dataset, rules).hourly()
            incoming, _ = run_concurrently(
                spark,
                lambda: materialize(cleaned.join(registered_keys, dataset.key, "left")),
                lambda: stored_facts(inputs, workspace, dataset),
            )
            counts, *_ = run_concurrently(
                spark,
                incoming.agg(F.count("*"), F.count_if(~is_registered)).first,
                lambda: load.merge(incoming.filter(is_registered)),
                lambda: load.set_aside(
                    f"{dataset.name}_rejected",
                    incoming.filter(~is_registered).drop("registered"),
                ),
            )
            load.count_merged(*counts)

    with audited_loads(workspace.store, "upsert", datasets) as loads:
        concurrent_map(spark, merge_feed, loads)
    return audit_rows(workspace.store, loads)


def upsert_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the cleaned meter feed into the fact table and return every row with its merge outcome."""
    workspace = Workspace(spark, out_dir)
    merge_feeds(Tables(spark, data_dir), workspace, [CONSUMPTION], rules)
    return loading.with_outcome(workspace.store.facts(CONSUMPTION).read())


def upsert_load_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert all three cleaned feeds into the store and return the audit rows for this run."""
    return merge_feeds(
        Tables(spark, data_dir), Workspace(spark, out_dir), DATASETS, rules
    ).drop("job", "rows_skipped")


@frees_scratch
def incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load meter and turbine readings newer than their source's watermark, then advance the watermarks.

    Each load writes its rows, merges them into the fact tables if those are populated, and writes its watermarks
    last. Rows and watermarks are partitioned by load number. Retries are idempotent: an interrupted load reuses
    its number and overwrites its own partitions, so no rows are lost or duplicated. The store's
    ``ingest_watermark`` table is a copy of the latest watermarks.
    """
    inputs = Tables(spark, data_dir)
    store = Workspace(spark, out_dir).store

    def load_feed(load: Load, watermarks: DataFrame) -> DataFrame:
        dataset = load.dataset
        write_partition = partial(store.replace_part, column="load", value=load.number)
        checked = loading.check_against_marks(
            inputs.raw(dataset), dataset, inputs.read(dataset.register), watermarks
        )
        invalid = checked.filter("reason IS NOT NULL").drop("old_mark", "is_new")
        loaded, counts, _ = run_concurrently(
            spark,
            lambda: write_partition(
                f"{dataset.name}_loaded", loading.new_readings(checked, dataset)
            ),
            checked.agg(F.count("*"), F.count("reason")).first,
            lambda: load.set_aside(f"{dataset.name}_invalid", invalid),
        )
        if load.facts.is_loaded():
            load.merge(loaded)
        load.count_merged(*counts)
        summary = write_partition(
            f"{dataset.name}_load_summary",
            loading.load_summary(checked, loaded, dataset),
        )
        return prepend_labels(summary, dataset=dataset.name)

    # The two feeds share a watermark table, so they succeed or fail together.
    with audited_loads(store, "incremental", METERED_DATASETS) as (
        meter_load,
        turbine_load,
    ), meter_load.attempt(), turbine_load.attempt():
        previous_number = meter_load.number - 1
        watermarks = (
            store.read_part(MARK_HISTORY, "load", previous_number)
            if previous_number
            else inputs.read("ingest_watermark")
        )
        summary = union_all(
            concurrent_map(
                spark,
                partial(load_feed, watermarks=watermarks),
                (meter_load, turbine_load),
            )
        )
        new_watermarks = loading.advance_marks(watermarks, summary, datetime.now(UTC))
        store.replace(
            "ingest_watermark",
            store.replace_part(MARK_HISTORY, new_watermarks, "load", meter_load.number),
        )
    return summary


@dataclass(frozen=True)
class StoredRollup:
    """A rollup table partitioned by month, and the aggregation that computes it from hourly facts."""

    name: str
    dataset: Dataset
    grain: Grain
    compute: Callable[[DataFrame], DataFrame]

    def table(self, store: OutputTables) -> ChunkedTable:
        schema = self.compute(
            create_literal_df(store.spark, [], self.dataset.hourly_schema)
        ).schema
        return store.chunked(self.name, schema, time=self.grain.value)

    def refresh(
        self, inputs: Tables, store: OutputTables, policy: RefreshPolicy, now: datetime
    ) -> DataFrame:
        """Recompute the buckets due at ``now`` and return the full table with those rows flagged as ``refreshed``.

        Buckets are computed from the store's fact table, which the loads keep current. If it is not populated,
        fall back to the input facts, corrected with the readings received by ``now``.
        """
        table = self.table(store)
        fact_table = store.facts(self.dataset)
        fact_table.recover()
        source = store if fact_table.is_loaded() else inputs
        if not table.is_loaded():
            table.replace_all(materialize(self.compute(source.hourly(self.dataset))))
        refresh_window = policy.due(now)
        if refresh_window is None:
            return table.read().withColumn("refreshed", F.lit(False))

        facts = source.hourly(self.dataset, refresh_window)
        if source is inputs:
            received = inputs.raw(self.dataset).filter(
                refresh_window.contains()
                & (F.col("received_at") <= timestamp_literal(now))
            )
            facts = loading.corrected_facts(facts, received, self.dataset)
        in_window = refresh_window.contains_day(self.grain.value)
        recomputed = self.compute(facts)
        table.rewrite_chunks(
            table.grain.covering(refresh_window),
            lambda df: df.filter(~in_window).unionByName(recomputed),
        )
        return table.read().withColumn("refreshed", in_window)


def months_of(daily: DataFrame) -> DataFrame:
    """Aggregate a stored daily rollup by month."""
    return rollups.monthly_from_daily(
        daily.withColumnRenamed("gen_kwh", "total_kwh"), F.sum("hours").alias("hours")
    )


def _aggregate_daily_consumption(consumption: DataFrame) -> DataFrame:
    return rollups.daily_load(consumption, F.count("*").alias("hours"))


DAILY_CONSUMPTION = StoredRollup(
    "consumption_daily_rollup", CONSUMPTION, Grain.DAY, _aggregate_daily_consumption
)
DAILY_GENERATION = StoredRollup(
    "generation_daily_rollup", GENERATION, Grain.DAY, rollups.daily_generation
)
MONTHLY_CONSUMPTION = StoredRollup(
    "consumption_monthly_rollup",
    CONSUMPTION,
    Grain.MONTH,
    lambda facts: months_of(_aggregate_daily_consumption(facts)),
)


@frees_scratch
def refresh_consumption_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = datetime(2025, 2, 4, 6, tzinfo=UTC),
    policy: RefreshPolicy = DAILY_REFRESH,
) -> DataFrame:
    """Refresh only the recent days of the stored daily consumption rollup."""
    store = Workspace(spark, out_dir).store
    return DAILY_CONSUMPTION.refresh(Tables(spark, data_dir), store, policy, now).drop(
        "hours"
    )


@frees_scratch
def refresh_consumption_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = datetime(2025, 3, 4, 6, tzinfo=UTC),
    policy: RefreshPolicy = MONTHLY_REFRESH,
) -> DataFrame:
    """Refresh only the latest complete month of the stored monthly rollup, using daily aggregates."""
    store = Workspace(spark, out_dir).store
    return MONTHLY_CONSUMPTION.refresh(
        Tables(spark, data_dir), store, policy, now
    ).drop("hours", "days")


@frees_scratch
def refresh_generation_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = datetime(2025, 2, 4, 6, tzinfo=UTC),
    policy: RefreshPolicy = DAILY_REFRESH,
) -> DataFrame:
    """Refresh only the recent days of the stored daily generation rollup."""
    return DAILY_GENERATION.refresh(
        Tables(spark, data_dir), Workspace(spark, out_dir).store, policy, now
    )
