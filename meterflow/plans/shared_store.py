"""Jobs that run every load type against one shared store and keep its rollups in sync with its fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators.frames import prepend_labels, union_all
from meterflow.plans import ingest, loading
from meterflow.plans.audit import AUDIT_SCHEMA, LOAD_AUDIT, SUCCESS
from meterflow.plans.loading import (
    DAILY_CONSUMPTION,
    DAILY_GENERATION,
    MONTHLY_CONSUMPTION,
    StoredRollup,
    months_of,
)
from meterflow.plans.store import open_store
from meterflow.session import concurrent_map
from meterflow.sources.tables import OutputTables, Tables
from meterflow.sources.workspace import Workspace
from meterflow.streaming import jobs as streaming

# Load jobs in execution order, keyed by their job name in the audit table.
LOADS = {
    "incremental": loading.incremental_load,
    "stream": streaming.stream_ingest_consumption,
    "upsert": loading.upsert_load_audit,
    "csv": ingest.ingest_meter_csv,
}

STORE_REPORTS = "store_reports"
_TURNS = "load_turns"


def refresh_rollups(store: OutputTables) -> None:
    """Refresh the daily rollups for months whose facts have changed, then cascade to the monthly rollup."""

    def refresh_daily_rollup(rollup: StoredRollup) -> None:
        rollup.table(store).follow(store.facts(rollup.dataset), rollup.compute)

    concurrent_map(
        store.spark, refresh_daily_rollup, (DAILY_CONSUMPTION, DAILY_GENERATION)
    )
    MONTHLY_CONSUMPTION.table(store).follow(DAILY_CONSUMPTION.table(store), months_of)


def monthly_report(store: OutputTables) -> DataFrame:
    """Return monthly hour counts, day counts and energy per meter and turbine from the stored rollups."""
    consumption = prepend_labels(
        MONTHLY_CONSUMPTION.table(store).read(), dataset="consumption"
    )
    return consumption.unionByName(
        prepend_labels(
            months_of(DAILY_GENERATION.table(store).read()), dataset="generation"
        )
    )


def run_load_cycle(inputs: Tables, workspace: Workspace) -> DataFrame:
    """Run the loads in order, refreshing the rollups and publishing a report after each, and return the reports.

    Steps are numbered consecutively across cycles (``turn``) and are complete once their report is written. An
    interrupted cycle resumes at the first step without a report, skipping its load if already audited as successful.
    """
    spark, store = workspace.spark, workspace.store
    open_store(inputs, workspace)
    num_completed = len(store.parts(STORE_REPORTS, "turn"))
    steps = dict(enumerate(LOADS, num_completed - num_completed % len(LOADS)))
    for step, job in steps.items():
        if step < num_completed:
            continue
        if str(step) not in store.parts(_TURNS, "turn"):
            store.replace_part(
                _TURNS,
                spark.sql(
                    f"SELECT {_count_successful_runs(store, job)} AS earlier_loads"
                ),
                "turn",
                step,
            )
        (prior_run_count,) = store.read_part(_TURNS, "turn", step).first()
        if _count_successful_runs(store, job) == prior_run_count:
            LOADS[job](spark, inputs.folder, workspace.root)
        refresh_rollups(store)
        store.replace_part(
            STORE_REPORTS, prepend_labels(monthly_report(store), job=job), "turn", step
        )
    return union_all(store.read_part(STORE_REPORTS, "turn", step) for step in steps)


def shared_store_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the incremental, streaming, upsert and CSV loads on one store and return the monthly report after each."""
    return run_load_cycle(Tables(spark, data_dir), Workspace(spark, out_dir))


def load_audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the four loads on one store and return the latest audit row for each job and dataset."""
    workspace = Workspace(spark, out_dir)
    run_load_cycle(Tables(spark, data_dir), workspace)
    recency_rank = F.row_number().over(
        Window.partitionBy("job", "dataset").orderBy(F.desc("started_at"))
    )
    audit = workspace.store.read(LOAD_AUDIT).filter(F.col("job").isin(*LOADS))
    return (
        audit.withColumn("age", recency_rank)
        .filter("age = 1")
        .select(*AUDIT_SCHEMA.names)
    )


def _count_successful_runs(store: OutputTables, job: str) -> int:
    """Count the runs of a job in which every dataset succeeded."""
    if job not in store.parts(LOAD_AUDIT, "job"):
        return 0
    runs = store.read_part(LOAD_AUDIT, "job", job).groupBy("run_id")
    return (
        runs.agg(F.every(F.col("status") == SUCCESS).alias("whole"))
        .filter("whole")
        .count()
    )
