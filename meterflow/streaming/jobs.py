"""Streaming jobs that incrementally update store tables from the live feeds.

Each job streams a feed's files and returns its table once all available files are processed. A rerun
with the same ``out_dir`` reads only new files. Unless a job states otherwise, the result is independent
of batch order, batch size and restarts; see :mod:`meterflow.streaming.reading_log`.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.config import PRIMARY_STATION_ID
from meterflow.functions.clock import (
    Grain,
    epoch_hour,
    epoch_hour_to_timestamp,
    is_in_dates,
    utc_date,
)
from meterflow.functions.energy import degree_hours
from meterflow.functions.stats import sum_or_zero
from meterflow.operators import anomalies, rollups
from meterflow.operators.feeds import (
    ALLOWED_LATENESS,
    deduplicate_readings,
    deduplicate_partitioned,
    filter_on_time_hourly_readings,
    with_rejection_reason,
)
from meterflow.operators.frames import broadcast_if_small, prepend_labels
from meterflow.operators.series import run_per_series
from meterflow.operators.weather import join_weather
from meterflow.plans.audit import audited_loads
from meterflow.session import run_concurrently
from meterflow.sources.files import materialize, scratch_scope
from meterflow.sources.schemas import (
    CIRCUITS,
    CONSUMPTION,
    GENERATION,
    LOAD_COLUMN,
    WEATHER,
    Dataset,
)
from meterflow.sources.tables import Tables
from meterflow.sources.workspace import Workspace
from meterflow.streaming.reading_log import ReadingLog, Touched

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of files per feed in a micro-batch; defaults to all available files.
        every: processing-time interval such as ``"6 hours"``; if unset, the query stops after the available data.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def run(
        self,
        stream_df: DataFrame,
        workspace: Workspace,
        job: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the job's checkpoint."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(workspace.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_with_cleanup)
        writer = writer.option(
            "checkpointLocation", f"{workspace.root}/streams/{job}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        writer.start().awaitTermination()


UNTIL_DRAINED = Pace()


class IncrementalTable:
    """A store table in which each batch updates only the affected days or months of each series."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        time: str = "ts",
        grain: Grain = Grain.DAY,
    ) -> None:
        self.stored = workspace.store.chunked(name, schema, time=time, grain=grain)
        self.stored.recover()

    def update(
        self, affected: Touched | Collection[date], updates_df: DataFrame
    ) -> None:
        """Overwrite the affected (series, day) pairs with ``updates_df``, or entire days if given dates."""
        table = self.stored
        if not isinstance(affected, Touched):
            table.rewrite_chunks(affected, lambda _: updates_df)
        elif affected.days:
            table.rewrite_chunks(
                affected.days,
                lambda df: affected.match(df, table, "left_anti").unionByName(
                    updates_df
                ),
            )

    def add_readings(self, readings_df: DataFrame, dataset: Dataset) -> set[date]:
        """Merge readings in one shuffle, keeping the earliest delivery of each. Return the affected days."""
        table = self.stored
        days, row_count = readings_df.agg(
            F.collect_set(table.chunk), F.count("*")
        ).first()
        if days:
            # Deduplicate oversized series first, because their duplicates could skew a task.
            incoming_df = run_per_series(
                readings_df,
                lambda df, series: (
                    df if series.is_whole else deduplicate_readings(df, dataset)
                ),
                dataset.key,
            )
            existing_df = table.read_chunks(days)
            clustered_df = table.clustered(
                existing_df.unionByName(incoming_df),
                days,
                existing_df.count() + row_count,
            )
            self.update(
                days,
                deduplicate_partitioned(
                    clustered_df,
                    dataset,
                    clustered_df.drop(*existing_df.columns).columns,
                ),
            )
        return set(days)


class IncrementalDailyRollup:
    """An incrementally updated daily rollup of a feed, backed by a reading log."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        dataset: Dataset,
        stream_df: DataFrame,
        roll_up: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._log = ReadingLog(workspace, name, dataset, stream_df.schema)
        self._roll_up = roll_up
        self.table = IncrementalTable(workspace, name, roll_up(stream_df).schema, "day")

    def update(self, batch_df: DataFrame, _batch_id: int) -> Touched:
        affected = self._log.record(batch_df)
        self.table.update(affected, self._roll_up(self._log.readings(affected)))
        return affected


def stream_ingest_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Ingest one valid reading per meter and hour, with no lateness limit; quarantine invalid rows with a reason.

    If the fact table is loaded, readings retained after deduplication are also merged into it. A run is audited as one load.
    """
    inputs = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    job = "live_consumption"
    store = workspace.store
    stream_df = inputs.stream(CONSUMPTION, pace.files_per_batch)
    hourly = IncrementalTable(
        workspace, job, deduplicate_readings(stream_df, CONSUMPTION).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = with_rejection_reason(
            batch_df, CONSUMPTION, inputs.read(CONSUMPTION.register)
        )
        invalid_df = checked_df.filter("reason IS NOT NULL").withColumn(
            "job", F.lit("stream")
        )
        counts_df = checked_df.agg(
            F.count("*").alias("rows_read"), F.count("reason").alias("rows_rejected")
        )
        valid_df = checked_df.filter("reason IS NULL").drop("reason")
        existing_days = set(hourly.stored.chunks())
        days, *_ = run_concurrently(
            spark,
            lambda: hourly.add_readings(valid_df, CONSUMPTION),
            lambda: store.replace_part(
                f"{job}_quarantine", invalid_df, "batch", batch_id
            ),
            lambda: store.replace_part(
                f"{job}_batches",
                prepend_labels(counts_df, load=load.id),
                "batch",
                batch_id,
            ),
        )
        if load.facts.is_loaded():
            # Days first written by this batch contain only its deduplicated readings.
            updates_df = hourly.stored.read_chunks(days - existing_days)
            if overlap_days := sorted(days & existing_days):
                incoming_df = valid_df.filter(is_in_dates(utc_date(), overlap_days))
                stored_df = hourly.stored.read_chunks(overlap_days)
                retained_df = stored_df.join(
                    incoming_df, ["source_id", "ts", "ingest_seq"], "left_semi"
                )
                updates_df = updates_df.unionByName(materialize(retained_df))
            load.merge(updates_df)

    with audited_loads(store, "stream", [CONSUMPTION]) as (load,), load.attempt():
        pace.run(stream_df, workspace, job, process_batch)
        totals = (0, 0)
        if store.has(f"{job}_batches"):
            batch_counts_df = store.read(f"{job}_batches").filter(
                F.col("load") == load.id
            )
            totals = batch_counts_df.agg(
                sum_or_zero("rows_read"), sum_or_zero("rows_rejected")
            ).first()
        load.count_merged(*totals)
    return hourly.stored.read()


def stream_consumption_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Maintain daily load and circuit totals per meter, accepting readings up to three days late."""
    workspace = Workspace(spark, out_dir)
    job = "live_consumption_daily"
    stream_df = _read_on_time_stream(
        Tables(spark, data_dir), CONSUMPTION, [LOAD_COLUMN, *CIRCUITS.values()], pace
    )
    daily = IncrementalDailyRollup(
        workspace, job, CONSUMPTION, stream_df, rollups.daily_load_by_circuit
    )
    pace.run(stream_df, workspace, job, daily.update)
    return daily.table.stored.read()


def stream_consumption_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Maintain a daily load rollup and recompute the affected months from it."""
    workspace = Workspace(spark, out_dir)
    job = "live_consumption_monthly"
    stream_df = _read_on_time_stream(
        Tables(spark, data_dir), CONSUMPTION, [LOAD_COLUMN], pace
    )
    daily = IncrementalDailyRollup(
        workspace, f"{job}_days", CONSUMPTION, stream_df, rollups.daily_load
    )
    daily_table = daily.table.stored
    monthly = IncrementalTable(
        workspace,
        job,
        rollups.monthly_from_daily(daily_table.read_chunks([])).schema,
        "month",
        Grain.MONTH,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_months = daily.update(batch_df, batch_id).months()
        daily_df = daily_table.read_chunks(
            day
            for day in daily_table.chunks()
            if Grain.MONTH.floor(day) in affected_months.days
        )
        daily_df = affected_months.match(
            daily_df.withColumn("month", F.col("day")), monthly.stored
        )
        monthly.update(
            affected_months, rollups.monthly_from_daily(daily_df.drop("month"))
        )

    pace.run(stream_df, workspace, job, process_batch)
    return monthly.stored.read()


def stream_generation_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Maintain daily output and capacity factor per turbine, accepting readings up to three days late."""
    workspace = Workspace(spark, out_dir)
    job = "live_generation_daily"
    stream_df = _read_on_time_stream(
        Tables(spark, data_dir), GENERATION, ["power_kw", "wind_speed_ms"], pace
    )
    daily = IncrementalDailyRollup(
        workspace, job, GENERATION, stream_df, rollups.daily_generation
    )
    pace.run(stream_df, workspace, job, daily.update)
    return daily.table.stored.read()


def stream_anomaly_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Maintain anomaly alerts for the live meter feed, scored against each meter's historical baseline.

    The baseline is computed on the first run and persisted, so restarts do not change alerts. An
    alert is retracted if an earlier delivery of the same reading arrives and is not anomalous.
    """
    inputs = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    job = "live_alerts"
    if not workspace.store.has(f"{job}_baseline"):
        history_df = anomalies.load_readings(inputs.hourly(CONSUMPTION))
        workspace.store.replace(f"{job}_baseline", anomalies.usual_load(history_df))
    baseline_df = workspace.store.read(f"{job}_baseline")
    stream_df = _read_on_time_stream(inputs, CONSUMPTION, [LOAD_COLUMN], pace)
    reading_log = ReadingLog(workspace, job, CONSUMPTION, stream_df.schema)

    def detect_anomalies(readings_df: DataFrame) -> DataFrame:
        return anomalies.alerts_against(
            anomalies.load_readings(readings_df), baseline_df
        )

    alerts = IncrementalTable(
        workspace, job, detect_anomalies(reading_log.whole_days([])).schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        reading_log.record(batch_df)
        # A reading also affects alerts for adjacent hours, which may cross a day boundary.
        adjacent_hours = F.explode(
            F.array(
                *(
                    epoch_hour_to_timestamp(epoch_hour() + offset)
                    for offset in (-1, 0, 1)
                )
            )
        )
        affected = Touched.by(batch_df.withColumn("ts", adjacent_hours))
        alerts_df = detect_anomalies(
            reading_log.readings(affected.with_adjacent_days())
        )
        alerts.update(affected, affected.match(alerts_df, alerts.stored))

    pace.run(stream_df, workspace, job, process_batch)
    return alerts.stored.read()


def stream_consumption_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Incrementally join the hourly meter and temperature streams, regardless of which side arrives first."""
    inputs = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    job = "live_consumption_weather"
    meter_df = _read_on_time_stream(inputs, CONSUMPTION, [LOAD_COLUMN], pace)
    weather_df = _read_on_time_stream(inputs, WEATHER, ["tavg_c"], pace).filter(
        F.col("station_id") == PRIMARY_STATION_ID
    )
    meter_log = ReadingLog(workspace, job, CONSUMPTION, meter_df.schema)
    weather_log = ReadingLog(workspace, job, WEATHER, weather_df.schema)

    def with_weather(readings_df: DataFrame, days: Collection[date]) -> DataFrame:
        loads_df = readings_df.select("source_id", "ts", LOAD_COLUMN)
        return join_weather(
            loads_df, weather_log.whole_days(days), how="inner"
        ).withColumns(degree_hours(unknown=0.0))

    joined_table = IncrementalTable(
        workspace, job, with_weather(meter_log.whole_days([]), []).schema
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        readings_df, reports_df = (
            batch_df.filter(F.col(key).isNotNull())
            for key in ("source_id", "station_id")
        )
        _, affected_weather = run_concurrently(
            spark,
            lambda: meter_log.record(readings_df),
            lambda: weather_log.record(reports_df),
        )
        # A weather report affects every meter that already has a reading for that hour.
        report_hours_df = broadcast_if_small(reports_df.select("ts").distinct())
        matched_df = meter_log.table.read_chunks(affected_weather.days).join(
            report_hours_df, "ts", "left_semi"
        )
        affected = Touched.by(
            readings_df.select("source_id", "ts").union(
                matched_df.select("source_id", "ts")
            )
        )
        joined_table.update(
            affected, with_weather(meter_log.readings(affected), affected.days)
        )

    # Union both feeds into one query so that the joined table has a single writer.
    pace.run(
        meter_df.unionByName(weather_df, allowMissingColumns=True),
        workspace,
        job,
        process_batch,
    )
    return joined_table.stored.read()


def stream_settled_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = UNTIL_DRAINED,
) -> DataFrame:
    """Append each meter's daily load once, after late readings can no longer change it.

    Intended for consumers such as billing that cannot handle corrections. A day is settled once it is entirely behind
    the watermark, which trails the latest reading by three days. If files are processed in arrival order, no on-time
    reading falls behind it. Any that does is written to ``settled_consumption_daily_late`` and logged as a warning.
    """
    workspace = Workspace(spark, out_dir)
    job = "settled_consumption_daily"
    store = workspace.store
    stream_df = _read_on_time_stream(
        Tables(spark, data_dir), CONSUMPTION, [LOAD_COLUMN], pace
    )
    reading_log = ReadingLog(workspace, job, CONSUMPTION, stream_df.schema)

    def roll_up(days: Collection[date]) -> DataFrame:
        per_day = reading_log.whole_days(days).groupBy(
            "source_id", utc_date().alias("day")
        )
        return per_day.agg(F.count("*").alias("hours"), *rollups.load_statistics())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark = (
            store.read_part(f"{job}_watermark", "batch", batch_id - 1).first()[0]
            if batch_id
            else date.min
        )
        cutoff = F.lit(prev_watermark.isoformat()).cast("date")
        late_df = store.replace_part(
            f"{job}_late", batch_df.filter(utc_date() < cutoff), "batch", batch_id
        )
        if late_count := late_df.count():
            logger.warning(
                "%d readings came after their day was settled; they are in %s_late",
                late_count,
                job,
            )
        reading_log.record(batch_df.filter(utc_date() >= cutoff))

        first_open_day = F.greatest(
            F.max(utc_date()) - ALLOWED_LATENESS.days, cutoff
        ).alias("first_open_day")
        (watermark,) = store.replace_part(
            f"{job}_watermark", batch_df.agg(first_open_day), "batch", batch_id
        ).first()
        settled_days = [
            day
            for day in reading_log.table.chunks()
            if prev_watermark <= day < watermark
        ]
        store.replace_part(job, roll_up(settled_days), "batch", batch_id)

    pace.run(stream_df, workspace, job, process_batch)
    return store.read(job).drop("batch") if store.has(job) else roll_up([])


def _read_on_time_stream(
    inputs: Tables, dataset: Dataset, measures: Sequence[str], pace: Pace
) -> DataFrame:
    """Stream a feed's on-time, hour-aligned readings, selecting only the requested measures."""
    stream_df = filter_on_time_hourly_readings(
        inputs.stream(dataset, pace.files_per_batch), dataset, ALLOWED_LATENESS
    )
    return stream_df.select(dataset.key, "ts", "ingest_seq", *measures)
