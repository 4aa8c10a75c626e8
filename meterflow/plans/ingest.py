"""Jobs that ingest feeds and meter CSV files into typed raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.stats import nan_to_null, sum_or_zero
from meterflow.operators.feeds import deduplicate_readings, with_rejection_reason
from meterflow.operators.frames import prepend_labels, union_all
from meterflow.plans.audit import Load, audited_loads
from meterflow.session import concurrent_map, run_concurrently
from meterflow.sources import meter_csv
from meterflow.sources.files import (
    frees_scratch,
    materialize,
    read_csv,
    repartition_to_cores,
    write_csv,
    write_parquet,
)
from meterflow.sources.plain_csv import read_plain_feed
from meterflow.sources.schemas import CONSUMPTION, DATASETS, WEATHER, Dataset
from meterflow.sources.tables import OutputTables, Tables
from meterflow.sources.workspace import Workspace

LANDED_FORMATS = (*((dataset, "csv") for dataset in DATASETS), (WEATHER, "parquet"))


def land_raw_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three feeds to ``raw/`` unchanged, then read them back and profile them."""
    inputs = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)

    def land_feed(dataset: Dataset, file_format: str) -> DataFrame:
        path = f"{workspace.root}/raw/{dataset.raw_table}.{file_format}"
        if file_format == "csv":
            write_csv(repartition_to_cores(inputs.raw(dataset)), path)
            landed = read_csv(spark, path, dataset.raw_schema)
        else:
            landed = write_parquet(inputs.raw(dataset), path)
        return prepend_labels(
            _profile_feed(landed, dataset),
            dataset=dataset.name,
            file_format=file_format,
        )

    return union_all(
        concurrent_map(spark, lambda feed_spec: land_feed(*feed_spec), LANDED_FORMATS)
    )


def _profile_feed(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row of metrics that detect loss of rows, precision or text in a file format round trip."""
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in raw.columns))
    nan_count = F.expr(" + ".join(f"int(isnan({name}))" for name in dataset.measures))
    return raw.agg(
        F.count("*").alias("row_count"),
        sum_or_zero(null_count).alias("null_cells"),
        sum_or_zero(nan_count).alias("nan_cells"),
        F.count_distinct("ts").alias("distinct_ts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum(nan_to_null(dataset.main)).alias("value_sum"),
        sum_or_zero(F.length(F.concat_ws("", *dataset.notes))).alias("sky_chars"),
    )


def import_csv_feeds(spark: SparkSession, csv_dir: str, data_dir: str) -> None:
    """Build the batch input directory from plain ``<dataset>_raw.csv`` files or directories.

    Any dimension table missing from ``data_dir`` is populated with the series found in the files.
    """
    inputs = OutputTables(spark, data_dir)

    def import_feed(dataset: Dataset) -> DataFrame:
        feed = read_plain_feed(spark, f"{csv_dir}/{dataset.raw_table}.csv", dataset)
        series_ids = (
            inputs.replace(dataset.raw_table, feed)
            .select(F.col(dataset.key).alias("id"))
            .dropna()
            .distinct()
        )
        return prepend_labels(series_ids, domain=dataset.name).withColumn(
            "name", F.concat_ws(" ", "domain", "id")
        )

    meters, turbines, stations = concurrent_map(spark, import_feed, DATASETS)
    sources = meters.union(
        turbines.join(meters, "id", "left_anti").select(*meters.columns)
    )
    dimension_tables = {
        "data_source": sources.selectExpr(
            "id AS source_id", "name AS source_name", "domain AS source_domain"
        ),
        "station": stations.selectExpr("id AS station_id", "name AS station_name"),
    }
    for name in set(dimension_tables) - set(inputs.names()):
        inputs.replace(name, dimension_tables[name])


@frees_scratch
def ingest_meter_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid meter CSV lines to the typed readings table and quarantine invalid lines.

    Both tables retain rows from earlier runs, and the readings table is returned. If the fact tables are loaded,
    hour-aligned readings from registered meters are merged into them.
    """
    inputs = Tables(spark, data_dir)
    store = Workspace(spark, out_dir).store
    unparsed_text = F.when(F.col("status") != meter_csv.LOADED, F.col("line_text"))
    with audited_loads(store, "csv", [CONSUMPTION]) as (load,), load.attempt():
        classified = materialize(
            _read_classified_lines(inputs).withColumn("line_text", unparsed_text)
        )
        valid_readings = meter_csv.select_valid_readings(classified)
        readings, (line_count, rejected_count), _ = run_concurrently(
            spark,
            lambda: store.append_new("meter_csv_readings", valid_readings),
            classified.agg(
                F.count("*"),
                F.count_if(F.col("status").isin(*meter_csv.REJECT_REASONS)),
            ).first,
            lambda: load.set_aside(
                "meter_csv_quarantine", meter_csv.select_rejected_lines(classified)
            ),
        )
        if load.facts.is_loaded():
            rejected_count += _merge_readings(
                load, valid_readings, inputs.read(CONSUMPTION.register)
            )
        load.count_merged(line_count, rejected_count)
    return readings


def _merge_readings(load: Load, readings: DataFrame, register: DataFrame) -> int:
    """Validate, deduplicate and merge readings, using line order as arrival order; return the rejected row count."""
    feed = readings.withColumns(
        {"ingest_seq": F.col("line_id"), "received_at": F.col("ts")}
    )
    validated = with_rejection_reason(feed, CONSUMPTION, register)
    rejected = validated.filter("reason IS NOT NULL").select(
        *readings.columns, "reason"
    )
    load.set_aside("meter_csv_rejected", rejected)
    load.merge(
        materialize(
            deduplicate_readings(
                validated.filter("reason IS NULL").drop("reason"), CONSUMPTION
            )
        )
    )
    return rejected.count()


def meter_csv_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish per-file counts of loaded lines, skipped lines and rejected lines by reason."""
    classified = _read_classified_lines(Tables(spark, data_dir))
    return Workspace(spark, out_dir).store.replace(
        "meter_csv_audit", meter_csv.build_file_audit(classified)
    )


def _read_classified_lines(inputs: Tables) -> DataFrame:
    return meter_csv.classify_lines(
        repartition_to_cores(inputs.read("meter_csv_lines"))
    )
