"""Coverage and duplicate-name checks for the register of meters and turbines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import epoch_hour
from meterflow.functions.text import name_key
from meterflow.operators.series import run_per_series


def compute_source_coverage(sources: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the time range, ``value`` range and hourly coverage of every registered source."""
    stats_df = readings.groupBy("source_id").agg(
        F.count("*").alias("hourly_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    expected_hours = epoch_hour("last_ts") - epoch_hour("first_ts") + 1
    return (
        sources.select("source_id", "source_name", "source_domain", "provider")
        .join(stats_df, "source_id", "left")
        .fillna(0, ["hourly_rows"])
        .withColumn("coverage_pct", 100 * F.col("hourly_rows") / expected_hours)
    )


def count_duplicate_names(sources: DataFrame) -> DataFrame:
    """Return each source's normalised name and the number of sources that share it."""
    names_df = sources.select("source_id", name_key("source_name").alias("name_key"))
    aggs = {"sources_with_key": F.count("*")}
    return run_per_series(
        names_df, lambda df, layout: layout.with_totals(df, aggs), "name_key"
    )
