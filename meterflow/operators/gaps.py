"""Fill short gaps in hourly series and list the gaps that remain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import epoch_hour, epoch_hour_to_timestamp
from meterflow.operators.series import SeriesLayout
from meterflow.sources.schemas import Dataset

# The values of the completeness column.
OBSERVED = 1.0
FILLED = 0.5
UNAVAILABLE = 0.0


def fill_gaps(
    hourly: DataFrame, dataset: Dataset, max_hours: int = 3, strict: bool = False
) -> DataFrame:
    """Interpolate missing hours and drop rows whose main value is still null.

    Each measure is linearly interpolated, independently, between its nearest non-null values.
    A gap longer than ``max_hours`` has its first ``max_hours`` filled, or none if ``strict``.

    No full grid is built. One window finds each reading's neighbours, then the reading is exploded into
    the few missing hours after it, so cost scales with readings rather than series times hours. The window
    spans a whole series: the input must be limited to a period and have at most one row per series and hour.
    """
    window = Window.partitionBy(dataset.key).orderBy("ts")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_hours = hourly.withColumn("_hour", epoch_hour()).withColumns(
        {
            f"{name}_hour": F.expr(f"nvl2({name}, _hour, NULL)")
            for name in dataset.measures
        }
    )
    fill_columns = [
        *dataset.measures,
        *(f"{name}_hour" for name in dataset.measures),
        *dataset.labels,
    ]
    with_neighbours = with_hours.withColumns(
        {
            f"{name}_before": F.expr(f"last({name}) IGNORE NULLS").over(
                cumulative_window
            )
            for name in fill_columns
        }
        | {
            f"{name}_after": F.expr(f"lead({name}) IGNORE NULLS").over(window)
            for name in fill_columns
        }
        | {
            "_absent": F.coalesce(
                F.lead("_hour").over(window) - F.col("_hour") - 1, F.lit(0)
            )
        }
    )
    hour_offset = F.explode(F.sequence(F.lit(0), F.least("_absent", F.lit(max_hours))))
    exploded = with_neighbours.withColumn("_step", hour_offset).withColumn(
        "_hour", F.col("_hour") + F.col("_step")
    )

    is_reading = F.col("_step") == 0
    filled = exploded.select(
        dataset.key,
        epoch_hour_to_timestamp(F.col("_hour")).alias("ts"),
        *(
            _interpolate(name, max_hours, strict).alias(name)
            for name in dataset.measures
        ),
        F.when(is_reading & F.col(dataset.main).isNotNull(), OBSERVED)
        .otherwise(FILLED)
        .alias("completeness"),
        *(F.when(is_reading, F.col(name)).alias(name) for name in dataset.notes),
        *(
            F.coalesce(f"{name}_before", f"{name}_after").alias(name)
            for name in dataset.labels
        ),
    )
    return filled.filter(F.col(dataset.main).isNotNull())


def _interpolate(name: str, max_hours: int, strict: bool) -> Column:
    """Linearly interpolate a measure at ``_hour`` between its last and next non-null values."""
    elapsed = f"(_hour - {name}_hour_before)"
    span = f"({name}_hour_after - {name}_hour_before)"
    missing = f"{span} - 1" if strict else elapsed
    return F.expr(f"""
        CASE
            WHEN {elapsed} = 0 THEN {name}_before
            WHEN {missing} <= {max_hours} THEN {name}_before + ({name}_after - {name}_before) * {elapsed} / {span}
        END""")


def list_gaps(readings: DataFrame, series: SeriesLayout) -> DataFrame:
    """Return the inclusive ranges of missing hours between consecutive rows of each series."""
    hour = epoch_hour()
    prev_hour = epoch_hour("previous")
    with_previous = series.with_neighbours(
        readings,
        lambda df, window: df.withColumn("previous", F.lag("ts").over(window)),
        behind=1,
    )
    return with_previous.filter(hour - prev_hour > 1).select(
        *series.keys,
        epoch_hour_to_timestamp(prev_hour + 1).alias("gap_start"),
        epoch_hour_to_timestamp(hour - 1).alias("gap_end"),
        (hour - prev_hour - 1).alias("missing_hours"),
    )
