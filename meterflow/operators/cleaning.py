"""Clean a raw feed into hourly facts: deduplicate, remove spikes, align to the hour and fill short gaps."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    HOUR_SECONDS,
    Period,
    epoch_hour,
    epoch_hour_to_timestamp,
    is_whole_hour,
    utc_hour,
)
from meterflow.functions.stats import MAD_TO_SIGMA, robust_z, sum_or_zero
from meterflow.operators.feeds import drop_null_keys, deduplicate_series
from meterflow.operators.frames import union_all
from meterflow.operators.gaps import FILLED, OBSERVED, UNAVAILABLE, fill_gaps
from meterflow.operators.series import SeriesLayout, split_by_size
from meterflow.sources.files import materialize
from meterflow.sources.schemas import Dataset

# Replaces a MAD of zero, so that any deviation in a mostly constant series is a spike.
_MIN_MAD = 1e-9


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for the hourly grid, spike removal and gap filling.

    Attributes:
        period: the date range covered by the hourly grid.
        spike_z: the absolute robust z-score above which a main value is a spike.
        spikes_by_hour: compute the median per hour of day, to avoid removing genuine evening peaks.
        max_gap_hours: the maximum number of hours filled per gap.
        strict: leave a longer gap fully masked instead of filling its first hours.
        own_periods: overrides for ``period``, keyed by dataset name.
    """

    period: Period
    spike_z: float = 6.0
    spikes_by_hour: bool = False
    max_gap_hours: int = 3
    strict: bool = False
    own_periods: Mapping[str, Period] = field(default_factory=dict)


class FeedCleaner:
    """Cleans one feed and reports data quality metrics for it."""

    def __init__(self, raw: DataFrame, dataset: Dataset, rules: CleaningRules) -> None:
        self.dataset = dataset
        self.rules = rules
        self.period = rules.own_periods.get(dataset.name, rules.period)
        self._raw = drop_null_keys(raw, dataset)
        # Keep regular and oversized series separate until the end: a union would discard the
        # partitioning that the regular series reuse for medians and interpolation.
        self._parts = [
            self._score(*part) for part in split_by_size(self._raw, dataset.key)
        ]

    def store_scores(self) -> None:
        """Materialize the deduplicated, scored readings so that subsequent outputs reuse them."""
        self._parts = [materialize(union_all(self._parts))]

    def hourly(self) -> DataFrame:
        """Return the cleaned facts: one row per series and grid hour with an observed or imputed main value."""
        main = self.dataset.main
        despiked = F.when(~self._is_spike, F.col(main))
        aligned = (
            part.filter(self._on_grid).withColumn(main, despiked)
            for part in self._parts
        )
        return union_all(
            fill_gaps(part, self.dataset, self.rules.max_gap_hours, self.rules.strict)
            for part in aligned
        )

    def full_grid(self) -> DataFrame:
        """Return :meth:`hourly` plus a null row with completeness 0 for every masked hour in the period."""
        key, period = self.dataset.key, self.period
        first_hour = int(period.start.timestamp()) // HOUR_SECONDS
        hours = F.explode(
            F.sequence(F.lit(first_hour), F.lit(first_hour + period.hours - 1)).cast(
                "array<bigint>"
            )
        )
        grid = self._raw.select(key).distinct().select(key, hours.alias("hour"))
        aligned = grid.select(
            key, epoch_hour_to_timestamp(F.col("hour")).alias("ts")
        ).join(self.hourly(), [key, "ts"], "left")
        return aligned.fillna(UNAVAILABLE, ["completeness"])

    def spike_limits(self) -> DataFrame:
        """Return the exact median, MAD and spike thresholds for each series with non-null values."""
        max_deviation = self.rules.spike_z * MAD_TO_SIGMA * _usable_mad()
        hour_keys = ["hour"] if self.rules.spikes_by_hour else []
        return (
            union_all(self._parts)
            .filter(F.col(self.dataset.main).isNotNull())
            .groupBy(
                F.col(self.dataset.key).alias("series_id"),
                *hour_keys,
                "median_value",
                "mad"
            )
            .agg(F.count("*").alias("readings"))
            .withColumns(
                {
                    "lower_limit": F.col("median_value") - max_deviation,
                    "upper_limit": F.col("median_value") + max_deviation,
                }
            )
        )

    def spikes(self) -> DataFrame:
        """Return the readings removed as spikes, including off-grid ones, with their median, MAD and z-score."""
        spikes = union_all(self._parts).filter(self._is_spike)
        return spikes.select(
            F.col(self.dataset.key).alias("series_id"),
            "ts",
            F.col(self.dataset.main).alias("value"),
            "median_value",
            _usable_mad().alias("mad"),
            "z",
        )

    def series_counters(self) -> DataFrame:
        """Return per-series counts of the rows dropped, despiked, imputed and masked to produce :meth:`hourly`."""
        key = self.dataset.key
        max_gap = self.rules.max_gap_hours
        is_observed = (
            self._on_grid & ~self._is_spike & F.col(self.dataset.main).isNotNull()
        )
        # Put each excluded row in its own window partition, so that no partition exceeds the grid size.
        window = Window.partitionBy(key, F.when(~is_observed, F.col("ts"))).orderBy(
            "ts"
        )
        gap = F.col("gap")
        filled_hours = F.when(gap <= max_gap, gap).when(
            gap > max_gap, 0 if self.rules.strict else max_gap
        )
        counts = union_all(
            part.withColumn("gap", epoch_hour() - F.lag(epoch_hour()).over(window) - 1)
            .groupBy(key)
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(~self._on_grid).alias("off_grid_rows"),
                F.count_if(self._is_spike).alias("spikes_removed"),
                sum_or_zero(filled_hours).alias("gaps_imputed"),
                (F.count_if(is_observed) + sum_or_zero(filled_hours)).alias(
                    "clean_rows"
                ),
            )
            for part in self._parts
        )
        return counts.join(
            self._raw.groupBy(key).agg(F.count("*").alias("delivered")), key
        ).select(
            F.col(key).alias("series_id"),
            "raw_rows",
            (F.col("delivered") - F.col("raw_rows")).alias("repeats_dropped"),
            "off_grid_rows",
            "spikes_removed",
            "gaps_imputed",
            (self.period.hours - F.col("clean_rows")).alias("long_gaps_masked"),
            "clean_rows",
            _mean_completeness().alias("mean_completeness"),
        )

    def total_counters(self, hourly: DataFrame) -> DataFrame:
        """Return one row of counters for the whole feed, given the stored result of :meth:`hourly`."""
        scored = union_all(self._parts).select(
            self.dataset.key, self._is_spike.alias("is_spike")
        )
        series_count = F.count_distinct(self.dataset.key)
        clean_rows = F.count("completeness")
        return (
            scored.unionByName(hourly.select("completeness"), allowMissingColumns=True)
            .agg(
                series_count.alias("series"),
                F.count(self.dataset.key).alias("raw_rows"),
                (series_count * self.period.hours).alias("grid_rows"),
                F.count_if("is_spike").alias("spikes_removed"),
                F.count_if(F.col("completeness") == FILLED).alias("gaps_imputed"),
                (series_count * self.period.hours - clean_rows).alias(
                    "long_gaps_masked"
                ),
                clean_rows.alias("clean_rows"),
            )
            .withColumn("mean_completeness", _mean_completeness())
        )

    @property
    def _on_grid(self) -> Column:
        return self.period.contains() & is_whole_hour()

    @property
    def _is_spike(self) -> Column:
        return F.col("z") > self.rules.spike_z

    def _score(self, raw: DataFrame, series: SeriesLayout) -> DataFrame:
        """Deduplicate readings and add the absolute robust z-score of the main value."""
        deduped = deduplicate_series(raw, self.dataset, series).drop(
            "ingest_seq", "received_at"
        )
        if not series.is_whole:
            deduped = materialize(
                deduped
            )  # medians over sliced series need several passes
        if self.rules.spikes_by_hour:
            deduped = deduped.withColumn("hour", utc_hour())
            series = series.within("hour")
        value = F.col(self.dataset.main)
        abs_deviation = F.abs(value - F.col("median_value"))
        with_stats = series.with_median(
            series.with_median(deduped, "median_value", value), "mad", abs_deviation
        )
        return with_stats.withColumn("z", robust_z(abs_deviation, _usable_mad()))


def _usable_mad() -> Column:
    return F.when(F.col("mad") == 0, _MIN_MAD).otherwise(F.col("mad"))


def _mean_completeness() -> Column:
    return OBSERVED - (OBSERVED - FILLED) * F.try_divide("gaps_imputed", "clean_rows")
