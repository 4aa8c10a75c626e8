"""Skew-aware per-series operations that stay distributed regardless of series size.

Lags, running counts, medians and per-series lookups are cheapest when each series is in a single
partition, so they share one shuffle. That is only safe for series that fit in a task, so
:func:`run_per_series` first counts the rows in each series. It then runs the job on regular series
with :class:`UnslicedSeries`, and on any oversized series with :class:`SlicedSeries`. Both layouts
give the same results, and operators are written once against their common interface.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.functions.clock import epoch_hour
from meterflow.operators.blocks import BLOCK_COLUMN, WindowStep, apply_blockwise_window
from meterflow.operators.frames import union_all
from meterflow.operators.medians import compute_exact_medians
from meterflow.session import DEFAULT_ROWS_PER_TASK, ROWS_PER_TASK_SETTING
from meterflow.sources.files import materialize

# Approximate number of oversized series per batch, small enough to broadcast one row per series.
BROADCAST_SERIES = 200_000

# Slicing adds several Spark jobs, so it only pays off for series with at least 1/8 of a task's rows.
_WORTH_SLICING = 8
_SLICES_PER_TASK = 16

# Minimum rows per task when spreading a small table across idle cores.
_SMALLEST_TASK_ROWS = 10_000


@dataclass(frozen=True, eq=False)
class SeriesLayout(ABC):
    """Partitioning strategy for a set of series and any rows derived from them.

    Attributes:
        keys: the series id column, followed by any columns that subdivide a series.
        longest: upper bound on the row count of any series.
    """

    keys: tuple[str, ...]
    longest: int

    @property
    def is_whole(self) -> bool:
        """Whether an entire series can be processed in one task."""
        return isinstance(self, UnslicedSeries)

    def within(self, *columns: str) -> Self:
        """Return a layout that subdivides each series by the given low-cardinality columns."""
        return replace(self, keys=self.keys + columns)

    def numbered(self, hourly_df: DataFrame) -> DataFrame:
        """Add a zero-based ``row_no`` within each series, ordered by time."""
        return self.with_counts_before(hourly_df, {"row_no": F.lit(True)})

    @abstractmethod
    def numbered_with(self, hourly_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Apply :meth:`numbered`, then left-join a lookup that is unique on the series keys and ``row_no``."""

    @abstractmethod
    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by series if each one fits in a task, so that downstream steps share one shuffle."""

    @abstractmethod
    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table that has one row per series."""

    @abstractmethod
    def with_totals(self, df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        """Add per-series aggregates to each row. They must use constant memory, like sum, min and max."""

    @abstractmethod
    def with_median(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the exact per-series median of ``value`` to each row."""

    @abstractmethod
    def with_counts_before(
        self, hourly_df: DataFrame, conditions: dict[str, Column]
    ) -> DataFrame:
        """Add a running count of the preceding rows in the series that match each condition."""

    @abstractmethod
    def with_neighbours(
        self, hourly_df: DataFrame, step: WindowStep, *, behind: int, ahead: int = 0
    ) -> DataFrame:
        """Apply a time-ordered window step that reads at most ``behind`` preceding and ``ahead`` following rows."""


@dataclass(frozen=True, eq=False)
class UnslicedSeries(SeriesLayout):
    """Layout for series that fit in one task and can use standard window functions.

    Attributes:
        tasks: the number of partitions, derived from the row count. Spark skips a step's shuffle
            if an earlier step has already partitioned the rows the same way.
    """

    tasks: int

    def numbered_with(self, hourly_df, lookup_df):
        # Union and sort the lookup with the data, since joining on two keys would cause another shuffle.
        union_df = hourly_df.withColumn("_own", F.lit(True)).unionByName(
            lookup_df, allowMissingColumns=True
        )
        union_df = self.with_counts_before(union_df, {"_number": F.col("_own")})
        window = Window.partitionBy(*self.keys).orderBy(
            F.coalesce("row_no", "_number"), "_own"
        )
        has_match = F.lag("row_no").over(window) == F.col("_number")
        value_cols = lookup_df.drop(*self.keys, "row_no").columns
        return (
            union_df.withColumns(
                {
                    name: F.when(has_match, F.lag(name).over(window))
                    for name in value_cols
                }
            )
            .filter("_own")
            .select(*hourly_df.columns, F.col("_number").alias("row_no"), *value_cols)
        )

    def gather(self, df):
        return df.repartition(self.tasks, self.keys[0])

    def attach(self, df, lookup_df, how="inner"):
        return df.join(lookup_df, list(self.keys), how)

    def with_totals(self, df, aggs):
        window = Window.partitionBy(*self.keys)
        return self.gather(df).withColumns(
            {name: agg.over(window) for name, agg in aggs.items()}
        )

    def with_median(self, df, name, value):
        return self.with_totals(df, {name: F.median(value)})

    def with_counts_before(self, hourly_df, conditions):
        window = _preceding_rows_window(self.keys, "ts")
        counts = {
            name: F.count_if(cond).over(window) for name, cond in conditions.items()
        }
        return self.gather(hourly_df).withColumns(counts)

    def with_neighbours(self, hourly_df, step, *, behind, ahead=0):
        return step(
            self.gather(hourly_df), Window.partitionBy(*self.keys).orderBy("ts")
        )


@dataclass(frozen=True, eq=False)
class SlicedSeries(SeriesLayout):
    """Layout for series too large for one task, which are processed in slices and then combined.

    Each step reads its input twice: once for the state shared across slices, and once for the rows.
    Steps that shuffle therefore materialize their result.

    Attributes:
        slice_rows: the maximum number of rows per slice.
        ids: the series ids, which are few enough to broadcast.
    """

    slice_rows: int
    ids: DataFrame

    def numbered_with(self, hourly_df, lookup_df):
        return self.numbered(hourly_df).join(lookup_df, [*self.keys, "row_no"], "left")

    def gather(self, df):
        return df

    def attach(self, df, lookup_df, how="inner"):
        filtered_lookup_df = materialize(
            _join_on_ids(lookup_df, self.keys[0], self.ids, "left_semi")
        )
        return df.join(F.broadcast(filtered_lookup_df), list(self.keys), how)

    def with_totals(self, df, aggs):
        lookup_df = df.groupBy(*self.keys).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return self.attach(df, lookup_df)

    def with_median(self, df, name, value):
        values_df = df.select(*self.keys, value.alias("_value"))
        medians_df = compute_exact_medians(
            values_df,
            self.keys,
            self.attach,
            largest_group=self.longest,
            task_rows=self.slice_rows,
        )
        return self.attach(df, medians_df.withColumnRenamed("_median", name))

    def with_counts_before(self, hourly_df, conditions):
        return materialize(self._counted(hourly_df, conditions))

    def with_neighbours(self, hourly_df, step, *, behind, ahead=0):
        numbered_df = self._counted(hourly_df, {"_row": F.lit(True)})
        result_df = apply_blockwise_window(
            numbered_df,
            self.keys,
            F.col("_row"),
            step,
            behind=behind,
            ahead=ahead,
            size=self.slice_rows,
        )
        return materialize(result_df.drop("_row"))

    def _counted(
        self, hourly_df: DataFrame, conditions: dict[str, Column]
    ) -> DataFrame:
        """Compute running counts within each slice, offset by the totals of all preceding slices."""
        # A series has at most one row per hour, so a slice of `slice_rows` hours has at most that many rows.
        df = hourly_df.withColumn(BLOCK_COLUMN, F.floor(epoch_hour() / self.slice_rows))
        slice_keys = [*self.keys, BLOCK_COLUMN]
        totals_df = df.groupBy(*slice_keys).agg(
            *(F.count_if(cond).alias(name) for name, cond in conditions.items())
        )
        slice_window = _preceding_rows_window(self.keys, BLOCK_COLUMN)
        row_window = _preceding_rows_window(slice_keys, "ts")
        offsets_df = totals_df.withColumns(
            {
                name: F.coalesce(F.sum(name).over(slice_window), F.lit(0))
                for name in conditions
            }
        )
        counts = {
            name: F.col(name) + F.count_if(cond).over(row_window)
            for name, cond in conditions.items()
        }
        return (
            df.join(offsets_df, slice_keys)
            .withColumns(counts)
            .select(*hourly_df.columns, *conditions)
        )


SeriesJob = Callable[[DataFrame, SeriesLayout], DataFrame]


def run_per_series(df: DataFrame, job: SeriesJob, key: str = "source_id") -> DataFrame:
    """Split rows by series size, run ``job`` on each subset and union the results. Series must be independent."""
    return union_all(
        job(subset_df, layout) for subset_df, layout in split_by_size(df, key)
    )


def split_by_size(
    df: DataFrame, key: str = "source_id"
) -> list[tuple[DataFrame, SeriesLayout]]:
    """Split rows into regular and oversized series, each subset with its layout. Eagerly scans the key column."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    cores = spark.sparkContext.defaultParallelism
    sizes_df = df.groupBy(key).count()
    total_rows, max_rows = (
        size or 0 for size in sizes_df.selectExpr("sum(count)", "max(count)").first()
    )
    # A series that fits in a task still counts as oversized if it would make that task a straggler.
    skew_threshold = min(
        rows_per_task, max(total_rows // cores, rows_per_task // _WORTH_SLICING)
    )

    def build_unsliced_layout(total_rows: int, max_rows: int) -> UnslicedSeries:
        target_tasks = math.ceil(total_rows / rows_per_task / cores) * cores
        # Spark does not treat a single partition as a hash partitioning, and would shuffle at every step.
        return UnslicedSeries(
            (key,),
            max_rows,
            tasks=max(min(target_tasks, total_rows // _SMALLEST_TASK_ROWS), 2),
        )

    if max_rows <= skew_threshold:
        return [(df, build_unsliced_layout(total_rows, max_rows))]

    sizes_df = materialize(sizes_df)
    is_regular = F.col("count") <= skew_threshold
    regular_size = F.when(is_regular, F.col("count")).otherwise(0)
    num_oversized, *regular_stats = sizes_df.agg(
        F.count_if(~is_regular), F.sum(regular_size), F.max(regular_size)
    ).first()
    num_batches = math.ceil(num_oversized / BROADCAST_SERIES)
    regular_df, oversized_batches = df, []
    for batch in range(num_batches):
        ids = sizes_df.filter(
            ~is_regular & (F.pmod(F.xxhash64(key), F.lit(num_batches)) == batch)
        ).select(key)
        regular_df = _join_on_ids(regular_df, key, ids, "left_anti")
        layout = SlicedSeries(
            (key,), max_rows, max(skew_threshold // _SLICES_PER_TASK, 1), ids
        )
        oversized_batches.append((_join_on_ids(df, key, ids, "left_semi"), layout))
    return [(regular_df, build_unsliced_layout(*regular_stats)), *oversized_batches]


def _join_on_ids(df: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    return df.join(
        F.broadcast(ids.toDF("_id")), F.col(key).eqNullSafe(F.col("_id")), how
    )


def _preceding_rows_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
