"""Parquet tables partitioned by calendar period, so that reads and updates touch only the relevant partitions."""

import math
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from meterflow.functions.clock import (
    Grain,
    as_utc,
    timestamp_literal,
    start_of_day,
    utc_date,
)
from meterflow.session import (
    DEFAULT_ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    create_child_session,
)
from meterflow.sources import filesystem
from meterflow.sources.files import create_literal_df, write_parquet

CHUNK_COLUMN = "chunk"
_SALT_COLUMN = "_lane"
_APPLIED = "_APPLIED"
_COMPACTED = "_COMPACTED"
_LINEAGE_MARKER = "_FROM"

# Salt buckets are hash-partitioned across tasks, so each task needs several to avoid skew.
_SALTS_PER_TASK = 8

# Approximate row size in Parquet. A row takes over ten times as much space during a sort.
_STORED_ROW_BYTES = 8


@dataclass(frozen=True)
class ChunkedTable:
    """A table with one partition (chunk) per month or day, clustered by series within each partition.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "source_id"
    time: str = "ts"
    grain: Grain = Grain.MONTH

    @property
    def chunk(self) -> Column:
        """The expression that computes a row's partition value."""
        is_date = isinstance(self.schema[self.time].dataType, DateType)
        return self.grain.of(F.col(self.time) if is_date else utc_date(self.time))

    def is_loaded(self) -> bool:
        return filesystem.is_committed(self.spark, self.path)

    def chunks(self) -> list[date]:
        """List the existing partitions, oldest first."""
        return self._chunks_in(self.path)

    def writes(self, chunk: date) -> list[str]:
        """List the write IDs in a partition, parsed from Spark's ``part-<task>-<write ID>`` file names."""
        file_names = filesystem.list_names(self.spark, self._folder(chunk))
        return sorted(
            {name.split("-")[2] for name in file_names if name.startswith("part-")}
        )

    def read(self) -> DataFrame:
        return self._scan(self.path).drop(CHUNK_COLUMN)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), using partition pruning."""
        start, end = as_utc(start), as_utc(end)
        last_day = (end - timedelta(microseconds=1)).date()
        partition_filter = F.col(CHUNK_COLUMN).between(
            F.lit(self.grain.floor(start.date())), F.lit(last_day)
        )
        time_filter = (F.col(self.time) >= timestamp_literal(start)) & (
            F.col(self.time) < timestamp_literal(end)
        )
        return (
            self._scan(self.path)
            .filter(partition_filter & time_filter)
            .drop(CHUNK_COLUMN)
        )

    def read_chunks(self, chunks: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        folders = [
            self._folder(chunk) for chunk in sorted(set(chunks) & set(self.chunks()))
        ]
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def clustered(
        self, df: DataFrame, chunks: Collection[date], row_count: int = 0
    ) -> DataFrame:
        """Add the chunk and salt columns and repartition by them for writing.

        The fewer the chunks, the more salt buckets each gets, so even a single chunk is written in parallel.
        A DataFrame that already has these columns is not shuffled again. If ``row_count`` is given, enough
        tasks are used for each to sort its rows in memory.
        """
        if _SALT_COLUMN in df.columns:
            return df
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        required_tasks = self._tasks_for(row_count)
        num_salts = math.ceil(
            max(shuffle_partitions, required_tasks * _SALTS_PER_TASK)
            / max(len(chunks), 1)
        )
        salted_df = df.withColumns(
            {
                CHUNK_COLUMN: self.chunk,
                _SALT_COLUMN: F.pmod(F.xxhash64(self.key), F.lit(num_salts)),
            }
        )
        if required_tasks > shuffle_partitions:
            return salted_df.repartition(required_tasks, CHUNK_COLUMN, _SALT_COLUMN)
        # AQE may coalesce small salt buckets into fewer files. Coalescing whole chunks would only reduce the task count.
        return (
            salted_df.repartition(CHUNK_COLUMN, _SALT_COLUMN)
            if num_salts > 1
            else salted_df.repartition(shuffle_partitions, CHUNK_COLUMN, _SALT_COLUMN)
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table, range-partitioned by series for file skipping. ``df`` should be materialized."""
        for folder in self._unfinished_rewrites():
            filesystem.touch(self.spark, f"{folder}/{_APPLIED}")
        required_tasks = self._tasks_for(df.count())
        repartition_args = (
            [required_tasks]
            if required_tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            else []
        )
        partitioned_df = df.withColumn(CHUNK_COLUMN, self.chunk).repartitionByRange(
            *repartition_args, *self._order(archive=False)
        )
        self._write(partitioned_df, self.path, partitionOverwriteMode="static")

    def append(self, chunks: Collection[date], df: DataFrame) -> None:
        self._write(self.clustered(df, chunks), self.path, mode="append")

    def replace_chunks(self, chunks: Collection[date], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``.

        Intended for data derived from other tables, where retrying the call recovers from an interrupted write.
        """
        existing_folders = [
            self._folder(chunk) for chunk in set(chunks) & set(self.chunks())
        ]
        files_before = {
            folder: filesystem.list_names(self.spark, folder)
            for folder in existing_folders
        }
        self._write(
            self.clustered(df, chunks), self.path, partitionOverwriteMode="dynamic"
        )
        self._empty(
            folder
            for folder in existing_folders
            if filesystem.list_names(self.spark, folder) == files_before[folder]
        )
        filesystem.mark_committed(self.spark, self.path)

    def follow(
        self, source: "ChunkedTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Refresh this table by applying ``transform`` to the changed partitions of an identically partitioned source.

        A lineage marker in each partition records its source write IDs, so no change is missed after an interruption.
        """
        self.recover()
        markers = {
            chunk: f"{self._folder(chunk)}/{'-'.join([_LINEAGE_MARKER, *source.writes(chunk)])}"
            for chunk in {*source.chunks(), *self.chunks()}
        }
        stale_chunks = [
            chunk
            for chunk, marker in markers.items()
            if not filesystem.exists(self.spark, marker)
        ]
        if stale_chunks:
            self.replace_chunks(
                stale_chunks, transform(source.read_chunks(stale_chunks))
            )
        for chunk in stale_chunks:
            filesystem.touch(self.spark, markers[chunk])

    def rewrite_chunks(
        self,
        chunks: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        *,
        archive: bool = False,
    ) -> None:
        """Rewrite the given partitions by applying ``transform`` to their rows. The result is computed once.

        Swapping partitions is not atomic, and there is no other copy of the old rows. If any exist, the new
        rows are first committed to a staging folder, from which the next rewrite can finish an interrupted swap.
        """
        self.recover()
        existing_chunks = set(chunks) & set(self.chunks())
        transformed_df = transform(self.read_chunks(existing_chunks))
        if not existing_chunks:
            self.replace_chunks(chunks, transformed_df)
            return
        with filesystem.staging_folder(self.spark, self._staging_area) as folder:
            self._write(self.clustered(transformed_df, chunks), folder, archive=archive)
            self._swap_in(folder, archive)
            self._empty(
                map(self._folder, existing_chunks - set(self._chunks_in(folder)))
            )

    def recover(self) -> None:
        """Finish any rewrite that was interrupted after its rows were staged."""
        for folder in self._unfinished_rewrites():
            self._swap_in(folder)
            filesystem.touch(self.spark, f"{folder}/{_APPLIED}")

    def compact(self, cutoff: datetime) -> list[date]:
        """Rewrite partitions that end at or before ``cutoff`` with zstd compression, each series sorted newest first.

        Returns the rewritten partitions. A partition is not compacted again until its rows change.
        """
        self.recover()
        eligible_chunks = {
            chunk
            for chunk in self.chunks()
            if start_of_day(self.grain.after(chunk)) <= as_utc(cutoff)
        }
        pending_chunks = sorted(eligible_chunks - set(self.compacted_chunks()))
        if pending_chunks:
            self.rewrite_chunks(pending_chunks, lambda df: df, archive=True)
        for chunk in pending_chunks:
            filesystem.touch(self.spark, f"{self._folder(chunk)}/{_COMPACTED}")
        return pending_chunks

    def compacted_chunks(self) -> list[date]:
        markers = {
            chunk: f"{self._folder(chunk)}/{_COMPACTED}" for chunk in self.chunks()
        }
        return [
            chunk
            for chunk, marker in markers.items()
            if filesystem.exists(self.spark, marker)
        ]

    @property
    def _staging_area(self) -> str:
        return f"{self.path}.staging"

    @property
    def _task_rows(self) -> int:
        return int(
            self.spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
        )

    def _tasks_for(self, row_count: int) -> int:
        """Estimate the task count, doubled because a task may buffer its rows for both a window sort and the write."""
        return 2 * row_count // self._task_rows

    def _folder(self, chunk: date) -> str:
        return f"{self.path}/{CHUNK_COLUMN}={chunk.isoformat()}"

    def _unfinished_rewrites(self) -> list[str]:
        names = filesystem.list_names(self.spark, self._staging_area)
        return [
            folder
            for folder in (f"{self._staging_area}/{name}" for name in names)
            if filesystem.is_committed(self.spark, folder)
            and not filesystem.exists(self.spark, f"{folder}/{_APPLIED}")
        ]

    def _scan(self, folder: str) -> DataFrame:
        schema = StructType(list(self.schema)).add(CHUNK_COLUMN, DateType())
        if not filesystem.exists(self.spark, folder):
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def _swap_in(self, staging_path: str, archive: bool = False) -> None:
        """Overwrite partitions with staged data. The write sorts each input split, so splits are capped to avoid spill."""
        split_bytes = _STORED_ROW_BYTES * self._task_rows
        reader = self
        if filesystem.size(self.spark, staging_path) > split_bytes:
            settings = {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
            reader = replace(self, spark=create_child_session(self.spark, settings))
        self._write(
            reader._scan(staging_path),
            self.path,
            archive=archive,
            partitionOverwriteMode="dynamic",
        )

    def _order(self, archive: bool) -> list[Column]:
        return [
            F.col(CHUNK_COLUMN),
            F.col(self.key),
            F.desc(self.time) if archive else F.col(self.time),
        ]

    def _chunks_in(self, folder: str) -> list[date]:
        entries = (
            name.partition("=") for name in filesystem.list_names(self.spark, folder)
        )
        return [
            date.fromisoformat(value)
            for column, _, value in entries
            if column == CHUNK_COLUMN
        ]

    def _empty(self, folders: Iterable[str]) -> None:
        """Truncate the given partition folders, since a dynamic overwrite skips partitions with no output rows."""
        for folder in folders:
            write_parquet(create_literal_df(self.spark, [], self.schema), folder)

    def _write(
        self,
        df: DataFrame,
        folder: str,
        *,
        mode: str = "overwrite",
        archive: bool = False,
        **options: str,
    ) -> None:
        writer = (
            df.drop(_SALT_COLUMN)
            .sortWithinPartitions(*self._order(archive))
            .write.mode(mode)
            .partitionBy(CHUNK_COLUMN)
        )
        writer.options(compression="zstd" if archive else "snappy", **options).parquet(
            folder
        )
