"""Access to a folder of Parquet tables, each stored as a file or folder named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.clock import Grain, Period
from meterflow.sources import filesystem
from meterflow.sources.chunks import CHUNK_COLUMN, ChunkedTable
from meterflow.sources.files import write_parquet
from meterflow.sources.schemas import SCHEMAS, STRING, Dataset

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Tables:
    """A folder of tables. Input folders and the store share this layout, so any job can read another job's store."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{_SUFFIX}"

    def names(self) -> list[str]:
        entries = filesystem.list_names(self.spark, self.folder)
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return self._scan(name).drop(CHUNK_COLUMN)

    def raw(self, dataset: Dataset) -> DataFrame:
        return self.read(dataset.raw_table)

    def hourly(self, dataset: Dataset, period: Period | None = None) -> DataFrame:
        """Read hourly facts, optionally filtered to a period. Monthly partitions, if present, are pruned."""
        facts_df = self._scan(dataset.hourly_table)
        if period and CHUNK_COLUMN in facts_df.columns:
            facts_df = facts_df.filter(
                F.col(CHUNK_COLUMN).isin(Grain.MONTH.covering(period))
            )
        return (facts_df.filter(period.contains()) if period else facts_df).drop(
            CHUNK_COLUMN
        )

    def stream(
        self, dataset: Dataset, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read a raw feed as a streaming file source."""
        reader = self.spark.readStream.schema(dataset.raw_schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file source rejects a literal path to a single file, but accepts a glob that matches it.
        return reader.parquet(self.path(f"{{{dataset.raw_table}}}"))

    def is_unfinished(self, name: str) -> bool:
        """Return whether a write started but has not finished. Tools other than Spark write no commit marker."""
        entries = filesystem.list_names(self.spark, self.path(name))
        in_progress = not entries or any(
            entry.startswith(("_temporary", ".spark-staging")) for entry in entries
        )
        return in_progress and not filesystem.is_committed(self.spark, self.path(name))

    def register_view(self, name: str) -> None:
        """Register a fully written table as a temporary view of the same name."""
        if self.is_unfinished(name):
            raise FileNotFoundError(
                f"{self.path(name)} is not published; its write did not finish"
            )
        self.read(name).createOrReplaceTempView(name)

    def _scan(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))


class OutputTables(Tables):
    """A folder of tables that jobs write to. Reading an uncommitted table raises instead of returning partial data."""

    def has(self, name: str) -> bool:
        return filesystem.is_committed(self.spark, self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files."""
        return write_parquet(df, self.path(name))

    def append_new(self, name: str, df: DataFrame) -> DataFrame:
        """Idempotently append the rows that are not already in the table, and return the table."""
        if not self.has(name):
            return self.replace(name, df)
        existing_df = self.read(name).select(F.struct(*df.columns).alias("_held"))
        new_df = df.join(
            existing_df, F.struct(*df.columns) == F.col("_held"), "left_anti"
        )
        new_df.write.mode("append").parquet(self.path(name))
        return self.read(name)

    def replace_part(
        self, name: str, df: DataFrame, column: str, value: int | str
    ) -> DataFrame:
        """Overwrite the partition ``column=value``, which acts as an idempotent append to the table."""
        stored_df = write_parquet(df, f"{self.path(name)}/{column}={value}")
        filesystem.mark_committed(self.spark, self.path(name))
        return stored_df

    def append_part(
        self, name: str, df: DataFrame, column: str, value: int | str
    ) -> None:
        df.write.mode("append").parquet(f"{self.path(name)}/{column}={value}")

    def read_part(self, name: str, column: str, value: int | str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/{column}={value}")

    def parts(self, name: str, column: str) -> list[str]:
        """List the partition values committed by :meth:`replace_part`."""
        entries = filesystem.list_names(self.spark, self.path(name))
        return [
            entry.removeprefix(f"{column}=")
            for entry in entries
            if entry.startswith(f"{column}=")
            and filesystem.is_committed(self.spark, f"{self.path(name)}/{entry}")
        ]

    def chunked(
        self,
        name: str,
        schema: StructType,
        *,
        key: str = "source_id",
        time: str = "ts",
        grain: Grain = Grain.MONTH,
    ) -> ChunkedTable:
        return ChunkedTable(self.spark, self.path(name), schema, key, time, grain)

    def facts(self, dataset: Dataset) -> ChunkedTable:
        """Return a dataset's hourly fact table, partitioned by month.

        ``inserted_by`` and ``loaded_by`` identify the loads that inserted and last wrote each row. They are
        null for values written by the last full overwrite.
        """
        schema = dataset.hourly_schema.add("inserted_by", STRING).add(
            "loaded_by", STRING
        )
        return self.chunked(dataset.hourly_table, schema, key=dataset.key)

    def _scan(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.path(name)} is not published; run the stage that writes it"
            )
        return super()._scan(name)
