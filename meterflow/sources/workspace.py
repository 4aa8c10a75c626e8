"""Output folder layout and publishing helpers for jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.session import background
from meterflow.sources.files import read_json, write_csv, write_json
from meterflow.session import background
from meterflow.sources.filesystem import make_unique_path, get_shared_folder
from meterflow.sources.tables import OutputTables


class Workspace:
    """The output folder of one or more jobs.

    ::

        raw/       landed feeds
        cleaned/   cleaned datasets staged for loading into the store
        store/     dimensions, facts, features, rollups, forecasts, flags and audits
        figures/   source data for the report figures
        exports/   CSV exports, unless ``exports`` is disabled
        reports/   JSON reports
        streams/   progress and reading logs of streaming jobs

    Jobs with the same ``root`` share their outputs and resume where they stopped.
    If ``root`` is omitted, a job gets a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, *, exports: bool = True
    ) -> None:
        self.spark = spark
        self.exports = exports
        self.root = (
            str(root).rstrip("/")
            if root
            else make_unique_path(f"{get_shared_folder(spark)}/runs")
        )
        self.cleaned = OutputTables(spark, f"{self.root}/cleaned")
        self.store = OutputTables(spark, f"{self.root}/store")
        self.figures = OutputTables(spark, f"{self.root}/figures")
        self._start_export: Callable[[Callable[[], None]], object] = (
            lambda write: write()
        )

    def export(self, name: str, df: DataFrame, *, gzip: bool = False) -> None:
        """Export rows of a published table to CSV. Uncompressed CSV is about ten times larger, so gzip large tables."""
        if self.exports:
            self._start_export(
                partial(write_csv, df, f"{self.root}/exports/{name}", gzip=gzip)
            )

    @contextmanager
    def exporting_alongside(self) -> Iterator[None]:
        """Run the block's CSV exports in the background and wait for all of them on exit."""
        previous_start_export = self._start_export
        with background(self.spark) as self._start_export:
            try:
                yield
            finally:
                self._start_export = previous_start_export

    def publish_and_export(
        self, name: str, df: DataFrame, *, gzip: bool = False
    ) -> DataFrame:
        """Overwrite a table in the store, export it to CSV and return the stored table."""
        stored_df = self.store.replace(name, df)
        self.export(name, stored_df, gzip=gzip)
        return stored_df

    def publish_and_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the store, write it as a JSON report and return the stored table."""
        stored_df = self.store.replace(name, df)
        self.write_report(name, stored_df)
        return stored_df

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the store, register it as a temporary view and return the stored table."""
        stored_df = self.store.replace(name, df)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def write_report(self, name: str, df: DataFrame) -> None:
        write_json(df, f"{self.root}/reports/{name}")

    def read_report(self, name: str, schema: StructType) -> DataFrame:
        """Read a report, or return an empty DataFrame if it does not exist."""
        return read_json(self.spark, f"{self.root}/reports/{name}", schema)
