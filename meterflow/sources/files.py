"""Readers and writers for Parquet, CSV and JSON folders. All writers overwrite existing output."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from meterflow.sources.filesystem import (
    exists,
    make_unique_path,
    get_shared_folder,
    staging_folder,
)

_TIME_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Escape quotes by doubling them and preserve whitespace, so that any string round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Higher compression levels are much slower and save little extra space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def write_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared folder so they can be reused, even after executor loss.

    The table is kept until the enclosing :func:`scratch_scope` exits, if there is one.
    """
    return write_parquet(rows, make_unique_path(_get_scratch_folder(rows.sparkSession)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block when it completes.

    Yields a function that materializes a result in the parent scope, so that it remains available after the block.
    """
    parent_folder = _get_scratch_folder(spark)
    with staging_folder(spark, parent_folder) as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield lambda rows: write_parquet(rows, make_unique_path(parent_folder))
        finally:
            _SCRATCH_SCOPE.reset(token)


def frees_scratch[Job: Callable[..., DataFrame]](job: Job) -> Job:
    """Decorate a job to run in a :func:`scratch_scope`. The job's result must be read from its published output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block completes."""
    with staging_folder(
        rows.sparkSession, _get_scratch_folder(rows.sparkSession)
    ) as folder:
        yield write_parquet(rows, folder)


def _get_scratch_folder(spark: SparkSession) -> str:
    return _SCRATCH_SCOPE.get() or f"{get_shared_folder(spark)}/scratch"


def write_csv(rows: DataFrame, folder: str, *, gzip: bool = False) -> None:
    """Write CSV files with headers, optionally gzipped. Nulls become empty fields and empty strings become ``""``."""
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, **_TIME_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly, failing on malformed lines."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    options = _CSV_OPTIONS | {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        # Only string columns can contain line breaks; files without them stay splittable.
        "multiLine": has_string_columns,
        # Empty fields are always read as null. A unique sentinel keeps "" from being read as null too.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def write_json(rows: DataFrame, folder: str) -> None:
    """Write one JSON object per row, including null fields."""
    rows.write.mode("overwrite").options(ignoreNullFields=False, **_TIME_OPTIONS).json(
        folder
    )


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_json`, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema).options(mode="FAILFAST", **_TIME_OPTIONS).json(path)
    )


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow, so that reading it does not start Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
