"""Reader for CSV exports of meter, turbine or weather readings that have no ingestion metadata."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from meterflow.sources.schemas import STRING, TIMESTAMP, Dataset, build_struct_type


def read_plain_feed(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read CSV files as a raw feed. The header must include ``time``, the series key and the main measure.

    All files must have the same header. Other missing columns are null and unknown ones are ignored. Rows
    are sequenced by file path and line order, and ``received_at`` is the file's modification time.
    """
    options = {
        "header": True,
        "escape": '"',
        "timeZone": "UTC",
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    header = spark.read.options(**options).csv(path).columns
    missing = {"time", dataset.key, dataset.main} - set(header)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    declared_types = {field.name: field.dataType for field in dataset.raw_schema} | {
        "time": TIMESTAMP
    }
    schema = build_struct_type(
        **{name: declared_types.get(name, STRING) for name in header}
    )
    csv_df = spark.read.schema(schema).options(**options).csv(path)

    row_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    feed_df = (
        csv_df.withColumns(
            {
                "_place": row_position,
                "received_at": F.col("_metadata.file_modification_time"),
            }
        )
        .orderBy("_place")
        .withColumns(
            {"ingest_seq": F.monotonically_increasing_id(), "ts": F.col("time")}
        )
    )

    def get_column_or_null(field: StructField) -> Column:
        return (
            F.col(field.name)
            if field.name in feed_df.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )

    return feed_df.select(*map(get_column_or_null, dataset.raw_schema))
