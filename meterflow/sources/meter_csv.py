"""Validation and parsing of incoming meter CSV files.

Each line has nine unquoted, comma-separated fields: time, meter ID and the seven consumption
measures. Spark's CSV reader is too permissive (it accepts ``inf`` or a date without a time) and does
not report why a line is invalid, so fields are validated with regular expressions before casting.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.stats import nan_to_null
from meterflow.sources.schemas import CONSUMPTION

FIELDS = ("ts", "source_id", *CONSUMPTION.measures)

SKIPPED, LOADED = "skipped", "loaded"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"
BAD_SOURCE = "bad_source"
BAD_MEASURE = "bad_measure"
REJECT_REASONS = (BAD_SHAPE, BAD_TIME, BAD_SOURCE, BAD_MEASURE)

# These patterns check format only. The cast checks that dates and offsets are valid.
_PADDING_PATTERN = r"[ \t\r]*+"
_BLANK_OR_HEADER_PATTERN = rf"\A{_PADDING_PATTERN}(?:\z|time,)"
_TIMESTAMP_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?)"
_NAIVE_TIMESTAMP_LENGTH = len("2025-06-01 00:00:00")
_ID_PATTERN = r"(\d{1,18})"
_MEASURE_PATTERN = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)?"
_VALID_MEASURES_PATTERN = rf"\A[^,]*+,[^,]*+(?:,{_PADDING_PATTERN}{_MEASURE_PATTERN}{_PADDING_PATTERN}){{{len(CONSUMPTION.measures)}}}\z"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` (skipped, loaded, or the first reject reason) and the parsed :data:`FIELDS` of loaded lines.

    Materialize the result before filtering on the status, or the filter parses each line repeatedly.
    """
    line_text = F.col("line_text")
    fields = F.col("_fields")
    fields_by_name = {name: F.get(fields, index) for index, name in enumerate(FIELDS)}
    # Treat naive timestamps as UTC, regardless of the session time zone.
    tz_suffix = F.when(F.length("_time") == _NAIVE_TIMESTAMP_LENGTH, "Z").otherwise("")
    parsed_df = (
        lines_df.withColumn("_fields", F.split(line_text, ",", len(FIELDS) + 1))
        .withColumn("_time", _extract_field(fields_by_name["ts"], _TIMESTAMP_PATTERN))
        .withColumn("ts", F.concat("_time", tz_suffix).try_cast("timestamp"))
        .withColumn(
            "source_id",
            _extract_field(fields_by_name["source_id"], _ID_PATTERN).try_cast("bigint"),
        )
        .withColumns(
            {
                name: fields_by_name[name].try_cast("double")
                for name in CONSUMPTION.measures
            }
        )
    )
    has_overflow = (
        F.greatest(*(F.abs(nan_to_null(name)) for name in CONSUMPTION.measures))
        == math.inf
    )
    status = (
        F.when(line_text.isNull() | line_text.rlike(_BLANK_OR_HEADER_PATTERN), SKIPPED)
        .when(F.size(fields) != len(FIELDS), BAD_SHAPE)
        .when(F.col("ts").isNull(), BAD_TIME)
        .when(F.col("source_id").isNull(), BAD_SOURCE)
        .when(~line_text.rlike(_VALID_MEASURES_PATTERN) | has_overflow, BAD_MEASURE)
        .otherwise(LOADED)
    )
    measure_columns = [nan_to_null(name).alias(name) for name in CONSUMPTION.measures]
    return parsed_df.select(
        *lines_df.columns, status.alias("status"), "ts", "source_id", *measure_columns
    )


def select_valid_readings(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(F.col("status") == LOADED).select("line_id", *FIELDS)


def select_rejected_lines(classified_df: DataFrame) -> DataFrame:
    rejected_df = classified_df.filter(F.col("status").isin(*REJECT_REASONS))
    return rejected_df.select("line_id", "file_name", "line_no", "line_text", "status")


def build_file_audit(classified_df: DataFrame) -> DataFrame:
    """Return each file's line counts by status and the time range of its valid lines."""
    status = F.col("status")
    valid_ts = F.when(status == LOADED, F.col("ts"))
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("lines_read"),
        *(
            F.count_if(status == name).alias(name)
            for name in (SKIPPED, *REJECT_REASONS)
        ),
        F.count_if(status == LOADED).alias("rows_loaded"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    )


def _extract_field(field: Column, pattern: str) -> Column:
    """Return the trimmed field if it matches the pattern, otherwise an empty string."""
    return F.regexp_extract(
        field, rf"\A{_PADDING_PATTERN}{pattern}{_PADDING_PATTERN}\z", 1
    )
