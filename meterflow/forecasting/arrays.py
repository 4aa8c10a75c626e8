"""Helpers for converting vectors between Arrow columns and NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each group as an Arrow table. The caller must ensure that every group fits in memory."""
    # Spark passes timestamps in the session time zone, but requires returned timestamps to be in UTC.
    arrow_schema = to_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: transform(group).cast(arrow_schema), schema
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to a 2D NumPy array. Every vector must have length ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten()).reshape(-1, width)


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column. The first axis becomes rows and the others become nested lists."""
    column = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, width, dtype=np.int32), column
        )
    return column
