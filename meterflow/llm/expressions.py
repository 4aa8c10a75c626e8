"""Column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body reads it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_array(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def search_sorted(boundaries: Sequence[int], key: Column) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    bounds = long_array(boundaries)
    strides = F.lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(bounds, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )
