"""Exact medians of groups that are too large for one task.

Spark's ``median`` keeps a count for every distinct value in a group. Clamping the values to a range
that contains the middle values preserves the median while reducing cardinality. The bounds are
found with quantile sketches, which have a fixed size and can be merged across tasks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each sketch is queried at _QUANTILE_STEPS steps and is accurate to within one step. The new bounds add
# a margin on either side of the median, so each pass narrows the range by at least _SHRINK_FACTOR.
_QUANTILE_STEPS = 2000
_MARGIN_STEPS = 2
_SHRINK_FACTOR = 200


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    join_lookup: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    largest_group: int,
    task_rows: int,
) -> DataFrame:
    """Return the median of ``_value`` per group as ``_median``, or null if all its values are null.

    Args:
        join_lookup: materializes a lookup with one row per group and joins it without shuffling by
            group. Sketches depend on merge order, and a retried task must see the same bounds.
        largest_group: row count of the largest group, which determines the number of passes.
        task_rows: approximate limit on distinct values per group in the final pass.
    """
    num_passes = max(1, math.ceil(math.log(largest_group / task_rows, _SHRINK_FACTOR)))
    bounded_df = df.withColumns({"_low": F.lit(-math.inf), "_high": F.lit(math.inf)})
    for _ in range(num_passes):
        bounded_df = join_lookup(df, _narrow_brackets(bounded_df, keys))
    clamped = F.when(
        F.col("_value").isNotNull(), F.least(F.greatest("_value", "_low"), "_high")
    )
    return bounded_df.groupBy(*keys).agg(F.median(clamped).alias("_median"))


def _narrow_brackets(bounded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tighten each group's bounds around the median, using a sketch of the values strictly between them."""
    value = F.col("_value")
    value_in_bounds = F.when((value > F.col("_low")) & (value < F.col("_high")), value)
    probabilities = F.expr(
        f"array({', '.join(f'{step / _QUANTILE_STEPS}D' for step in range(_QUANTILE_STEPS + 1))})"
    )
    sketches_df = bounded_df.groupBy(*keys, "_low", "_high").agg(
        (F.count(value) / 2 - F.count_if(value <= F.col("_low"))).alias("middle_rank"),
        F.count(value_in_bounds).alias("inside"),
        F.percentile_approx(value_in_bounds, probabilities, _QUANTILE_STEPS).alias(
            "quantiles"
        ),
    )
    # The median depends only on the middle rank and its neighbours. A bound is left unchanged
    # if its new index falls outside the sketch.
    rank = F.col("middle_rank")
    steps_per_rank = F.try_divide(F.lit(_QUANTILE_STEPS), "inside")
    low_idx = F.floor((rank - 1) * steps_per_rank) - _MARGIN_STEPS
    high_idx = F.ceil((rank + 1) * steps_per_rank) + _MARGIN_STEPS
    low = F.when(
        low_idx >= 0,
        F.get("quantiles", F.least(low_idx, F.lit(_QUANTILE_STEPS)).cast("int")),
    )
    high = F.when(
        high_idx <= _QUANTILE_STEPS,
        F.get("quantiles", F.greatest(high_idx, F.lit(0)).cast("int")),
    )
    return sketches_df.select(
        *keys,
        F.coalesce(low, "_low").alias("_low"),
        F.coalesce(high, "_high").alias("_high"),
    )
