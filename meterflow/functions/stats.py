"""Statistical expressions that handle empty, constant and dirty series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

# Relative tolerance: means of equal values differ by about this much due to floating-point error.
_FLOAT_TOLERANCE = 1e-13


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Apply before any comparison, as Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def robust_z(residual: Column, mad: Column) -> Column:
    """Return the signed, MAD-based z-score of a residual, or 0 if the MAD is 0."""
    return F.coalesce(F.try_divide(residual, MAD_TO_SIGMA * mad), F.lit(0.0))


def share(count: Column, total: Column) -> Column:
    """Return the ratio of two counts, or 0 when both are 0."""
    return count / F.greatest(total, F.lit(1))


def has_variance(value: Column | str) -> Column:
    """Aggregate function: check whether the values differ by more than floating-point error."""
    min_value, max_value = F.min(value), F.max(value)
    return max_value - min_value > _FLOAT_TOLERANCE * F.abs(max_value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return the correlation over non-null pairs; null if either side is constant in them."""
    both_vary = has_variance(F.when(y.isNotNull(), x)) & has_variance(
        F.when(x.isNotNull(), y)
    )
    # In ANSI mode `corr` raises on a constant input, even in a branch that is not taken.
    return F.when(
        both_vary,
        F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))),
    )


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random value in [0, 1) that depends only on the seed and the key columns.

    Unlike ``rand``, it is deterministic regardless of row order, partitioning or recomputation.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
