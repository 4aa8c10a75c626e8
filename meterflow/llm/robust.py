"""Minimum covariance determinant (MCD) estimates for many groups at once (Rousseeuw and Van Driessen, 1999).

Each concentration step refits a group's estimate on the points nearest to the current one, which lowers the
determinant. A cluster of outliers can trap the iteration in a local minimum, so several initializations are tried and
the best is refined. A step is one aggregation: moments are summed in narrow distance bins, and the bins are selected
in ascending order of distance. No task has to collect a whole group, however large it is.

Points have a ``group`` and a vector ``x``. Matrices are stored as row-major arrays.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.lookups import look_up
from meterflow.sources.files import materialize

# Squared distances within one bin differ by at most 3%.
_BINS_PER_LOG_UNIT = 32
_INTERQUARTILE_SIGMAS = 1.349
_RANDOM_STARTS = 7
_TRIAL_STEPS = 2
# Each estimate takes a few hundred bytes.
_MAX_BROADCAST_GROUPS = 100_000


def fit_mcd(
    points: DataFrame,
    floors: Sequence[float],
    *,
    support: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an MCD estimate to the most concentrated ``support`` fraction of each group.

    The result includes ``group``, ``n``, ``center``, ``precision`` and ``log_det``.

    ``floors`` holds one standard deviation per dimension, whose square is added to the covariance diagonal so that
    a mostly constant feature does not make the matrix singular. Iteration stops when no group's log determinant
    decreases by more than ``tolerance`` plus its own sampling error.
    """

    def run_step(estimates: DataFrame) -> DataFrame:
        return materialize(
            _run_concentration_step(
                with_mahalanobis_distance(points, estimates, len(floors)),
                floors,
                support,
            )
        )

    estimates = materialize(
        _init_from_quartiles(points, floors).unionByName(
            _init_from_random_subsets(points, floors)
        )
    )
    for _ in range(_TRIAL_STEPS):
        estimates = run_step(estimates)
    rank = F.row_number().over(Window.partitionBy("group").orderBy("log_det", "start"))
    estimates = materialize(
        estimates.withColumn("place", rank).filter("place = 1").drop("place")
    )
    for _ in range(max_steps):
        if estimates.filter(
            F.col("gain") > tolerance + F.sqrt(2 * len(floors) / F.col("n"))
        ).isEmpty():
            break
        estimates = run_step(estimates)
    return estimates


def with_mahalanobis_distance(
    points: DataFrame, estimates: DataFrame, n_dims: int
) -> DataFrame:
    """Add each point's Mahalanobis ``squared_distance`` from each estimate of its group, or null if there is none."""
    deltas = [F.col("x")[i] - F.col("center")[i] for i in range(n_dims)]
    terms = (
        deltas[i] * deltas[j] * F.col("precision")[i * n_dims + j] * (1 + (i != j))
        for i, j in _upper_triangle_indices(n_dims)
    )
    return (
        look_up(
            points,
            estimates,
            "group",
            "left",
            spread=points.columns,
            max_rows=_MAX_BROADCAST_GROUPS,
        )
        .withColumn("squared_distance", F.abs(sum(terms)))
        .select(*points.columns, "start", "log_det", "squared_distance")
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _upper_triangle_indices(n_dims: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_dims), 2))


def _init_from_quartiles(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Build initial estimates from medians and interquartile ranges, assuming a diagonal covariance."""
    dimensions = range(len(floors))
    quartiles = [
        F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000) for i in dimensions
    ]
    variances = [
        ((q[2] - q[0]) / _INTERQUARTILE_SIGMAS) ** 2 + floors[i] ** 2
        for i, q in enumerate(quartiles)
    ]
    precision = [
        1 / variances[i] if i == j else F.lit(0.0)
        for i, j in product(dimensions, repeat=2)
    ]
    return points.groupBy("group").agg(
        F.lit(-1).alias("start"),
        F.array(*(q[1] for q in quartiles)).alias("center"),
        F.array(*precision).alias("precision"),
        F.lit(math.inf).alias("log_det"),
    )


def _init_from_random_subsets(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Build initial estimates from random subsets small enough that some are likely to contain no outliers."""
    point_hash = F.xxhash64("x")
    sampled = (
        points.withColumn("start", F.pmod(point_hash, F.lit(_RANDOM_STARTS)))
        .withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy("group", "start").orderBy(point_hash)
            ),
        )
        .filter(F.col("draw") <= len(floors) + 2)
    )
    means = [
        F.avg(moment).alias(name) for name, moment in _moments(len(floors)).items()
    ]
    return _with_estimate(
        sampled.groupBy("group", "start").agg(*means), floors, consistency=1.0
    )


def _run_concentration_step(
    scored: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    n_dims = len(floors)
    moments = _moments(len(floors))
    distance_bin = F.floor(F.log(F.col("squared_distance") + 1e-3) * _BINS_PER_LOG_UNIT)
    bins = scored.groupBy(
        "group", "start", F.col("log_det").alias("before"), distance_bin.alias("shell")
    ).agg(
        F.count("*").alias("points"),
        *(F.sum(moment).alias(name) for name, moment in moments.items()),
    )

    trial_window = Window.partitionBy("group", "start")
    support_size = F.col("n") * support
    preceding_count = F.sum("points").over(trial_window.orderBy("shell")) - F.col(
        "points"
    )
    means = (
        bins.withColumn("n", F.sum("points").over(trial_window))
        .withColumn(
            "share",
            F.least((support_size - preceding_count) / F.col("points"), F.lit(1.0)),
        )
        .filter("share > 0")
        .groupBy("group", "start", "n", "before")
        .agg(
            *(
                (F.sum(F.col("share") * F.col(name)) / support_size).alias(name)
                for name in moments
            )
        )
    )
    # Consistency correction: truncating a normal distribution shrinks its covariance by this factor.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )
    estimates = _with_estimate(means, floors, consistency)
    return estimates.withColumn("gain", F.col("before") - F.col("log_det")).drop(
        "before"
    )


def _moments(n_dims: int) -> dict[str, Column]:
    x = F.col("x")
    return {f"m_{i}": x[i] for i in range(n_dims)} | {
        f"m_{i}_{j}": x[i] * x[j] for i, j in _upper_triangle_indices(n_dims)
    }


def _with_estimate(
    means: DataFrame, floors: Sequence[float], consistency: float
) -> DataFrame:
    """Replace the averaged :func:`_moments` columns with ``center``, ``precision`` and ``log_det``."""
    n_dims = len(floors)
    covariance = ", ".join(
        f"(m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j}) * {consistency}D + {floors[i] ** 2 * (i == j)}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    center = F.array(*(f"m_{i}" for i in range(n_dims)))
    inverted = means.withColumns(
        {
            "center": center,
            "inverted": _invert_matrix(F.expr(f"array({covariance})"), n_dims),
        }
    )
    estimate = {
        "precision": F.col("inverted.matrix"),
        "log_det": F.col("inverted.log_det"),
    }
    return inverted.withColumns(estimate).drop("inverted", *_moments(n_dims))


def _invert_matrix(matrix: Column, n_dims: int) -> Column:
    """Return the inverse ``matrix`` and ``log_det`` of a positive definite matrix, using Gauss-Jordan elimination."""

    def eliminate(state: Column, k: Column) -> Column:
        entries = state["matrix"]
        pivot = entries[k * n_dims + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / n_dims).cast("int")
            column = index % n_dims
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value
                    - entries[row * n_dims + k] * entries[k * n_dims + column] / pivot
                )
            )

        return F.struct(
            F.transform(entries, update_entry).alias("matrix"),
            (state["log_det"] + F.log(pivot)).alias("log_det"),
        )

    initial_state = F.struct(matrix.alias("matrix"), F.lit(0.0).alias("log_det"))
    return F.aggregate(F.lit(list(range(n_dims))), initial_state, eliminate)
