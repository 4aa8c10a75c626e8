"""Rolling mean and standard deviation computed from a small number of lags.

Spark re-aggregates a sliding window frame for every row. Instead, this module computes partial
moments over a short chunk ending at each row, then merges the chunks that cover the window (Chan,
Golub and LeVeque 1979). This is about twice as fast and avoids the precision loss of running sums.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F


def with_rolling_moments(
    df: DataFrame, value: str, window: WindowSpec, span: int
) -> DataFrame:
    """Add ``rolling_count``, ``rolling_mean`` and ``rolling_std`` of ``value`` over the last ``span`` rows.

    Nulls are ignored. ``rolling_std`` is the sample standard deviation, so it needs at least two values.
    """
    # Minimise the number of lags: one per row in a chunk, plus three per additional chunk.
    chunk_size = min(
        (n for n in range(1, span + 1) if span % n == 0),
        key=lambda n: n + 3 * span // n,
    )
    partial_df = _add_partial_moments(df, value, window, chunk_size)
    merged_df = _merge_partial_moments(partial_df, window, range(0, span, chunk_size))
    return merged_df.select(*df.columns, "rolling_count", "rolling_mean", "rolling_std")


def _add_partial_moments(
    df: DataFrame, value: str, window: WindowSpec, chunk_size: int
) -> DataFrame:
    """Add the count, mean and sum of squared deviations over the last ``chunk_size`` rows."""
    lags = {
        f"_value{offset}": F.lag(value, offset).over(window)
        for offset in range(1, chunk_size)
    }
    value_cols = [value, *lags]
    count_sql = _sum_sql(f"int({name} IS NOT NULL)" for name in value_cols)
    return (
        df.withColumns(lags)
        .withColumn("_count0", F.expr(count_sql))
        .withColumn("_mean0", F.expr(f"try_divide({_sum_sql(value_cols)}, _count0)"))
        .withColumn(
            "_scatter0",
            F.expr(
                _sum_sql(_squared_deviation_sql(name, "_mean0") for name in value_cols)
            ),
        )
    )


def _merge_partial_moments(
    df: DataFrame, window: WindowSpec, offsets: range
) -> DataFrame:
    """Merge the partial moments at the given lag offsets into rolling statistics."""
    moments = ("_count", "_mean", "_scatter")
    lags = {
        f"{moment}{lag}": F.lag(f"{moment}0", lag).over(window)
        for lag in offsets[1:]
        for moment in moments
    }
    total = _sum_sql(f"_count{lag} * _mean{lag}" for lag in offsets)
    sum_sq_dev = _sum_sql(
        f"_scatter{lag} + _count{lag} * {_squared_deviation_sql(f'_mean{lag}', 'rolling_mean')}"
        for lag in offsets
    )
    return (
        df.withColumns(lags)
        .withColumn(
            "rolling_count", F.expr(_sum_sql(f"_count{lag}" for lag in offsets))
        )
        .withColumn("rolling_mean", F.expr(f"try_divide({total}, rolling_count)"))
        .withColumn(
            "rolling_std",
            F.expr(f"sqrt(try_divide({sum_sq_dev}, greatest(rolling_count - 1, 0)))"),
        )
    )


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(f'coalesce({term}, 0)' for term in terms)})"


def _squared_deviation_sql(value: str, mean: str) -> str:
    return f"(({value} - {mean}) * ({value} - {mean}))"
