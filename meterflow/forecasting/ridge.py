"""Per-meter and pooled ridge regression, solved from Gram matrices aggregated in Spark.

Spark ML fits one model per job, which does not scale to millions of meters. A least-squares fit needs
only the sums of products of its columns, and those are additive across partitions. Each task therefore
computes a small partial Gram matrix per meter, Spark sums them, and NumPy solves for the weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.forecasting.arrays import to_lists, to_matrix
from meterflow.forecasting.supervised import FEATURES, is_train
from meterflow.operators.series import SeriesLayout

# The order of a model's ``weights``.
TERMS = ("intercept", *FEATURES)

# Columns of the augmented Gram matrix [X'X | X'y] from which a model is solved.
_COLUMNS = (*TERMS, "target")


def fit_ridge(train_df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit a ridge model for each meter and return one row per meter with ``train_rows`` and ``weights``.

    The weights minimise the sum of squared errors plus an L2 penalty of strength ``alpha``, which must be positive.
    Features are not scaled and the intercept is not penalised.
    """

    @F.arrow_udf("array<double>")
    def solve(products: pa.Array) -> pa.Array:
        gram_matrices = to_matrix(products, len(TERMS) * len(_COLUMNS)).reshape(
            -1, len(TERMS), len(_COLUMNS)
        )
        return to_lists(_solve_ridge(gram_matrices, alpha))

    # Group by matrix row; summing the whole matrix in one group would need too many aggregates for codegen.
    matrix_row = F.expr(
        f"array({', '.join(f'sum(line[{column}])' for column in range(len(_COLUMNS)))})"
    )
    gram_matrix = F.flatten(
        F.sort_array(F.collect_list(F.struct("term", "line")))["line"]
    )
    return (
        train_df.select(
            F.col("source_id").cast("long"),
            *(F.col(name).cast("double") for name in _COLUMNS[1:]),
        )
        .sortWithinPartitions("source_id")
        .mapInArrow(
            _compute_partial_gram_matrices,
            "source_id long, products array<array<double>>",
        )
        .select("source_id", F.posexplode("products").alias("term", "line"))
        .groupBy("source_id", "term")
        .agg(matrix_row.alias("line"))
        .groupBy("source_id")
        .agg(gram_matrix.alias("products"))
        .select(
            "source_id",
            F.col("products")[0].cast("long").alias("train_rows"),
            solve("products").alias("weights"),
        )
    )


def fit_pooled_ridge(train_df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit a single model across all meters. The result is empty if there are no training rows."""
    return fit_ridge(train_df.withColumn("source_id", F.lit(0)), alpha).drop(
        "source_id"
    )


def weights_by_term(models: DataFrame) -> DataFrame:
    """Explode each model's weights into one row per term for readability."""
    key_columns = models.drop("weights", "train_rows").columns
    terms = F.explode(F.map_from_arrays(F.lit(list(TERMS)), "weights"))
    return models.select(*key_columns, terms.alias("term", "weight"), "train_rows")


def ridge_prediction() -> Column:
    """Build the prediction expression for supervised rows already joined with their meter's ``weights``."""
    weighted_terms = [
        f"weights[{index}] * {name}" for index, name in enumerate(FEATURES, 1)
    ]
    return F.expr(" + ".join(["weights[0]", *weighted_terms]))


def fit_and_predict(
    supervised: DataFrame, series: SeriesLayout, wanted: Column, alpha: float = 1.0
) -> DataFrame:
    """Fit each meter that has training rows and return its ``wanted`` rows, replacing features with ``predicted``."""
    eligible_df = supervised.filter(~F.col("is_new"))
    with_weights = series.attach(
        eligible_df.filter(wanted), fit_ridge(eligible_df.filter(is_train()), alpha)
    )
    return with_weights.select(
        *supervised.drop(*FEATURES).columns, ridge_prediction().alias("predicted")
    )


def _compute_partial_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a partial Gram matrix for each meter in each batch. Rows must be sorted by meter."""
    for batch in batches:
        meter_ids, starts = np.unique(batch["source_id"], return_index=True)
        values = np.column_stack([np.ones(len(batch)), *batch.columns[1:]])
        gram_matrices = np.stack(
            [rows[:, :-1].T @ rows for rows in np.split(values, starts[1:])]
        )
        yield pa.record_batch(
            {"source_id": meter_ids, "products": to_lists(gram_matrices)}
        )


def _solve_ridge(gram_matrices: np.ndarray, alpha: float) -> np.ndarray:
    """Solve for the weights of a batch of models. The first row of each Gram matrix holds the column sums."""
    sums = gram_matrices[:, 0, 1:]
    means = sums / gram_matrices[:, 0, :1]
    centred = gram_matrices[:, 1:, 1:] - sums[:, :-1, None] * means[:, None, :]
    # In the eigenbasis the system cannot be singular, even for a stuck meter with huge readings.
    eigenvalues, eigenvectors = np.linalg.eigh(centred[:, :, :-1])
    eigenbasis_slopes = np.einsum("mfd,mf->md", eigenvectors, centred[:, :, -1]) / (
        np.maximum(eigenvalues, 0) + alpha
    )
    slopes = np.einsum("mfd,md->mf", eigenvectors, eigenbasis_slopes)
    return np.column_stack(
        [means[:, -1] - np.sum(slopes * means[:, :-1], axis=1), slopes]
    )
