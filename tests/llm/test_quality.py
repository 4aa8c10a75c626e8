import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries
from meterflow.llm.quality import evaluate_quality
from meterflow.llm.robust import chi_square_quantile, fit_mcd, with_mahalanobis_distance
from tests.llm import brute_force
from tests.llm.corpus import ROWS, documents, generate_text
from tests.support import to_pandas


def expected_base_result(doc_id: int | None, text: str | None) -> tuple:
    statistics = brute_force.compute_base_statistics(text)
    return (
        doc_id,
        *statistics,
        statistics[0] < 20 or 100 * statistics[-1] > 30 * statistics[0],
    )


def test_small_edge_case_corpus_uses_only_base_rules(odd_docs):
    results = evaluate_quality(odd_docs).drop("n_lines", "n_non_letters").collect()
    expected = Counter(
        expected_base_result(row.get("doc_id"), row.get("text")) for row in ROWS
    )
    assert Counter(row[:7] for row in results) == expected
    assert all(row.kept != row.base_failed and row.distance is None for row in results)


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, data_dir):
    result_df = queries.quality_filter_results(spark, data_dir)
    texts = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(row[:7] for row in result_df.collect()) == sorted(
        expected_base_result(*row) for row in texts
    )
    labelled_pdf = to_pandas(
        result_df.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    assert not (labelled_pdf.kept & labelled_pdf.base_failed).any()
    pass_rates = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.5


def test_baseline_is_per_source_and_falls_back_to_language_for_small_sources(spark):
    rng = random.Random(0)
    doc_specs = [("web", " ")] * 300 + [("tables", " | ")] * 60
    doc_specs += [("web", " | "), ("tables", " "), ("new", " | "), ("new", " ")]
    rows = [
        {
            "doc_id": doc_id,
            "text": generate_text(rng, rng.randint(80, 300)).replace(" ", separator),
            "source": source,
        }
        for doc_id, (source, separator) in enumerate(doc_specs)
    ]
    result_df = evaluate_quality(documents(spark, rows), min_group=50)
    assert sorted(row.doc_id for row in result_df.where("NOT kept").collect()) == [
        360,
        361,
        362,
    ]


def test_mcd_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([5, 0, -5], covariance, 4000)
    # Add multivariate outliers that are not extreme in any single dimension.
    values = np.vstack([inliers, rng.normal([6.5, -1.5, -5], 0.3, (1000, 3))])
    points = spark.createDataFrame(
        pa.table({"id": range(5000), "group": [0] * 5000, "x": list(values)})
    )
    estimates = fit_mcd(points, floors=[1e-3] * 3)

    (estimate,) = estimates.collect()
    precision = np.reshape(estimate.precision, (3, 3))
    centered = values - estimate.center
    fitted_covariance = np.linalg.inv(precision)
    assert estimate.center == pytest.approx([5, 0, -5], abs=0.15)
    assert fitted_covariance / fitted_covariance[0, 0] == pytest.approx(
        covariance, abs=0.3
    )
    assert estimate.log_det == pytest.approx(np.log(np.linalg.det(fitted_covariance)))
    distances = (
        to_pandas(with_mahalanobis_distance(points, estimates, 3))
        .sort_values("id")
        .squared_distance.to_numpy()
    )
    assert distances == pytest.approx(
        np.einsum("ni,ij,nj->n", centered, precision, centered)
    )
    assert (
        np.median(distances[4000:])
        > chi_square_quantile(0.999, 3)
        == pytest.approx(16.266, abs=1e-3)
    )


def test_empty_input_returns_no_results(no_docs):
    assert evaluate_quality(no_docs).collect() == []
