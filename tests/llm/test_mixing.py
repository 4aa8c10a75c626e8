from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import queries
from meterflow.llm.mixing import mix_sources, compute_source_weights
from tests.llm.corpus import ROWS
from tests.support import assert_same_rows, get_physical_plan, to_pandas

TOKEN_COUNTS = np.array([1_000_000, 50_000, 2000])


@pytest.fixture(scope="module")
def sources(spark):
    return spark.createDataFrame(
        [(int(tokens),) for tokens in TOKEN_COUNTS], "tokens long"
    ).coalesce(1)


@pytest.fixture(scope="module")
def skewed(spark):
    source_expr = "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 20 < 4 THEN 'books' ELSE 'web' END AS source"
    return spark.range(6000).selectExpr(
        "id AS doc_id", "'' AS text", source_expr, "1 + id * 7919 % 101 AS n"
    )


def test_exponent_achieves_target_entropy(sources):
    weights_pdf = to_pandas(
        compute_source_weights(sources, target_entropy=0.7, max_epochs=1000)
    )
    powers = TOKEN_COUNTS ** weights_pdf.exponent[0]
    assert list(weights_pdf.weight) == pytest.approx(powers / powers.sum())
    assert -(weights_pdf.weight * np.log(weights_pdf.weight)).sum() / np.log(
        3
    ) == pytest.approx(0.7, abs=1e-5)


def test_max_epochs_takes_precedence(sources):
    assert to_pandas(
        compute_source_weights(sources, max_epochs=3)
    ).epochs.max() == pytest.approx(3, abs=1e-3)
    with pytest.raises(ValueError, match="cannot be drawn"):
        compute_source_weights(sources, budget=10**7)


def test_source_quotas_are_sampled_evenly_regardless_of_partitioning(skewed):
    def sample_mixture(docs, seed=0):
        return mix_sources(
            docs, tokens=F.col("n"), budget=400_000, target_entropy=0.8, seed=seed
        )

    mixed_pdf = to_pandas(sample_mixture(skewed))
    input_counts = to_pandas(skewed).fillna("none").source.value_counts()
    for source, rows in mixed_pdf.fillna("none").groupby("source"):
        assert abs(rows.n.sum() - 400_000 * rows.source_weight.iloc[0]) <= 51
        sample_counts = rows.doc_id.value_counts()
        assert (
            sample_counts.max()
            - (sample_counts.min() if len(sample_counts) == input_counts[source] else 0)
            <= 1
        )
        assert rows.n[rows.turn < 0.5].sum() / rows.n.sum() == pytest.approx(
            0.5, abs=0.05
        )
    assert (
        mixed_pdf.epoch.max() >= 2
        and not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    )
    assert_same_rows(sample_mixture(skewed.repartition(5)), mixed_pdf)
    assert sorted(to_pandas(sample_mixture(skewed, seed=1)).doc_id) != sorted(
        mixed_pdf.doc_id
    )


def test_proportional_mixture_keeps_each_edge_case_row_once_without_shuffle(odd_docs):
    mixed_df = mix_sources(odd_docs, target_entropy=0)
    assert mixed_df.columns == [*odd_docs.columns, "source_weight"]
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "hashpartitioning")
    )
    expected = Counter((row.get("doc_id"), row.get("text"), 0, "extra") for row in ROWS)
    assert (
        Counter(mixed_df.select("doc_id", "text", "epoch", "tokens").collect())
        == expected
    )


def test_query_meets_token_budget(spark, small_dir, sample_texts):
    mixed_pdf = to_pandas(queries.source_mixture(spark, small_dir))
    assert mixed_pdf.n_tokens.sum() == pytest.approx(
        sum(len(text.split()) + 1 for text in sample_texts.values()), rel=0.05
    )


def test_empty_input_returns_empty_mixture(no_docs):
    assert mix_sources(no_docs, budget=100).collect() == []
