import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow.llm import lookups, voronoi
from meterflow.llm.jaccard_join import cluster_by_jaccard
from meterflow.llm.lookups import look_up, salted_join
from meterflow.llm.mixing import mix_sources
from meterflow.llm.robust import with_mahalanobis_distance
from meterflow.llm.simhash import count_near_duplicates
from meterflow.llm.suffix_dedup import repeated_spans
from meterflow.session import session_settings
from tests.llm import brute_force
from tests.llm.corpus import mutate_text, make_documents_from_texts, generate_text


def collect_multiset(df) -> Counter:
    return Counter(map(repr, df.collect()))


@pytest.fixture
def outgrow_broadcasts(monkeypatch):
    """Return a function that simulates a large corpus by treating all subsequent lookups as too large to broadcast."""

    def disable_broadcasts() -> None:
        monkeypatch.setattr(lookups, "_fits", lambda lookup, max_rows: False)
        monkeypatch.setattr(voronoi, "_BROADCAST_SHINGLES", -1)

    return disable_broadcasts


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(3000, numPartitions=2).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 3000, 2, numPartitions=2).selectExpr(
        "CAST(id AS int) AS key", "-id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert collect_multiset(
        salted_join(skewed, lookup, ["key"], how, spread=["id"])
    ) == collect_multiset(skewed.join(lookup, "key", how))


def test_salted_join_handles_empty_input_on_either_side(skewed, lookup):
    assert salted_join(skewed.limit(0), lookup, ["key"], spread=["id"]).isEmpty()
    assert (
        salted_join(
            skewed, lookup.limit(0), ["key"], "left_anti", spread=["id"]
        ).count()
        == 3000
    )


def test_lookup_too_large_to_broadcast_avoids_partition_skew(
    spark, skewed, lookup, as_on_a_cluster
):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = look_up(skewed, lookup, "key", "left", spread=["id"], max_rows=100)
        partition_sizes = Counter(
            row.task
            for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 500


def test_near_duplicates_without_broadcasts(spark, outgrow_broadcasts):
    rng = random.Random(1)
    original = generate_text(rng, 70)
    texts = dict(
        enumerate(
            [original] * 10
            + [mutate_text(rng, original, 1) for _ in range(10)]
            + [""] * 10
        )
    )
    outgrow_broadcasts()
    actual = cluster_by_jaccard(
        make_documents_from_texts(spark, texts), leaf_points=4
    ).collect()
    expected = brute_force.jaccard_classes(texts, 5, "0.8")
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, *values) for doc_id, values in expected.items()
    )


@pytest.mark.parametrize("operator", [repeated_spans, mix_sources])
def test_edge_case_results_are_unchanged_without_broadcasts(
    odd_docs, outgrow_broadcasts, operator
):
    expected = collect_multiset(operator(odd_docs))
    outgrow_broadcasts()
    assert expected and collect_multiset(operator(odd_docs)) == expected


def test_mahalanobis_distance_without_broadcasts(spark, skewed, outgrow_broadcasts):
    points = skewed.selectExpr("id", "key AS group", "array(CAST(id AS double)) AS x")
    estimates = spark.range(1).selectExpr(
        "id AS group",
        "0 AS start",
        "0D AS log_det",
        "array(3D) AS center",
        "array(2D) AS precision",
    )
    outgrow_broadcasts()
    actual = (
        with_mahalanobis_distance(points, estimates, 1)
        .select("id", "squared_distance")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, None if i % 3 else 2 * (i - 3) ** 2) for i in range(3000)
    ]


def test_hamming_neighbours_without_broadcasts(spark, outgrow_broadcasts):
    fingerprints = dict(enumerate([7] * 20 + list(range(40))))
    outgrow_broadcasts()
    result_df = count_near_duplicates(
        spark.createDataFrame(
            list(fingerprints.items()), "doc_id long, fingerprint long"
        ),
        page_size=8,
    )
    expected = [
        (i, sum((left ^ right).bit_count() <= 3 for right in fingerprints.values()) - 1)
        for i, left in fingerprints.items()
    ]
    assert (
        sorted(map(tuple, result_df.select("doc_id", "n_near").collect())) == expected
    )
