import random
from fractions import Fraction
from itertools import pairwise

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import jaccard_join, queries, queries_sql, voronoi
from meterflow.llm.components import connected_components, find_local_roots
from meterflow.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from meterflow.llm.shingles import build_shingle_sets
from meterflow.sources.files import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    TEXTS,
    mutate_text,
    make_documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows


def collect_by_id(clusters_df) -> dict:
    rows = clusters_df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}


def generate_near_duplicates(seed: int, families: int, members: int) -> dict[int, str]:
    """Generate texts by chaining small edits, so that distances vary widely and many fall near the threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(families):
        variants = [generate_text(rng, 70)]
        while len(variants) < members:
            variants.append(
                mutate_text(rng, rng.choice(variants[-3:]), rng.randint(0, 2))
            )
        texts += variants
    return dict(enumerate(rng.sample(texts, len(texts))))


def test_near_duplicate_clusters_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.NEAR_DUPLICATE_CLUSTERS).to_arrow_table()
    assert_same_rows(queries.near_duplicate_clusters(spark, data_dir), expected)


def test_edge_case_clusters_match_brute_force(odd_docs):
    assert collect_by_id(cluster_by_jaccard(odd_docs)) == brute_force.jaccard_classes(
        TEXTS, 5, "0.8"
    )


def test_small_leaves_and_blocks_do_not_drop_or_duplicate_edges(spark):
    texts = generate_near_duplicates(1, families=3, members=60)
    clusters_df = cluster_by_jaccard(
        make_documents_from_texts(spark, texts),
        shingle_words=3,
        threshold=0.9,
        leaf_points=6,
        block_points=4,
    )
    assert collect_by_id(clusters_df) == brute_force.jaccard_classes(texts, 3, "0.9")


def test_multilevel_pivot_partitioning_preserves_all_edges(spark, monkeypatch):
    texts = generate_near_duplicates(2, families=5, members=50)
    texts = dict(enumerate(sorted(set(texts.values()))))
    points_df = build_shingle_sets(
        make_documents_from_texts(spark, texts), 3
    ).selectExpr(
        "0L AS region",
        "doc_id AS id",
        "shingles",
        "1L AS copies",
        "CAST(array() AS array<long>) AS marks",
    )
    level_dfs, original_tiles = [], voronoi._tiles
    monkeypatch.setattr(
        voronoi,
        "_tiles",
        lambda leaves_df, size: level_dfs.append(leaves_df)
        or original_tiles(leaves_df, size),
    )
    edges_df = voronoi.join_regions(
        materialize(points_df), Fraction("0.9"), leaf_points=16, block_points=100
    )

    expected_degrees = {
        doc_id: stats[2]
        for doc_id, stats in brute_force.jaccard_classes(texts, 3, "0.9").items()
        if stats[2]
    }
    assert dict(edges_df.groupBy("node").sum("n_links").collect()) == expected_degrees
    assert len(level_dfs) >= 3 and all(
        level_df.filter("n > 100").isEmpty() for level_df in level_dfs
    )


def test_only_frequent_shingles_are_joined_back_to_all_postings(spark, monkeypatch):
    # Synthetic near-duplicate pairs that all share the same three-word prefix.
    texts = {
        doc_id: " ".join(
            [
                "all",
                "have",
                "these",
                *(f"p{doc_id // 2}w{i}" for i in range(20 + doc_id % 2)),
            ]
        )
        for doc_id in range(1000)
    }
    lookup_row_counts = []
    original_look_up = jaccard_join.look_up

    def spy_look_up(df, lookup_df, *args, **kwargs):
        if "size" in df.columns:
            lookup_row_counts.append(lookup_df.count())
        return original_look_up(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "look_up", spy_look_up)
    actual = collect_by_id(
        cluster_by_jaccard(
            make_documents_from_texts(spark, texts), shingle_words=1, threshold=0.9
        )
    )
    assert actual == {
        doc_id: (23 + doc_id % 2, doc_id - doc_id % 2, 1) for doc_id in texts
    }
    assert lookup_row_counts == [3]


def test_threshold_is_inclusive_and_one_document_per_cluster_is_kept(spark):
    words = [f"w{i}" for i in range(10)]
    texts = {
        doc_id: " ".join(words[:length])
        for doc_id, length in {1: 10, 2: 9, 3: 8}.items()
    }
    docs_df = make_documents_from_texts(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1, threshold=0.9)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 3]


def test_empty_input_has_no_clusters_and_zero_threshold_is_rejected(no_docs):
    assert cluster_by_jaccard(no_docs).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(no_docs, threshold=0)


def test_connected_components_of_long_paths_match_brute_force(spark):
    nodes = random.Random(3).sample(range(40), 40)
    edges = [
        (max(pair), min(pair)) for i, pair in enumerate(pairwise(nodes)) if i != 25
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in brute_force.find_connected_components(nodes, edges).items()
        if node != root
    }


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_find_local_roots_matches_brute_force(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(find_local_roots(30, src, dst))
    ) == brute_force.find_connected_components(range(30), edges)
