"""Exact Jaccard set-similarity self-join using recursive Voronoi partitioning.

Each region is split around a few pivots, and each point's home cell is that of its nearest pivot. If a neighbour within
``radius`` belongs to another cell, then by the triangle inequality that cell's pivot is at most twice the radius
farther from the point than its own pivot. The point is replicated to cells within that bound, but only those with a
higher index than its home cell, since otherwise the neighbour is replicated instead. Cells are split recursively while
doing so reduces the number of comparisons (Jacox and Samet, 2008; Das Sarma, He and Chaudhuri, 2014).

Each point has a ``region``, an ``id``, a set of ``shingles``, a ``copies`` count and replication markers in ``marks``.
Pairs that share a marker are skipped because they are compared elsewhere, so every pair is counted exactly once.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import flatten_lists, parent_indices, run_start_mask
from meterflow.llm.components import find_local_roots
from meterflow.llm.expressions import let, index_array
from meterflow.llm.lookups import look_up, salted_join
from meterflow.operators.frames import union_all
from meterflow.sources.files import materialize

_PIVOTS = 8
# Split a region only if that reduces its candidate pairs to at most this fraction.
_WORTHWHILE = 0.75
_BLOCK_SHINGLES = 500_000
_BROADCAST_SHINGLES = 2_000_000
_COLUMNS_AT_ONCE = 2048
_POINT = ("id", "shingles", "copies")


def join_regions(
    points: DataFrame, threshold: Fraction, leaf_points: int, block_points: int
) -> DataFrame:
    """Match points within each region whose Jaccard similarity is at least ``threshold``.

    Returns a row per point and leaf tile in which it has matches: ``node`` is its ID, ``n_links`` the total copies
    matched, and ``root`` the smallest ID in its local connected component. Pairs are never shuffled.
    """
    tiles = union_all(
        _tiles(leaves, block_points)
        for leaves in _iter_leaf_regions(points, float(1 - threshold), leaf_points)
    )
    return tiles.groupBy("region", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, threshold), "node long, root long, n_links long"
    )


def _iter_leaf_regions(
    points: DataFrame, radius: float, leaf_points: int
) -> Iterator[DataFrame]:
    """Yield the points in each level's leaf regions, along with their region sizes."""
    while True:
        shingle_count = F.sum(F.size("shingles")).alias("load")
        region_sizes = materialize(
            points.groupBy("region").agg(F.count("*").alias("n"), shingle_count)
        )
        points = look_up(points, region_sizes, "region", spread=["id"])
        if region_sizes.filter(F.col("n") > leaf_points).isEmpty():
            yield points
            return

        cells = materialize(
            _assign_cells(points.filter(F.col("n") > leaf_points), radius)
        )
        cells = cells.withColumn("cell", F.explode("cells"))
        cell_fractions = cells.groupBy("region", "cell").agg(
            F.sum(1 / F.col("n")).alias("share")
        )
        pair_fractions = cell_fractions.groupBy("region").agg(
            F.sum(F.pow("share", 2)).alias("share")
        )
        split_regions = materialize(
            pair_fractions.filter(F.col("share") <= _WORTHWHILE).select("region")
        )
        if split_regions.isEmpty():
            yield points
            return

        yield look_up(points, split_regions, "region", "left_anti", spread=["id"])
        subregion = F.xxhash64("region", "cell")
        marks = F.when(F.col("cell") == F.col("cells")[0], F.col("marks")).otherwise(
            F.array_append("marks", subregion)
        )
        cells = look_up(cells, split_regions, "region", spread=["id"])
        points = cells.select(subregion.alias("region"), *_POINT, marks.alias("marks"))


def _jaccard_distance(left: Column, right: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left, right))
    return let(
        intersection_size,
        lambda overlap: 1 - overlap / (F.size(left) + F.size(right) - overlap),
    )


def _select_pivots(points: DataFrame, radius: float) -> DataFrame:
    """Sample pseudo-random pivots per region, over ``2 * radius`` apart since closer ones cannot separate points."""

    def add_if_distant(pivots: Column, candidate: Column) -> Column:
        is_distant = F.forall(
            pivots, lambda pivot: _jaccard_distance(pivot, candidate) > 2 * radius
        )
        return F.when(is_distant, F.concat(pivots, F.array(candidate))).otherwise(
            pivots
        )

    sample_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("region", "id"))
    )
    candidates = F.sort_array(F.collect_list(F.struct("draw", "shingles")))["shingles"]
    return (
        points.withColumn("draw", sample_rank)
        .filter(F.col("draw") <= _PIVOTS)
        .groupBy("region")
        .agg(
            F.aggregate(
                candidates, F.array().cast("array<array<long>>"), add_if_distant
            ).alias("pivots")
        )
    )


def _assign_cells(points: DataFrame, radius: float) -> DataFrame:
    """Add ``cells``: the nearest pivot's index, followed by higher pivot indices within the replication bound."""
    pivots = materialize(_select_pivots(points, radius))
    if pivots.agg(F.sum(F.size(F.flatten("pivots")))).first()[0] <= _BROADCAST_SHINGLES:
        points = points.join(F.broadcast(pivots), "region")
    else:
        points = salted_join(points, pivots, ["region"], spread=["id"])

    def select_cells(distances: Column) -> Column:
        # Break ties by the last pivot, so a point disjoint from every pivot is not replicated.
        min_distance = F.array_min(distances)
        home_cell = F.size(distances) - F.array_position(
            F.reverse(distances), min_distance
        )
        bound = min_distance + 2 * radius + 1e-9
        return F.filter(
            index_array(F.size(distances)),
            lambda cell: (cell >= home_cell) & (distances[cell] <= bound),
        )

    distances = F.transform(
        "pivots", lambda pivot: _jaccard_distance(F.col("shingles"), pivot)
    )
    return points.withColumn("cells", let(distances, select_cells)).drop("pivots")


def _tiles(leaves: DataFrame, block_points: int) -> DataFrame:
    """Assign points to block pairs, spreading large unsplittable regions (e.g. a dense cluster) across tasks."""
    num_blocks = F.least(
        F.ceil(F.greatest(F.col("n") / block_points, F.col("load") / _BLOCK_SHINGLES)),
        "n",
    )
    return (
        leaves.withColumn("block", F.pmod(F.xxhash64("id"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select("region", "low", "high", "block", "marks", *_POINT)
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    left, right = (block == tile[side][0].as_py() for side in ("low", "high"))
    shingles, offsets = flatten_lists(tile["shingles"])

    sizes = np.diff(offsets)
    overlaps = _compute_intersection_sizes(shingles, offsets, left, right)
    matches = (
        overlaps * threshold.denominator
        >= (sizes[left, None] + sizes[right] - overlaps) * threshold.numerator
    )
    matches &= (
        _compute_intersection_sizes(*flatten_lists(tile["marks"]), left, right) == 0
    )
    if np.array_equal(left, right):
        matches = np.triu(matches, 1)

    match_counts = np.zeros(len(ids), np.int64)
    match_counts[left] += matches @ copies[right]
    match_counts[right] += copies[left] @ matches
    rows, columns = np.nonzero(matches)
    roots = find_local_roots(
        len(ids), np.flatnonzero(left)[rows], np.flatnonzero(right)[columns]
    )
    return pa.table({"node": ids, "root": ids[roots], "n_links": match_counts}).filter(
        match_counts > 0
    )


def _compute_intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrices of the repeated values."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_repeated = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = parent_indices(offsets)[order[is_repeated]]
    columns = np.cumsum(is_run_start[is_repeated]) - 1
    overlaps = np.zeros((left.sum(), right.sum()), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(columns // _COLUMNS_AT_ONCE)), len(columns)]
    ):
        chunk_columns = columns[start:end] % _COLUMNS_AT_ONCE
        incidence = np.zeros((len(left), chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:end], chunk_columns] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
