"""Near-duplicate clustering using an exact similarity join on shingle sets under Jaccard distance.

Unrelated documents are all at a distance of almost 1 from each other, so documents are ineffective pivots for a whole
corpus: every point falls into every window. The first Voronoi partitioning therefore uses single-shingle sets as pivots.
A document is equidistant from all of its own shingles, with ties broken by rarity. Reaching the cell of its k-th rarest
means dropping the k - 1 rarer ones, a distance of (k - 1) / size. The intersection of two matching documents is within
the radius of both, so they share a cell if each is replicated to the cells within that radius. These windows are the
prefixes used in prefix filtering. Within the resulting regions distances do vary, so :mod:`meterflow.llm.voronoi`
continues with documents as pivots and finds every matching pair.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.documents import deduplicate_by_id, get_document_texts
from meterflow.llm.lookups import look_up
from meterflow.llm.runtime import working_space
from meterflow.llm.shingles import build_shingle_sets
from meterflow.llm.voronoi import join_regions
from meterflow.operators.frames import broadcast_if_small, union_all
from meterflow.sources.files import materialize

# A shingle is frequent if it occurs at least _FREQUENT_HITS times in a 1 / _ONE_IN sample of the points.
_FREQUENT_HITS, _ONE_IN = 4, 64
# Shingles are counted in this many hash buckets, so that only one bucket's shuffle data is on disk at a time.
_COUNTING_PASSES = 2


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    leaf_points: int = 32,
    block_points: int = 768,
) -> DataFrame:
    """Cluster documents by matching all pairs whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``n_links`` (its number of matches, including exact duplicates). No match is missed; shingles are
    compared by 64-bit hash, and the threshold is checked with integer arithmetic. Regions of up to ``leaf_points`` are
    not split, and each task compares two blocks of about ``block_points`` documents. Neither affects the result.

    Documents with identical sets are collapsed into one point. Null and empty texts have no shingles and no matches,
    and each text forms one set regardless of length. Ids follow :func:`~meterflow.llm.documents.deduplicate_by_id`;
    other columns are ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    with working_space(docs.sparkSession) as keep_result:
        texts = get_document_texts(docs)
        isolated = materialize(
            _find_isolated_documents(
                build_shingle_sets(texts, shingle_words), similarity
            )
        )
        candidate_ids = materialize(
            texts.select("doc_id").join(isolated, "doc_id", "left_anti")
        )
        sets = build_shingle_sets(
            texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"),
            shingle_words,
        )
        sets = materialize(
            sets.withColumn("n_shingles", F.size("shingles").cast("long"))
        )

        by_digest = sets.filter("n_shingles > 0").groupBy("digest")
        unique_sets = materialize(
            by_digest.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
        )
        points = sets.select(F.col("doc_id").alias("id"), "shingles").join(
            broadcast_if_small(unique_sets), "id"
        )
        regions = _build_initial_regions(points.drop("digest"), similarity)
        edges = materialize(
            join_regions(regions, similarity, leaf_points, block_points)
        )

        roots = connected_components(edges.filter("root < node")).withColumnRenamed(
            "node", "id"
        )
        degrees = edges.groupBy(F.col("node").alias("id")).agg(
            F.sum("n_links").alias("degree")
        )
        unique_sets = materialize(
            unique_sets.join(roots, "id", "left").join(degrees, "id", "left")
        )
        clustered = look_up(
            sets.drop("shingles"), unique_sets, "digest", "left", spread=["doc_id"]
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "id", "doc_id").alias("component_id"),
            (F.coalesce("degree", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
                "n_links"
            ),
        )
        return keep_result(
            clustered.union(isolated.select("doc_id", "n_shingles", "doc_id", F.lit(0)))
        )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_by_jaccard` cluster, with all its columns."""
    clusters = cluster_by_jaccard(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    duplicate_ids = clusters.filter("component_id < doc_id").select("doc_id")
    return deduplicate_by_id(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _min_overlap(size: Column, similarity: Fraction) -> Column:
    """Return the minimum number of shingles that a set of this size must share with any matching set."""
    scaled = size.cast("long") * similarity.numerator + similarity.denominator - 1
    return F.call_function("div", scaled, F.lit(similarity.denominator))


def _find_isolated_documents(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Find documents with too many unshared shingles to match any other document.

    A slice of the hash range slightly wider than the radius is enough to prove this for most documents, which avoids
    shuffling the remaining shingles. Documents that are not pruned here go through the join with their full sets.
    """
    max_hash = int(min(1, (1 - similarity) * Fraction(3, 2)) * (2**64 - 1)) - 2**63
    return (
        sets.select(
            "doc_id", F.size("shingles").cast("long").alias("n_shingles"), "shingles"
        )
        .withColumn("shingle", F.explode("shingles"))
        .filter(F.col("shingle") <= max_hash)
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(
            F.col("n_shingles") - F.col("count")
            < _min_overlap(F.col("n_shingles"), similarity)
        )
        .drop("count")
    )


def _build_shared_postings(points: DataFrame) -> DataFrame:
    """Return a point's ``id`` and ``size`` for each ``shingle`` it shares, with the document frequency as ``count``.

    The postings are shuffled once and counted within each partition. Frequent shingles would cause skew, so their
    postings are salted by id and all get the same estimated count. The counts only define a global shingle order, and
    any order finds every match.
    """
    postings = points.select("id", F.size("shingles").alias("size"), "shingles")
    postings = postings.select("id", "size", F.explode("shingles").alias("shingle"))
    sample_counts = (
        postings.filter(F.pmod(F.xxhash64("id"), F.lit(_ONE_IN)) == 0)
        .groupBy("shingle")
        .count()
    )
    frequent = materialize(sample_counts.filter(F.col("count") >= _FREQUENT_HITS))
    joined = look_up(postings, frequent, "shingle", "left", spread=["id"])

    salted_window = Window.partitionBy(
        "shingle", F.when(F.col("count").isNotNull(), F.col("id"))
    )
    doc_freq = F.coalesce(F.col("count") * _ONE_IN, F.count("*").over(salted_window))
    buckets = (
        joined.filter(F.pmod("shingle", F.lit(_COUNTING_PASSES)) == bucket)
        for bucket in range(_COUNTING_PASSES)
    )
    return union_all(
        materialize(bucket.withColumn("count", doc_freq).filter("count > 1"))
        for bucket in buckets
    )


def _build_initial_regions(points: DataFrame, similarity: Fraction) -> DataFrame:
    """Replicate the points to the single-shingle cells within their radius.

    Near-duplicates share most of their cells, so cells with the same smallest member are merged into one region and a
    point's set is sent to a few regions instead of all its cells. A pair is counted only in its first shared region.
    """
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    cells = materialize(
        _build_shared_postings(points)
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") >= _min_overlap(F.col("size"), similarity))
        .select("id", "shingle")
    )

    cell_stats = cells.groupBy("shingle").agg(
        F.min("id").alias("leader"), F.count("*").alias("members")
    )
    regions = materialize(
        cell_stats.filter("members > 1").select(
            "shingle", F.xxhash64("leader").alias("region")
        )
    )
    point_regions = look_up(cells, regions, "shingle", spread=["id"]).groupBy("id")
    point_regions = point_regions.agg(
        F.sort_array(F.collect_set("region")).alias("regions")
    )
    return (
        materialize(points.join(point_regions, "id"))
        .select("*", F.posexplode("regions").alias("earlier", "region"))
        .select(
            "region", *points.columns, F.slice("regions", 1, "earlier").alias("marks")
        )
    )
