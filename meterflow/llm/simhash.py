"""SimHash fingerprints (Charikar, 2002) and permuted-table neighbour search (Manku, Jain and Das Sarma, 2007)."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.documents import get_document_texts, words
from meterflow.llm.expressions import let, long_array
from meterflow.llm.lookups import look_up
from meterflow.llm.runtime import working_space
from meterflow.sources.files import materialize

BITS = 64

_MAX_TERM_FREQUENCY = 2
_MAX_TERM_LENGTH = 12
# Each 64-bit sum packs the counters for two bit positions this far apart.
_HALF_BITS = BITS // 2


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its 64-bit SimHash ``fingerprint``. The other columns must uniquely identify each row.

    Terms are lowercased words. Each fingerprint bit is the weighted majority of that bit across the term hashes. A
    term's weight is its length (capped at 12) times its frequency (capped at 2): long words tend to be rare, and
    frequent short words would make all texts in a language look similar. Weights do not depend on the corpus, so
    fingerprints can be stored and compared later. Ties resolve to 0, so a null text or one with no words has
    fingerprint 0.

    A text's weights are aggregated map-side, in the task that reads it.
    """
    keys = df.drop("text").columns
    terms = let(
        F.sort_array(words(F.lower("text"))),
        lambda sorted_terms: F.filter(
            sorted_terms,
            lambda term, i: ~term.eqNullSafe(
                F.get(sorted_terms, i - _MAX_TERM_FREQUENCY)
            ),
        ),
    )
    weighted_hashes = df.select(*keys, F.explode_outer(terms).alias("term")).select(
        *keys,
        F.xxhash64("term").alias("hash"),
        F.least(F.length(F.coalesce("term", F.lit(""))), F.lit(_MAX_TERM_LENGTH)).alias(
            "weight"
        ),
    )
    packed_sums = [
        F.sum(
            F.shiftright("hash", bit).bitwiseAND(1 << _HALF_BITS | 1) * F.col("weight")
        )
        for bit in range(_HALF_BITS)
    ]
    bit_weights = weighted_hashes.groupBy(*keys).agg(
        F.sum("weight").alias("total"), F.array(*packed_sums).alias("in_favour")
    )

    def to_majority_bits(packed_sum: Column, bit: Column) -> Column:
        low = packed_sum.bitwiseAND((1 << _HALF_BITS) - 1)
        high = F.shiftright(packed_sum, _HALF_BITS)
        pair = (2 * low > F.col("total")).cast("long") + (
            2 * high > F.col("total")
        ).cast("long") * (1 << _HALF_BITS)
        return F.call_function("shiftleft", pair, bit)

    bits = F.aggregate(
        F.transform("in_favour", to_majority_bits),
        F.lit(0).cast("long"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return bit_weights.select(*keys, bits.alias("fingerprint"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each full text, computed by :func:`with_fingerprint`.

    Ids are handled as in :func:`~meterflow.llm.documents.deduplicate_by_id`; other columns are ignored. Empty input
    returns an empty result.
    """
    return with_fingerprint(get_document_texts(docs))


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_hamming_neighbours(
    fingerprints: DataFrame,
    *,
    radius: int = 3,
    key_blocks: int = 3,
    page_size: int = 512,
) -> DataFrame:
    """Find all distinct fingerprints within Hamming distance ``radius`` of each other.

    The input has ``doc_id`` and ``fingerprint``. Identical fingerprints form one group, with the smallest ``doc_id``
    and the row count as ``copies``. A group with neighbours is returned in one or more rows, each with an array of
    neighbouring groups in ``near``. Each neighbour appears once across those rows.

    The bits are split into ``radius + key_blocks`` blocks, so neighbours must match on at least ``key_blocks``. Each
    combination of that many blocks is the key of one table, built by masking the other blocks instead of permuting.
    More key blocks mean more tables with smaller buckets. To mitigate skew, buckets are split into pages of about
    ``page_size`` entries, and page pairs are compared across tasks. Null fingerprints have no neighbours.
    """
    masks = long_array(_table_masks(radius, key_blocks))
    entries = (
        _group_by_fingerprint(fingerprints)
        .select(
            F.struct("*").alias("entry"), F.posexplode(masks).alias("table", "mask")
        )
        .select(
            "entry",
            "table",
            F.col("entry.fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        )
    )
    bucket_keys = ["table", "key"]
    candidate_buckets = entries.groupBy(*bucket_keys).count().filter("count > 1")
    candidate_buckets = materialize(
        candidate_buckets.select(
            *bucket_keys, F.ceil(F.col("count") / page_size).alias("pages")
        )
    )
    pages = materialize(
        look_up(entries, candidate_buckets, bucket_keys, spread=["entry"])
        .groupBy(
            *bucket_keys,
            "pages",
            F.pmod(F.xxhash64("entry.fingerprint"), "pages").alias("page"),
        )
        .agg(F.collect_list("entry").alias("entries"))
    ).withColumn("other_page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)))
    other_pages = pages.selectExpr(
        *bucket_keys, "other_page AS page", "page AS other_page", "entries AS others"
    )

    def is_first_table_match(other: Column) -> Column:
        diff_bits = F.col("entry.fingerprint").bitwiseXOR(other["fingerprint"])
        first_table = (
            F.array_position(
                F.transform(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), True
            )
            - 1
        )
        return F.bit_count(diff_bits).between(1, radius) & (
            first_table == F.col("table")
        )

    return (
        pages.join(other_pages, [*bucket_keys, "page", "other_page"])
        .withColumn("entry", F.explode("entries"))
        .select("entry.*", F.filter("others", is_first_table_match).alias("near"))
        .filter(F.size("near") > 0)
    )


def count_near_duplicates(
    fingerprints: DataFrame,
    *,
    radius: int = 3,
    key_blocks: int = 3,
    page_size: int = 512,
) -> DataFrame:
    """Count near-duplicates for each row of ``doc_id`` and ``fingerprint`` using :func:`find_hamming_neighbours`.

    ``n_near`` is the number of other rows within the radius, and ``first_near_id`` is the smallest id among them and
    the row itself. Null fingerprints match nothing, and duplicate rows match each other. Empty input returns an
    empty result.
    """
    with working_space(fingerprints.sparkSession) as persist_result:
        fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
        neighbours = find_hamming_neighbours(
            fingerprints, radius=radius, key_blocks=key_blocks, page_size=page_size
        ).select(
            "fingerprint",
            F.array_min("near.doc_id").alias("doc_id"),
            F.aggregate(
                "near.copies",
                F.lit(0).cast("long"),
                lambda total, copies: total + copies,
            ).alias("copies"),
        )
        match_stats = neighbours.unionByName(
            _group_by_fingerprint(fingerprints)
        ).groupBy("fingerprint")
        match_stats = materialize(
            match_stats.agg(
                F.sum("copies").alias("copies"), F.min("doc_id").alias("first")
            )
        )
        return persist_result(
            look_up(
                fingerprints, match_stats, "fingerprint", "left", spread=["doc_id"]
            ).select(
                "doc_id",
                "fingerprint",
                F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_near"),
                F.coalesce("first", "doc_id").alias("first_near_id"),
            )
        )


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    grouped = fingerprints.filter(F.col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    return grouped.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    n_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or n_blocks > BITS:
        raise ValueError(
            f"the radius and at least one key block must fit into {BITS} bits"
        )
    block_masks = [
        (1 << BITS * (block + 1) // n_blocks) - (1 << BITS * block // n_blocks)
        for block in range(n_blocks)
    ]
    unsigned_masks = (
        sum(selected) for selected in combinations(block_masks, key_blocks)
    )
    return [
        int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in unsigned_masks
    ]
