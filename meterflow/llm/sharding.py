"""Partition documents into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Each round computes exact byte counts for the bins between candidate boundaries (probes), then subdivides the bins in
which a splitter is still too far from its target. Texts are shuffled only once, after all splitters are final.
"""

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.documents import text_or_empty
from meterflow.llm.expressions import search_sorted, long_array
from meterflow.llm.runtime import working_space
from meterflow.sources.files import materialize

_PROBES_PER_CELL = 64
_ID_MASK = (1 << 24) - 1


class _HistogramBin(NamedTuple):
    """Key range, byte size and row count of the rows between two adjacent probes."""

    first_key: int
    last_key: int
    size: int
    rows: int


class _SortRange(NamedTuple):
    """A key range within a shard, sorted by a single task."""

    first_key: int
    shard: int
    first_slot: int


def document_size() -> Column:
    """Return the length of the text in UTF-8 bytes, plus one for a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def shuffle_key() -> Column:
    """Return a pseudo-random sort key that keeps identical texts adjacent and breaks ties by hashed id."""
    return (
        F.xxhash64(text_or_empty())
        .bitwiseAND(~_ID_MASK)
        .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(_ID_MASK))
    )


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.002,
    task_bytes: int = 512 << 20,
) -> DataFrame:
    """Sort the documents by an integer ``key`` and partition them into shards of nearly equal byte size.

    Adds ``size``, ``shard`` and ``slot`` (the consecutive position within the shard), replacing existing columns
    with these names. Each shard boundary is within ``tolerance`` times the mean shard size of its ideal position,
    or else at the nearest boundary between two keys. With the default :func:`shuffle_key`, identical texts share a
    shard unless a boundary has to fall between them. Shards are sorted in ranges of at most ``task_bytes``, so
    parallelism stays high even with few shards. The driver collects a few histogram bins per range.

    Every row is assigned, including duplicates and rows with nulls. A null text has size 1 and a null key is
    treated as 0. Rows with equal keys stay together and a text longer than a shard is not split, so shards may be
    empty. Empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    key = F.coalesce((shuffle_key() if key is None else key).cast("long"), F.lit(0))
    with working_space(docs.sparkSession):
        sizes = materialize(
            docs.select(key.alias("key"), document_size().alias("size"))
        )
        first_keys, shard_ids, first_slots = zip(
            *_plan_ranges(sizes, shards, tolerance, task_bytes), strict=True
        )

    # Reuse the output columns for intermediate values, to avoid name collisions and let Spark prune unused columns.
    partitioned = docs.withColumns(
        {
            "size": document_size(),
            "shard": search_sorted(first_keys[1:], key),
            "slot": key,
        }
    )
    range_window = Window.partitionBy("shard").orderBy("slot", "doc_id")
    return partitioned.withColumn(
        "slot",
        long_array(first_slots)[F.col("shard")] + F.row_number().over(range_window) - 1,
    ).withColumn("shard", long_array(shard_ids)[F.col("shard")].cast("int"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _plan_ranges(
    sizes: DataFrame, shards: int, tolerance: float, task_bytes: int
) -> list[_SortRange]:
    bins = _compute_histogram(sizes, [])
    if not bins:
        return [_SortRange(0, 0, 0)]
    total_bytes = bins[0].size
    targets = [total_bytes * shard / shards for shard in range(1, shards)]
    range_bytes = min(
        task_bytes,
        total_bytes
        / int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / 4,
    )
    while probes := _refine_probes(
        bins, targets, tolerance * total_bytes / shards, range_bytes
    ):
        bins = _compute_histogram(
            sizes, sorted([*probes, *(bin_.first_key for bin_ in bins)])
        )

    ranges: list[_SortRange] = []
    byte_offset = used_bytes = slot = 0
    for bin_ in bins:
        # Assign each bin by its midpoint, so shard boundaries fall on the bin edge nearest to the target.
        shard = bisect_right(targets, byte_offset + bin_.size / 2)
        if not ranges or shard != ranges[-1].shard:
            slot = 0
        if slot == 0 or used_bytes + bin_.size > range_bytes:
            ranges.append(_SortRange(bin_.first_key, shard, slot))
            used_bytes = 0
        byte_offset = byte_offset + bin_.size
        used_bytes = used_bytes + bin_.size
        slot = slot + bin_.rows
    return ranges


def _compute_histogram(sizes: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty histogram bins in key order."""
    grouped = sizes.groupBy(search_sorted(probes, F.col("key")).alias("cell"))
    bin_stats = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).drop("cell")
    return sorted(_HistogramBin(*row) for row in bin_stats.collect())


def _refine_probes(
    bins: list[_HistogramBin],
    targets: list[float],
    tolerance_bytes: float,
    range_bytes: float,
) -> list[int]:
    """Return new probes for bins that contain an unresolved splitter or are too large for one task."""
    byte_offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    bins_to_split = {
        index for index, bin_ in enumerate(bins) if bin_.size > range_bytes
    }
    for target in targets:
        index = bisect_right(byte_offsets, target) - 1
        if (
            min(target - byte_offsets[index], byte_offsets[index + 1] - target)
            > tolerance_bytes
        ):
            bins_to_split.add(index)

    probes = []
    for first_key, last_key, size, _ in (bins[index] for index in bins_to_split):
        n_probes = max(_PROBES_PER_CELL, int(4 * size / range_bytes))
        # Probes at multiples of a power of two split keys by their high bits first, so identical texts are split last.
        step = 1 << ((last_key - first_key) // n_probes).bit_length()
        probes += range((first_key // step + 1) * step, last_key + 1, step)
    return probes
