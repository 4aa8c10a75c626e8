"""Bulk-synchronous best-fit packing of documents into training sequences.

Each superstep sorts the pending pieces together with the gaps (free space) in the sequences, largest first. Assignment
then reduces to bracket matching: gaps are opening brackets, pieces are closing brackets, and each piece matches its
successor, the smallest free gap that fits it. Matching brackets have the same depth, which is a prefix sum, so all
pieces are matched in parallel. Pieces competing for gaps of the same size get different depths by rank, so the excess
pieces are matched to larger gaps.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.llm.arrays import chunks, concat_ranges, to_binary
from meterflow.llm.expressions import long_array
from meterflow.llm.runtime import working_space
from meterflow.llm.tokenization import broadcast_encoder
from meterflow.operators.frames import union_all
from meterflow.sources.files import create_literal_df, materialize, scratch_scope

_OPENS, _CLOSES = 1, -1


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents that exceed ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, packed
    as little-endian 32-bit integers. Only the first piece of a document can be shorter than ``capacity``.

    A null or empty text produces just the end id. Rows are not deduplicated, so repeats in a mixture are preserved for
    training, and null ids stay null. Other columns are ignored. Empty input returns no pieces.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            ids, offsets = encoder.value.encode(chunk["text"])
            counts = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(chunk)), counts)
            piece = concat_ranges(np.zeros_like(counts), counts)
            boundaries = np.append(
                0, offsets[row + 1] - (counts[row] - 1 - piece) * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": boundaries[:-1] - offsets[row],
                    "length": np.diff(boundaries),
                    "ids": to_binary(ids, boundaries),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        split_documents, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces to sequences of ``capacity`` tokens using best-fit bin packing on ``length``.

    Adds ``sequence_id`` and a contiguous ``offset`` within that sequence, replacing any existing columns with those
    names. Every row is assigned exactly once, including ties and duplicates, and empty input returns an empty result.
    Raises ``ValueError`` if a length is null or not between 1 and the capacity.

    Supersteps shuffle only ids and sizes. The number of supersteps, about ten, depends on the length distribution
    rather than the corpus size. Each collects two counts for every size up to the capacity.
    """
    spark = pieces.sparkSession
    with working_space(spark) as persist:
        indexed = materialize(
            pieces.select(
                F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
            )
        )
        pending = indexed.select(
            F.lit(_CLOSES).alias("bracket"),
            "id",
            F.col("row.length").cast("long").alias("size"),
        )
        steps = [
            create_literal_df(
                spark, [], StructType.fromDDL("id long, sequence_id long, offset long")
            )
        ]
        n_sequences = 0
        while (counts := _count_by_size(pending, capacity))[_CLOSES].any():
            piece_hist, gap_hist = counts[_CLOSES], counts[_OPENS]
            min_len, max_len = (
                int(size) for size in np.flatnonzero(piece_hist)[[0, -1]]
            )
            gap_hist[:min_len] = 0
            n_new = _min_sequences_needed(piece_hist, gap_hist)
            new_gaps = spark.range(n_sequences, n_sequences + n_new).select(
                F.lit(_OPENS), "id", F.lit(capacity)
            )
            n_sequences += n_new

            max_slots = -(
                -int(piece_hist.sum()) // (int(gap_hist[max_len:].sum()) + n_new)
            )
            step = _run_superstep(
                pending.filter(F.col("size") >= min_len).union(new_gaps),
                capacity,
                max_len,
                max_slots,
            )
            steps.append(
                step.filter("offset IS NOT NULL").select("id", "sequence_id", "offset")
            )
            pending = step.filter("offset IS NULL").select("bracket", "id", "size")

        output_row = (
            F.col("row")
            .withField("sequence_id", F.col("sequence_id"))
            .withField("offset", F.col("offset"))
        )
        return persist(
            indexed.join(union_all(steps[1:] or steps), "id")
            .select(output_row.alias("row"))
            .select("row.*")
        )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the ``doc_ids`` and ``lengths`` needed for an attention mask."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _count_by_size(pending: DataFrame, capacity: int) -> dict[int, np.ndarray]:
    counts = {
        bracket: np.zeros(capacity + 1, np.int64) for bracket in (_OPENS, _CLOSES)
    }
    size = F.when(F.col("size").between(1, capacity), F.col("size"))
    for bracket, size, count in pending.groupBy("bracket", size).count().collect():
        if size is None:
            raise ValueError(f"every length must be between 1 and {capacity}")
        counts[bracket][size] = count
    return counts


def _min_sequences_needed(piece_hist: np.ndarray, gap_hist: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed to pack the pending pieces."""
    capacity = len(piece_hist) - 1
    # Pieces of at least a given size can only use gaps of at least that size.
    overflow = np.cumsum(
        ((piece_hist - gap_hist) * np.arange(capacity + 1))[::-1]
    ).max()
    # Each new sequence holds a limited number of the longest pieces that fit no existing gap.
    per_sequence = capacity // np.flatnonzero(piece_hist)[-1]
    n_oversized = piece_hist[
        max(np.flatnonzero(gap_hist).max(initial=0), capacity // (per_sequence + 1))
        + 1 :
    ].sum()
    return int(max(-(-overflow // capacity), -(-n_oversized // per_sequence)))


def _run_superstep(
    pending: DataFrame, capacity: int, max_len: int, max_slots: int
) -> DataFrame:
    """Match pieces to gaps. Matched pieces get an ``offset``; unmatched pieces and remaining gaps stay pending."""
    is_gap = F.col("bracket") == _OPENS
    # Replicate gaps that fit several of the longest pieces; otherwise short pieces would need many supersteps.
    n_slots = F.when(
        is_gap,
        F.greatest(
            F.least(F.floor(F.col("size") / max_len), F.lit(max_slots)), F.lit(1)
        ),
    )
    brackets = pending.withColumn(
        "offer", F.explode(F.sequence(F.lit(1), n_slots.otherwise(1)))
    )
    order = [F.desc("size"), F.desc("bracket"), F.asc("id"), F.asc("offer")]

    with scratch_scope(pending.sparkSession) as persist:
        # Each depth is crossed at most twice per size, and gaps and pieces alternate within a depth.
        depth_window = Window.partitionBy(
            F.col("depth") + F.when(is_gap, 0).otherwise(1)
        ).orderBy(*order)
        matched = _with_bracket_depth(brackets, order).withColumn(
            "sequence_id",
            F.when(is_gap, F.col("id")).otherwise(F.lag("id").over(depth_window)),
        )

        # Each unmatched piece gets its own window partition.
        seq_window = Window.partitionBy(
            F.coalesce("sequence_id", -1 - F.col("id"))
        ).orderBy(*order)
        full_window = seq_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        used = F.when(is_gap, 0).otherwise(F.col("size"))
        offset = (
            capacity
            - F.max(F.when(is_gap, F.col("size"))).over(full_window)
            + F.sum(used).over(seq_window)
            - used
        )
        size = F.when(is_gap, F.col("size") - F.sum(used).over(full_window)).otherwise(
            F.col("size")
        )
        updated = matched.withColumns({"offset": F.when(~is_gap, offset), "size": size})
        return persist(
            updated.filter("offer = 1 AND size > 0").select(
                "bracket", "id", "size", "sequence_id", "offset"
            )
        )


def _with_bracket_depth(brackets: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``depth``, the global prefix sum of ``bracket``, from per-partition running totals and partition offsets."""
    partitioned = materialize(
        brackets.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range").agg(F.sum("bracket")).collect())
    offsets = long_array(
        list(
            accumulate(
                (totals.get(partition, 0) for partition in range(max(totals))),
                initial=0,
            )
        )
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        "depth", offsets[F.col("range")] + F.sum("bracket").over(partition_window)
    )
