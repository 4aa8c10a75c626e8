import math
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries
from meterflow.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from tests.llm import brute_force
from tests.llm.corpus import ROWS
from tests.support import to_pandas


def split_into_pieces(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = np.array(brute_force.token_ids(text), "<u4")
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (doc_id, piece, start, end - start, ids[start:end].tobytes())
        for piece, (start, end) in enumerate(spans)
    ]


def count_sequences(packed_df, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    rows = to_pandas(packed_df.select("sequence_id", "offset", "length")).sort_values(
        ["sequence_id", "offset"]
    )
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends == rows.offset + rows.length).all() and ends.max() <= capacity
    return rows.sequence_id.nunique()


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_edge_case_rows_round_trip_through_split_pack_and_assemble(odd_docs):
    packed_df = pack_best_fit(tokenize_and_split(odd_docs, 512), 512)
    rows = packed_df.collect()
    expected = Counter(
        piece
        for row in ROWS
        for piece in split_into_pieces(row.get("doc_id"), row.get("text"), 512)
    )
    assert Counter(row[:5] for row in rows) == expected
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert len(sequences) == count_sequences(packed_df, 512)


def test_query_sequence_count_is_near_optimal(spark, small_dir, sample_texts):
    packed_df = queries.packed_pieces(spark, small_dir)
    pieces = [
        piece
        for doc_id, text in sample_texts.items()
        for piece in split_into_pieces(doc_id, text, 2048)
    ]
    assert sorted(row[:5] for row in packed_df.collect()) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    assert count_sequences(packed_df, 2048) <= math.ceil(
        1.02 * sum(piece[3] for piece in pieces) / 2048
    )


@pytest.mark.parametrize(
    "lengths",
    [np.random.default_rng(0).integers(1, 101, 3000), np.repeat([51, 1], [20, 5000])],
    ids=["all sizes", "many ties"],
)
def test_distributed_packing_is_close_to_sequential_best_fit(
    spark, as_on_a_cluster, lengths
):
    pieces = spark.createDataFrame(
        pa.table({"length": lengths, "id": range(len(lengths)), "offset": lengths})
    )
    packed_df = pack_best_fit(pieces, 100)
    assert sorted(to_pandas(packed_df).id) == list(range(len(lengths)))
    assert count_sequences(packed_df, 100) <= 1.01 * best_fit_decreasing(lengths, 100)


def test_piece_is_assigned_to_best_fitting_sequence(spark):
    packed_df = pack_best_fit(
        spark.createDataFrame([(6,), (7,), (8,), (3,)], "length int"), 10
    )
    sequence_id_by_length = dict(packed_df.select("length", "sequence_id").collect())
    assert sequence_id_by_length[3] == sequence_id_by_length[7]


def test_empty_input_returns_no_sequences_and_oversized_piece_raises(spark, no_docs):
    assert pack_best_fit(tokenize_and_split(no_docs, 8), 8).collect() == []
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_best_fit(spark.sql("SELECT 9 AS length"), 8)
