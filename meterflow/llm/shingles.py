"""Convert documents to sets of word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from meterflow.llm.arrays import (
    chunks,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_words,
    to_lists,
)


def build_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``doc_id``, the sorted 64-bit hashes of its distinct ``shingles``, and their 128-bit ``digest``.

    A shingle is ``shingle_size`` consecutive words, with ASCII letters lowercased. A text with fewer words produces
    one shingle, and a text with no words produces none.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            shingles, offsets = _deduplicate_lists(
                *_hash_shingles(chunk["text"], shingle_size)
            )
            digests = pa.array(
                [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shingles": to_lists(shingles, offsets),
                    "digest": digests,
                }
            )

    return texts.select("doc_id", "text").mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>, digest binary"
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]

    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    doc_lengths = np.repeat(lengths, counts)
    shingles = hashes[starts]
    for step in range(1, shingle_size):
        shingles = mix64(shingles) + hashes.take(starts + step, mode="clip") * (
            step < doc_lengths
        )
    return shingles.view(np.int64), lengths_to_offsets(counts)


def _deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in pairwise(offsets):
        values[start:end].sort()
    keep_mask = run_start_mask(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], lengths_to_offsets(keep_mask)[offsets]
