"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

Shards are partitioned by content, since shards of consecutive documents would each have to be merged with all others.
Each text is split into segments whose windows share a minimizer (the ``anchor`` column). Identical windows have the
same minimizer, so a window with a unique minimizer cannot be a duplicate, and the rest only need to be compared within
their minimizer. Segments are sorted by minimizer and split into shards. Each shard's suffix and LCP arrays give the
first occurrence of each window. When a minimizer spans several shards, its sorted windows are merged by binary search.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.arrays import (
    CHUNK_BYTES,
    chunks,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from meterflow.llm.documents import deduplicate_by_id, get_document_texts
from meterflow.llm.expressions import let, index_array
from meterflow.llm.lookups import look_up
from meterflow.llm.runtime import working_space
from meterflow.llm.suffix_arrays import (
    find_minimizer_runs,
    find_first_occurrences,
    merge_sorted,
    window_strings,
)
from meterflow.operators.frames import broadcast_if_small, union_all
from meterflow.sources.files import materialize, scratch_scope

_INITIAL_NGRAM_SIZE = 32
_RUN_SCHEMA = "doc_id long, start int, windows int"
_POSITION_COLUMNS = ("doc_id", "start")


def repeated_spans(
    docs: DataFrame,
    *,
    window: int = 100,
    shard_bytes: int = 1 << 18,
    anchor_segments: int = 4096,
) -> DataFrame:
    """Find the byte ranges covered by any substring of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Texts are compared as
    UTF-8, and substrings do not cross documents. For each document with duplicates, returns ``doc_id`` and ``spans``,
    the sorted maximal ranges as ``start`` and ``end``. The result is exact: hashes only determine which bytes are
    compared.

    Each suffix array covers ``shard_bytes``. Identical segments are deduplicated to their first occurrence before the
    shuffle, and a minimizer with more than ``anchor_segments`` distinct segments is split using longer n-grams.
    Neither changes the result.

    Null, empty and short texts have no spans, and a long text is distributed across shards. Ids are handled as in
    :func:`~meterflow.llm.documents.deduplicate_by_id`; other columns are ignored. Empty input returns an empty result.
    """
    if not 8 <= window <= 1 << 16:
        raise ValueError("the window must be between 8 and 65536 bytes")
    with working_space(docs.sparkSession) as persist_result:
        texts = get_document_texts(docs).select(
            "doc_id", F.col("text").cast("binary").alias("bytes")
        )
        candidate_runs = _find_candidate_runs(texts, window)
        segments = union_all(
            _rebalance_segments(
                _extract_segments(texts, candidate_runs, window),
                window,
                anchor_segments,
            )
        )
        first_runs = (
            segments.repartition("anchor")
            .sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(
                partial(
                    _find_first_occurrence_runs, window=window, shard_bytes=shard_bytes
                ),
                _RUN_SCHEMA,
            )
        )
        joined = candidate_runs.join(
            _collect_runs(first_runs, "firsts"), "doc_id", "left"
        )
        spans = _duplicate_spans(F.col("runs"), F.coalesce("firsts", F.array()), window)
        return persist_result(joined.select("doc_id", spans.alias("spans"))).filter(
            F.size("spans") > 0
        )


def remove_repeated_spans(docs: DataFrame, *, window: int = 100) -> DataFrame:
    """Remove the :func:`repeated_spans` from each document's ``text``, preserving all other columns.

    Partially covered characters are removed entirely, so the text stays valid UTF-8. Documents whose entire text is
    removed are dropped. Null and empty texts are unchanged.
    """
    spans = repeated_spans(docs, window=window)
    joined = (
        deduplicate_by_id(docs)
        .select(F.struct("*").alias("row"), "doc_id")
        .join(spans, "doc_id", "left")
    )
    text = F.col("row.text")
    remaining = let(
        text.cast("binary"),
        lambda data: remove_spans(
            data, _align_to_char_boundaries(data, F.col("spans"))
        ),
    )
    # A fully removed text becomes an empty array, so explode drops its row.
    texts = F.when(F.col("spans").isNull(), F.array(text)).otherwise(
        F.array_remove(F.array(remaining.cast("string")), "")
    )
    deduplicated = joined.select("row", F.explode(texts).alias("text"))
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the given byte spans removed."""

    def concat_remaining(content: Column, ranges: Column) -> Column:
        starts = F.array_prepend(ranges["end"], 0)
        ends = F.array_append(ranges["start"], F.length(content))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    return let(
        data,
        lambda content: let(spans, lambda ranges: concat_remaining(content, ranges)),
    )


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = F.array(*(offset + direction * step for step in range(4)))
        continuation_range = F.lit(b"\x80"), F.lit(b"\xbf")
        return F.coalesce(
            F.get(
                F.filter(
                    candidates,
                    lambda pos: ~F.substring(data, pos + 1, 1).between(
                        *continuation_range
                    ),
                ),
                0,
            ),
            offset,
        )

    return F.transform(
        spans,
        lambda span: _span(
            find_boundary(span["start"], -1), find_boundary(span["end"], 1)
        ),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _collect_runs(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect the runs into one array per document. The array's size is bounded by the text length."""
    return runs.groupBy("doc_id").agg(
        F.collect_list(F.struct(*runs.drop("doc_id").columns)).alias(output_col)
    )


def _split_by_minimizer(
    segments: DataFrame, window: int, ngram_size: int, *, with_bytes: bool
) -> DataFrame:
    """Split segments or full texts into runs of windows that share a minimizer (``anchor``)."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Size chunks for the worst case, where every window is its own run.
        for chunk in chunks(
            batches, "bytes", 4 * CHUNK_BYTES // window if with_bytes else CHUNK_BYTES
        ):
            data, offsets = flatten_strings(chunk["bytes"])
            starts, window_counts, minimizers = find_minimizer_runs(
                data, offsets, window, ngram_size
            )
            runs = _to_document_runs(
                chunk, offsets, starts, window_counts
            ).append_column("anchor", pa.array(minimizers))
            if with_bytes:
                sizes = window_counts + window - 1
                runs = runs.append_column(
                    "bytes",
                    to_binary(
                        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
                    ),
                )
            yield runs

    return segments.mapInArrow(
        split_batches,
        f"{_RUN_SCHEMA}, anchor long" + (", bytes binary" if with_bytes else ""),
    )


def _to_document_runs(
    segments: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> pa.RecordBatch:
    """Convert run positions in the concatenated segment bytes to document ids and offsets."""
    rows = np.searchsorted(offsets, starts, side="right") - 1
    doc_offsets = segments["start"].to_numpy()[rows] + starts - offsets[rows]
    columns = [
        segments["doc_id"].take(rows),
        doc_offsets.astype(np.int32),
        window_counts.astype(np.int32),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "windows"])


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``runs`` whose minimizer occurs more than once in the corpus."""
    with scratch_scope(texts.sparkSession) as persist_result:
        segments = texts.withColumn("start", F.lit(0))
        runs = materialize(
            _split_by_minimizer(
                segments, window, min(_INITIAL_NGRAM_SIZE, window), with_bytes=False
            )
        )
        repeated = materialize(
            runs.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return persist_result(
            _collect_runs(
                look_up(
                    runs, repeated, "anchor", "left_semi", spread=_POSITION_COLUMNS
                ),
                "runs",
            )
        )


def _extract_segments(
    texts: DataFrame, candidate_runs: DataFrame, window: int
) -> DataFrame:
    def slice_segments(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "bytes",
                F.substring(data, run["start"] + 1, run["windows"] + window - 1),
            ),
        )

    candidate_texts = texts.join(
        broadcast_if_small(candidate_runs.select("doc_id")), "doc_id", "left_semi"
    )
    return candidate_texts.join(candidate_runs, "doc_id").select(
        "doc_id", F.inline(let(F.col("bytes"), slice_segments))
    )


def _rebalance_segments(
    segments: DataFrame, window: int, anchor_segments: int
) -> Iterator[DataFrame]:
    """Deduplicate segments, keeping the first occurrence, and split skewed minimizers using longer n-grams.

    Terminates at the latest when the n-gram covers a whole window, since each minimizer then has a single segment.
    """
    ngram_size = min(_INITIAL_NGRAM_SIZE, window)
    while True:
        first = F.min(F.struct("doc_id", "start")).alias("first")
        segments = materialize(
            segments.groupBy("anchor", "bytes")
            .agg(first)
            .select("anchor", "bytes", "first.*")
        )
        hot_keys = materialize(
            segments.groupBy("anchor")
            .count()
            .filter(F.col("count") > anchor_segments)
            .drop("count")
        )
        if ngram_size == window or hot_keys.isEmpty():
            yield segments
            return
        yield look_up(
            segments, hot_keys, "anchor", "left_anti", spread=_POSITION_COLUMNS
        )
        to_split = look_up(
            segments, hot_keys, "anchor", "left_semi", spread=_POSITION_COLUMNS
        )
        ngram_size = min(2 * ngram_size, window)
        segments = _split_by_minimizer(to_split, window, ngram_size, with_bytes=True)


def _find_first_occurrence_runs(
    batches: Iterable[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of first-occurrence windows. Segments must be sorted by minimizer, then by corpus position."""
    current_minimizer = None
    seen = np.zeros(0, f"S{window}")
    for shard in chunks(batches, "bytes", shard_bytes):
        data, offsets = flatten_strings(shard["bytes"])
        minimizers = shard["anchor"].to_numpy()
        first_positions = find_first_occurrences(data, offsets, window)
        is_first = np.zeros(len(data), bool)
        is_first[first_positions] = True

        if minimizers[0] == current_minimizer:
            continued = first_positions[
                first_positions
                < offsets[np.searchsorted(minimizers, current_minimizer, side="right")]
            ]
            seen, is_first[continued] = merge_sorted(
                seen, window_strings(data, continued, window)
            )
        if minimizers[-1] != current_minimizer:
            current_minimizer = minimizers[-1]
            seen = window_strings(
                data,
                first_positions[
                    first_positions
                    >= offsets[np.searchsorted(minimizers, current_minimizer)]
                ],
                window,
            )

        starts, ends = (
            np.flatnonzero(np.diff(is_first, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        yield _to_document_runs(shard, offsets, starts, ends - starts)


def _duplicate_spans(candidate_runs: Column, first_runs: Column, window: int) -> Column:
    """Return the maximal byte spans covered by candidate windows that are not first occurrences.

    First-occurrence runs lie within candidate runs, so sorting the boundaries of both and pairing them up gives
    the intervals of their difference.
    """

    def get_ends(runs: Column) -> Column:
        return F.transform(runs, lambda run: run["start"] + run["windows"])

    def to_spans(boundaries: Column) -> Column:
        intervals = F.transform(
            index_array((F.size(boundaries) / 2).cast("int")),
            lambda i: _span(boundaries[2 * i], boundaries[2 * i + 1]),
        )
        non_empty = F.filter(intervals, lambda span: span["start"] < span["end"])
        return F.transform(
            non_empty, lambda span: _span(span["start"], span["end"] + window - 1)
        )

    def merge_overlapping(spans: Column) -> Column:
        opening = F.filter(
            spans,
            lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"]),
        )
        closing = F.filter(
            spans,
            lambda span, i: (i == F.size(spans) - 1)
            | (span["end"] < spans[i + 1]["start"]),
        )
        return F.zip_with(opening["start"], closing["end"], _span)

    boundaries = F.sort_array(
        F.concat(
            candidate_runs["start"],
            get_ends(candidate_runs),
            first_runs["start"],
            get_ends(first_runs),
        )
    )
    return let(let(boundaries, to_spans), merge_overlapping)
