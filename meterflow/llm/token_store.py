"""Store token ids in ORC files, sorted by document id.

::

    tokens/    doc_id, part, part_start, n_tokens, ids; one file per doc_id range
    manifest/  part, first_doc_id, last_doc_id, n_docs, n_tokens, start; one row per file, written last

ORC run-length encodes the integers. Stripes can be read in parallel, and their statistics, row indexes and Bloom
filters on ``doc_id`` let a lookup skip all but one row group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.arrays import chunks, to_lists
from meterflow.llm.documents import get_document_texts
from meterflow.llm.runtime import working_space
from meterflow.llm.tokenization import ENCODING_BYTES, broadcast_encoder
from meterflow.operators.frames import broadcast_if_small

_TOKEN_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Texts are shuffled once and tokenized once. Each row index entry covers ``index_stride`` documents (at least 1000).

    A null or empty text produces only ``end_id``, and each text is one row regardless of length. Document ids are
    handled as in :func:`~meterflow.llm.documents.deduplicate_by_id`; other columns are ignored. Empty input produces
    an empty store.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in chunks(batches, "text", ENCODING_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": chunk["part"],
                    "part_start": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_lists(ids.view(np.int32), offsets),
                }
            )
            token_offset += len(ids)

    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    with working_space(spark):
        sorted_texts = (
            get_document_texts(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded = sorted_texts.withColumn("part", F.spark_partition_id()).mapInArrow(
            encode_batches, _TOKEN_SCHEMA
        )
        encoded.write.options(**options).orc(f"{path}/tokens")
        _build_manifest(_scan(spark, path)).write.orc(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the files. An interrupted write leaves no manifest, so reading it fails.
    """
    part_offsets = spark.read.orc(f"{path}/manifest").select("part", "start")
    return (
        _scan(spark, path)
        .join(broadcast_if_small(part_offsets), "part")
        .select(
            "doc_id",
            (F.col("start") + F.col("part_start")).alias("start"),
            "n_tokens",
            "ids",
        )
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _build_manifest(tokens: DataFrame) -> DataFrame:
    """Build the manifest without reading ``ids``. The unpartitioned window holds only one row per file."""
    parts = tokens.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return parts.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    )
