"""Queries that run each operator on the full ``documents`` table of a data directory and summarise its output."""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.arrays import flatten_lists
from meterflow.llm.documents import (
    get_document_texts,
    in_fold,
    read_documents,
    text_or_empty,
    words,
)
from meterflow.llm.jaccard_join import cluster_by_jaccard
from meterflow.llm.language_id import detect_language, fit_language_model
from meterflow.llm.lm_scoring import fit_subword_model, score_documents
from meterflow.llm.mixing import mix_sources
from meterflow.llm.packing import pack_best_fit, tokenize_and_split
from meterflow.llm.quality import evaluate_quality
from meterflow.llm.runtime import working_space
from meterflow.llm.sharding import assign_shards
from meterflow.llm.suffix_dedup import repeated_spans, remove_spans
from meterflow.llm.token_store import read_token_store, write_token_store
from meterflow.llm.tokenization import ID_TYPE
from meterflow.sources.workspace import Workspace

SEQUENCE_TOKENS = 2048


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.9 over three-word shingles."""
    return cluster_by_jaccard(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removed byte count and a hash of what remains."""
    texts = get_document_texts(read_documents(spark, data_dir))
    spans = F.coalesce("spans", F.array())
    removed_bytes = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return texts.join(repeated_spans(texts, window=100), "doc_id", "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans(F.col("text").cast("binary"), spans), 256).alias(
            "kept_sha256"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language. The 25% marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    detected = detect_language(
        F.col("text"), fit_language_model(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), detected.alias("is")
    ).select("doc_id", "held_out", "is.*")


def token_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all token ids to ``token_store`` in the output directory, read them back and checksum each document."""
    store_dir = f"{Workspace(spark, out_dir).root}/token_store"
    write_token_store(read_documents(spark, data_dir), store_dir)
    with working_space(spark) as persist:
        stored_tokens = read_token_store(spark, store_dir)
        return persist(
            stored_tokens.mapInArrow(
                _with_checksums,
                "doc_id long, start long, n_tokens long, ids_crc32 long",
            )
        )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood scores. The 20% marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    model = fit_subword_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture that upsamples small sources, with one row per time a document is sampled."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_tokens", F.size(words(F.col("text"))).cast("long") + 1
    )
    mixed = mix_sources(
        docs.select("doc_id", "text", "source", "n_tokens"), tokens=F.col("n_tokens")
    )
    return mixed.drop("text")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the outlier check."""
    base_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *base_cols, "kept", "distance"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of nearly equal byte size."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(read_documents(spark, data_dir), SEQUENCE_TOKENS)
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        checksums = [
            zlib.crc32(ids[start:end].astype(ID_TYPE))
            for start, end in pairwise(offsets)
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
