"""Documents table reader, plus the id handling and tokenisation shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a document is in ``fold``, by the CRC-32 of its id modulo ``num_folds``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among rows with the same id, the one with the lexicographically greatest
    text is kept. Only the ids are shuffled unless there are duplicates.
    """
    with_id = docs.filter(F.col("doc_id").isNotNull())
    if with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return with_id
    rows = with_id.select(F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
    return rows.groupBy("row.doc_id").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` after :func:`deduplicate_by_id`. Null texts become empty strings."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
