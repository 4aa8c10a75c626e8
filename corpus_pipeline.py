"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except the last
return the ``documents`` schema and drop any extra columns. See each stage's operator for how it handles nulls,
duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.documents import read_documents
from meterflow.llm.jaccard_join import drop_near_duplicates
from meterflow.llm.language_id import fit_language_model, filter_by_language
from meterflow.llm.mixing import mix_sources
from meterflow.llm.packing import pack_best_fit, tokenize_and_split
from meterflow.llm.queries import SEQUENCE_TOKENS
from meterflow.llm.runtime import working_space
from meterflow.llm.suffix_dedup import remove_repeated_spans
from meterflow.sources.files import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or where no language known to the model covers half of the text."""
    return filter_by_language(docs.select(*COLUMNS), fit_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that repeat an earlier 100-byte window, drop documents left empty, and recompute ``n_chars``."""
    return remove_repeated_spans(docs.select(*COLUMNS), window=100).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones. A document sampled twice yields two identical rows."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document chunks into 2048-token sequences and return each chunk's position and token IDs."""
    chunks = tokenize_and_split(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = pack_best_fit(chunks, SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with working_space(spark) as retain_result:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain_result(final_stage(spark, docs, sf_dir))
