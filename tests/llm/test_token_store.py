import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from meterflow.llm import queries, tokenization
from meterflow.llm.token_store import read_token_store, write_token_store
from meterflow.llm.tokenization import BYTE_BPE, Encoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpus import TEXTS
from tests.support import list_data_files, get_physical_plan

# Synthetic text fragments that cover edge cases in word splitting.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    " ",
    "　",
    "\0",
    "\x7f",
]
TEXT_FRAGMENTS += [
    "a",
    "word",
    "'s",
    "'",
    "12",
    ".",
    ",",
    "Z",
    "@",
    "[",
    "é",
    "ß",
    "…",
    "漢",
    "🌧",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(
        resolve_tokenizer_path(None, BYTE_BPE).read_text(encoding="utf-8"), end_id=0
    )


def encode(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [list(part) for part in np.split(ids, offsets[1:-1])]


def expected_stored_rows(texts: dict) -> list[tuple]:
    rows, offset = [], 0
    for doc_id in sorted(texts):
        ids = brute_force.token_ids(texts[doc_id])
        rows.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return rows


@settings(deadline=None, derandomize=True, database=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode(encoder, texts) == list(map(brute_force.token_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 50)
    assert all(
        encode(encoder, [text]) == [brute_force.token_ids(text)]
        for text in TEXTS.values()
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = resolve_tokenizer_path(None, "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert encode(Encoder(tokenizer_json, end_id=7), ["Two  Words", None]) == [
        [*expected, 7],
        [7],
    ]


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tmp_path, as_on_a_cluster):
    write_token_store(odd_docs, tmp_path)
    assert sorted(read_token_store(spark, tmp_path).collect()) == expected_stored_rows(
        TEXTS
    )
    files = sorted(list_data_files(tmp_path / "tokens"))
    assert len(files) == 3
    assert [
        doc_id
        for path in files
        for doc_id in orc.read_table(path)["doc_id"].to_pylist()
    ] == sorted(TEXTS)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(odd_docs, tmp_path)


def test_query_returns_token_id_checksums(spark, small_dir, sample_texts):
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in expected_stored_rows(sample_texts)
    ]
    assert sorted(queries.token_files(spark, small_dir).collect()) == expected


def test_orc_files_have_stripes_run_length_encoding_row_indexes_and_bloom_filters(
    spark, tmp_path
):
    docs = spark.range(12_000).selectExpr(
        "2 * id AS doc_id", "md5(string(id % 4000)) AS text"
    )
    write_token_store(docs, tmp_path, stripe_bytes=10_000)
    path = sorted(list_data_files(tmp_path / "tokens"))[0]
    orc_file_cls = spark._jvm.org.apache.orc.OrcFile
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    reader = orc_file_cls.createReader(
        hadoop_path, orc_file_cls.readerOptions(spark._jsc.hadoopConfiguration())
    )
    record_reader = reader.rows()
    stripes = reader.getStripes()
    footer = record_reader.readStripeFooter(stripes[0])
    doc_id_streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == 1
    }
    assert len(stripes) > 1 and {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= doc_id_streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )
    record_reader.close()

    filtered_df = read_token_store(spark, tmp_path).filter("doc_id = 4242")
    assert filtered_df.count() == 1 and "EqualTo(doc_id,4242)" in get_physical_plan(
        filtered_df
    )


def test_empty_input_writes_empty_store(spark, no_docs, tmp_path):
    write_token_store(no_docs, tmp_path)
    assert read_token_store(spark, tmp_path).collect() == []
