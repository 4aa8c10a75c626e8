import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.llm import queries
from meterflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import ROWS
from tests.support import list_data_files, get_physical_plan, to_pandas


def assert_contiguous_slots(sharded_pdf) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def with_hot_text(spark):
    """Return a skewed DataFrame where a third of the rows share one text and the rest are duplicate pairs."""
    text_expr = "if(id % 3 = 0, repeat('hot ', 9), repeat(string(id div 3), 1 + id div 3 % 17)) AS text"
    return spark.range(30_000).selectExpr("id AS doc_id", text_expr)


def test_shard_boundaries_are_within_tolerance_and_split_only_oversized_groups(
    with_hot_text, as_on_a_cluster
):
    sharded_df = assign_shards(with_hot_text, 7)
    plan = get_physical_plan(sharded_df)
    sharded_pdf = to_pandas(sharded_df)
    assert plan.count(") Exchange") == 1 and "Python" not in plan
    boundaries = (
        sharded_pdf.groupby("shard")["size"].sum().cumsum()
        / sharded_pdf["size"].sum()
        * 7
    )
    assert list(boundaries) == pytest.approx(range(1, 8), abs=0.002)
    assert [
        text
        for text, n_shards in sharded_pdf.groupby("text").shard.nunique().items()
        if n_shards > 1
    ] == ["hot " * 9]
    assert sorted(sharded_pdf.doc_id) == list(range(30_000))
    assert_contiguous_slots(sharded_pdf)


def test_shards_are_sorted_by_custom_key_and_written_in_order(with_hot_text, tmp_path):
    sharded_df = assign_shards(
        with_hot_text, 3, key=-F.col("doc_id"), task_bytes=20_000
    )
    assert list(to_pandas(sharded_df).sort_values(["shard", "slot"]).doc_id) == list(
        range(29_999, -1, -1)
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    slots_per_file = [
        pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        for path in list_data_files(tmp_path)
    ]
    assert sum(map(len, slots_per_file)) == 30_000 and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_every_edge_case_row_is_assigned_a_shard(odd_docs):
    sharded_df = assign_shards(odd_docs, 16)
    expected = Counter(
        (row.get("doc_id"), len((row.get("text") or "").encode()) + 1, "extra")
        for row in ROWS
    )
    assert sharded_df.columns == odd_docs.columns
    assert Counter(sharded_df.select("doc_id", "size", "key").collect()) == expected
    assert_contiguous_slots(to_pandas(sharded_df.select("shard", "slot")))


def test_query_balances_sixteen_shards(spark, small_dir, sample_texts):
    sharded_pdf = to_pandas(queries.balanced_shards(spark, small_dir))
    expected = {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in sample_texts.items()
    }
    assert (
        dict(zip(sharded_pdf.doc_id, sharded_pdf.text_crc32, strict=True)) == expected
    )
    sizes = sharded_pdf.groupby("shard")["size"].sum().reindex(range(16), fill_value=0)
    assert (sizes - sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    assert_contiguous_slots(sharded_pdf)


def test_empty_input_returns_no_shards(no_docs):
    assert assign_shards(no_docs, 4).collect() == []
