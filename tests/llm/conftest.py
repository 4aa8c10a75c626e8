import pyarrow.parquet as pq
import pytest

from meterflow.session import session_settings
from tests.llm.corpus import ROWS, documents


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs still shuffle across tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def odd_docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(small_dir) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_rows) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows}
