import os
from pathlib import Path

import pytest

from meterflow.operators.series import ROWS_PER_TASK_SETTING
from meterflow.session import build_session
from meterflow.sources.schemas import SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import add_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # A time zone with DST and a half-hour offset exposes code that assumes a UTC session.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for table_name, rows in make_edge_case_tables().items():
        add_file(folder, table_name, rows[::2])
        add_file(folder, table_name, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        add_file(folder, table_name, [])
    return str(folder)


@pytest.fixture
def task_rows(spark):
    """Yield a setter for the row threshold above which a series is sliced; reset it after the test."""
    yield lambda max_rows: spark.conf.set(ROWS_PER_TASK_SETTING, max_rows)
    spark.conf.unset(ROWS_PER_TASK_SETTING)
