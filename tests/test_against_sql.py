"""Check that every job with a SQL equivalent matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from meterflow.cli import JOBS
from meterflow.operators.series import ROWS_PER_TASK_SETTING
from meterflow.plans import store_sql
from tests.support import assert_same_rows, run_sql


def _find_sql_statement(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_STATEMENTS = {
    name: statement for name in JOBS if (statement := _find_sql_statement(name))
}
SQL_STATEMENTS["adhoc_sql"] = store_sql.MONTHLY_ENERGY_BY_PROVIDER


def test_sql_statements_are_discovered():
    assert len(SQL_STATEMENTS) >= 70


class ComparisonRunner:
    """Run a test class's selected jobs concurrently, since a single job leaves most cores idle."""

    tables: str
    task_rows: int | None = None

    @pytest.fixture(scope="class")
    @classmethod
    def compare(cls, request, spark):
        input_dir = request.getfixturevalue(cls.tables)
        job_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]

        def run_job_and_sql(name: str):
            return JOBS[name](spark, input_dir).toArrow(), run_sql(
                input_dir, SQL_STATEMENTS[name]
            )

        def compare(name: str) -> int:
            actual, expected = futures[name].result()
            assert actual.schema.types == expected.schema.types
            assert_same_rows(
                actual, expected, tolerance=1e-6 if name == "sequence_windows" else 1e-9
            )
            return len(actual)

        if cls.task_rows:
            spark.conf.set(ROWS_PER_TASK_SETTING, cls.task_rows)
        pool = ThreadPoolExecutor(4)
        futures = {name: pool.submit(run_job_and_sql, name) for name in job_names}
        yield compare
        pool.shutdown(cancel_futures=True)
        spark.conf.unset(ROWS_PER_TASK_SETTING)


class TestSampleTables(ComparisonRunner):
    tables = "data_dir"

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_job_matches_sql(self, compare, name):
        assert compare(name) > 0


class TestOddRows(ComparisonRunner):
    tables = "odd_dir"

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_job_matches_sql(self, compare, name):
        assert compare(name) > 0


class TestEmptyTables(ComparisonRunner):
    tables = "empty_dir"

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_job_matches_sql(self, compare, name):
        compare(name)
