"""Helpers for creating Spark sessions and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One batch run compiles several hundred classes; the default cache size of 100 would evict most of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the number of rows per task. Larger series are split across tasks.
ROWS_PER_TASK_SETTING = "spark.meterflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

_MAX_CONCURRENT_ACTIONS = 16


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's default settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("meterflow").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_child_session(
    spark: SparkSession, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with the parent's config plus ``settings``. Temp views and config changes are isolated."""
    session = spark.newSession()
    for name, value in (
        spark.conf.getAll | (settings or {})
    ).items() - session.conf.getAll.items():
        # Application-wide settings are already shared, and Spark rejects changes to them at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override runtime settings for actions run inside the block, and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], Future]]:
    """Yield a function that submits a Spark action to a thread pool.

    Concurrent actions can use the executors left idle while another action's last tasks finish.
    On exit, wait for all actions to complete, then raise the first failure, if any.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[[], Any]) -> Future:
            futures.append(
                future := pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(action)
                )
            )
            return future

        yield submit
    for completed_future in futures:
        completed_future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def concurrent_map(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``action`` concurrently to a small collection of items, such as tables."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
