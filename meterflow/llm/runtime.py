"""Scratch storage for operators' intermediate results, and model broadcasting to executors."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from meterflow.session import session_settings
from meterflow.sources.files import scratch_scope

_RUNTIME_SPARK_CONF = {
    # Every step is materialized, so later steps do not need its shuffle files.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text lengths vary by orders of magnitude, so a row limit does not bound the batch size in bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.orc.columnarReaderBatchSize": "256",
}


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Apply the runtime settings, open a scratch scope, and yield a function that persists the operator's result.

    Intermediate results are stored under ``spark.checkpoint.dir``, so losing an executor recomputes at most part
    of one step. Everything except the final result is cleaned up on exit.
    """
    with (
        session_settings(spark, _RUNTIME_SPARK_CONF),
        scratch_scope(spark) as persist_result,
    ):
        yield persist_result


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a model of bounded size together with its class, so executors do not need the class installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
