"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.frames import MAX_BROADCAST_ROWS
from meterflow.sources.files import materialize

_BUCKETS_PER_TASK = 16


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast it up to ``max_rows`` rows, else use :func:`salted_join`."""
    keys = [on] if isinstance(on, str) else list(on)
    if _fits(lookup, max_rows):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, spread=spread)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting skewed keys into roughly average-sized partitions.

    A first pass counts rows per hash bucket of the join keys. A skewed bucket gets one salt per average partition's
    worth of rows. Its rows are salted by the ``spread`` columns, which should distinguish rows with the same key, and
    its lookup rows are replicated for each salt. There are fewer skewed buckets than tasks, which bounds the broadcast,
    and the lookup grows by at most about 1/16. Salts are hashes, so they are deterministic across task retries.
    The lookup's key values must fit the key types of ``rows``.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(tasks * _BUCKETS_PER_TASK))
    skewed_buckets = F.broadcast(_find_skewed_buckets(rows, bucket, tasks))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        bucketed = df.withColumn("_bucket", bucket).join(
            skewed_buckets, "_bucket", "left"
        )
        return bucketed.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*spread), n_salts))
    # Align the key types: equal values of different types would hash to different buckets.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys}
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _fits(lookup: DataFrame, max_rows: int) -> bool:
    return lookup.count() <= max_rows


def _find_skewed_buckets(rows: DataFrame, bucket: Column, tasks: int) -> DataFrame:
    bucket_sizes = materialize(rows.groupBy(bucket.alias("_bucket")).count())
    rows_per_task = max((bucket_sizes.agg(F.sum("count")).first()[0] or 0) / tasks, 1)
    return bucket_sizes.select(
        "_bucket", F.ceil(F.col("count") / rows_per_task).alias("_salts")
    ).filter("_salts > 1")
