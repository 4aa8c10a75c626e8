"""Streaming job state: a log of accepted readings, stored in one chunk per day.

Deduplication keeps the reading with the lowest ``ingest_seq``, regardless of batch order. A watermark
would drop rows depending on that order, and aggregation state would be unbounded without one. Instead,
each batch is deduplicated and appended to the log, and only the affected (series, day) pairs are
recomputed. Days that accumulate more than ``MAX_APPENDS`` writes are deduplicated and compacted.

A batch replayed after a restart is logged twice. This is safe because the log is always
deduplicated on read, which makes every update idempotent.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.clock import Grain, utc_date
from meterflow.operators.feeds import deduplicate_readings
from meterflow.operators.frames import MAX_BROADCAST_ROWS
from meterflow.sources.chunks import ChunkedTable
from meterflow.sources.files import materialize
from meterflow.sources.schemas import Dataset
from meterflow.sources.workspace import Workspace

MAX_APPENDS = 6


@dataclass(frozen=True)
class Touched:
    """The (series, day) pairs affected by a batch.

    Attributes:
        pairs: materialized ``_series`` and ``_day`` rows, with a broadcast hint if the row count is small enough.
    """

    days: frozenset[date]
    pairs: DataFrame

    @classmethod
    def by(
        cls, df: DataFrame, key_col: str = "source_id", day_expr: Column | None = None
    ) -> "Touched":
        """Build from the distinct (series, day) pairs in ``df``. The day defaults to the UTC date of ``ts``."""
        pairs_df = df.select(
            F.col(key_col).alias("_series"),
            (utc_date() if day_expr is None else day_expr).alias("_day"),
        )
        pairs_df = materialize(pairs_df.distinct())
        days, pair_count = pairs_df.agg(F.collect_set("_day"), F.count("*")).first()
        return cls(
            frozenset(days),
            F.broadcast(pairs_df) if pair_count <= MAX_BROADCAST_ROWS else pairs_df,
        )

    def months(self) -> "Touched":
        """Return the pairs with each day truncated to the start of its month."""
        return Touched.by(self.pairs, "_series", F.trunc("_day", "month"))

    def with_adjacent_days(self) -> "Touched":
        return Touched.by(
            self.pairs,
            "_series",
            F.explode(F.sequence(F.col("_day") - 1, F.col("_day") + 1)),
        )

    def match(
        self, df: DataFrame, table: ChunkedTable, how: str = "left_semi"
    ) -> DataFrame:
        """Filter a table's rows to the affected (series, chunk) pairs, or exclude them with ``left_anti``."""
        return df.join(
            self.pairs,
            (F.col(table.key) == F.col("_series")) & (table.chunk == F.col("_day")),
            how,
        )

    def read(self, table: ChunkedTable) -> DataFrame:
        return self.match(table.read_chunks(self.days), table)


class ReadingLog:
    """A log of the readings that a streaming job has accepted from one feed."""

    def __init__(
        self, workspace: Workspace, job: str, dataset: Dataset, schema: StructType
    ) -> None:
        self._dataset = dataset
        log_dir = f"{workspace.root}/streams/{job}/{dataset.name}_log"
        self.table = ChunkedTable(
            workspace.spark, log_dir, schema, dataset.key, grain=Grain.DAY
        )
        self.table.recover()

    def record(self, batch_df: DataFrame) -> Touched:
        """Append a batch, compact days with too many appends, and return the affected (series, day) pairs."""
        batch_df = batch_df.select(*self.table.schema.names)
        affected = Touched.by(batch_df, self._dataset.key)
        existing_days = affected.days & set(self.table.chunks())
        self.table.append(affected.days, self._winners(batch_df))
        if days_to_compact := [
            day for day in existing_days if len(self.table.writes(day)) > MAX_APPENDS
        ]:
            self.table.rewrite_chunks(days_to_compact, self._winners)
        return affected

    def readings(self, affected: Touched) -> DataFrame:
        """Return deduplicated readings, one per series and hour, for the affected (series, day) pairs."""
        return self._winners(affected.read(self.table))

    def whole_days(self, days: Collection[date]) -> DataFrame:
        """Return deduplicated readings for all series on the given days."""
        return self._winners(self.table.read_chunks(days))

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_readings(df, self._dataset)
