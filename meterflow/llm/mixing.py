"""Temperature mixing: sources are sampled in proportion to their token shares raised to an exponent.

An exponent of 1 keeps the natural mixture and 0 weights all sources equally. The exponent is found by bisection. Each
source's documents are then sampled epoch by epoch, with a new block permutation per epoch, until its token quota is
reached. Documents only need a join with one row per source, so texts are not shuffled as long as those rows can be
broadcast.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.documents import text_or_empty, words
from meterflow.llm.lookups import look_up
from meterflow.llm.runtime import working_space
from meterflow.sources.files import materialize

# One aggregation evaluates every exponent reachable in four bisection steps; five passes give about 1e-6 precision.
_BISECTIONS_PER_PASS = 4
_PASSES = 5


class _MixtureStats(NamedTuple):
    """Statistics for one exponent: the normalised weight entropy (0 to 1) and the epochs of the smallest source."""

    entropy: float
    most_epochs: float


def mix_sources(
    docs: DataFrame,
    *,
    tokens: Column | None = None,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mixture of about ``budget`` tokens, weighted by :func:`compute_source_weights`.

    ``budget`` defaults to the corpus size. ``tokens`` is the document length, by default the word count plus one end
    token. Each row is returned once per time it is sampled, with ``epoch`` (zero-based), ``source_weight`` and
    ``turn``, which replace any existing columns with those names. Reading in ``turn`` order, from 0 to 1, preserves
    the weights throughout training. Sample counts of documents in the same source differ by at most one, and each
    source is within half a document of its quota. The sample depends on ``seed``, ids and texts, not on partitioning.

    A null source is treated as a separate source. Null texts are treated as empty, null ids are allowed, and lengths
    that are null or below 1 count as 1. Rows with the same id and text are sampled together. Empty input returns an
    empty result.
    """
    tokens = F.size(words(F.col("text"))) + 1 if tokens is None else tokens
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("lot"),
        F.greatest(tokens.cast("long"), F.lit(1)).alias("tokens"),
    )
    with working_space(docs.sparkSession) as persist:
        keys = materialize(keyed_docs.drop("row"))
        sources = materialize(
            keys.groupBy("origin").agg(
                F.sum("tokens").alias("tokens"), F.count("*").alias("docs")
            )
        )
        weights = compute_source_weights(
            sources, budget=budget, target_entropy=target_entropy, max_epochs=max_epochs
        )
        plan = persist(_build_sampling_plan(keys, weights, seed))

    sampled = (
        look_up(keyed_docs.drop("tokens"), plan, "origin", spread=["lot"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("place", _place(F.col("epoch"), seed))
        .filter(
            (F.col("epoch") < F.col("last_epoch"))
            | (F.struct("place", "lot") < F.col("stop"))
        )
    )
    progress = (F.col("epoch") + F.col("place") / F.col("blocks")) / F.col("epochs")
    new_columns = {
        "epoch": F.col("epoch"),
        "source_weight": F.col("weight"),
        "turn": F.least(progress, F.lit(1.0)),
    }
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return sampled.select(row.alias("row")).select("row.*")


def compute_source_weights(
    sources: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Add ``exponent``, ``weight``, ``quota`` and ``epochs``, given one row per source with positive ``tokens``.

    The exponent is the largest value up to 1 at which the entropy of the weights reaches ``target_entropy`` times the
    entropy of uniform weights. It is increased as needed so that no source is repeated more than ``max_epochs`` times.
    Raises ``ValueError`` if the budget exceeds this limit even with the natural mixture.
    """
    count, total, min_size = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    budget = (total or 0) if budget is None else budget
    if count and not 0 <= budget <= max_epochs * total:
        raise ValueError(
            f"a budget of {budget} tokens cannot be drawn in {max_epochs} epochs of {total}"
        )

    def evaluate(exponents: Sequence[float]) -> list[_MixtureStats]:
        candidates = sources.select(
            "tokens", F.explode(F.lit(list(exponents))).alias("exponent")
        )
        power = F.pow("tokens", "exponent")
        sums = (
            candidates.groupBy("exponent")
            .agg(F.sum(power), F.sum(power * F.log(power)))
            .collect()
        )
        return [
            _MixtureStats(
                (math.log(norm) - logs / norm) / math.log(count),
                budget * min_size ** (exponent - 1) / norm,
            )
            for exponent, norm, logs in sorted(sums)
        ]

    def is_too_uniform(exponents: Sequence[float]) -> list[bool]:
        return [
            stats.entropy > target_entropy or stats.most_epochs > max_epochs
            for stats in evaluate(exponents)
        ]

    exponent = _bisect(is_too_uniform) if count > 1 else 1.0
    power = F.pow("tokens", exponent)
    weight = power / (sources.agg(F.sum(power)).first()[0] or 1.0)
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": quota,
            "epochs": quota / F.col("tokens"),
        }
    )


def _bisect(is_too_low: Callable[[Sequence[float]], list[bool]]) -> float:
    """Return the smallest value between 0 and 1 for which ``is_too_low`` is false, or 1 if there is none."""
    low, width = 0.0, 1.0
    for _ in range(_PASSES):
        width /= 2**_BISECTIONS_PER_PASS
        low += width * sum(
            is_too_low(
                [low + width * step for step in range(1, 2**_BISECTIONS_PER_PASS)]
            )
        )
    return low + width


def _place(epoch: Column, seed: int) -> Column:
    """Return a document's block position in an epoch. An odd factor modulo a power of two permutes the blocks."""
    factor, shift = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "origin", epoch), "blocks")
        for salt in (0, 1)
    )
    return F.pmod(factor.bitwiseOR(1) * F.pmod("lot", "blocks") + shift, "blocks")


def _build_sampling_plan(keys: DataFrame, weights: DataFrame, seed: int) -> DataFrame:
    """Compute each source's final, partial epoch and the block position and hash of the first document it excludes.

    A source has about as many blocks as documents per block, so window partitions hold at most about the square root
    of its document count.
    """
    quotas = weights.select(
        "origin",
        "weight",
        "epochs",
        F.pow(2.0, F.ceil(F.log2("docs") / 2)).cast("long").alias("blocks"),
        F.expr("quota div tokens").cast("int").alias("last_epoch"),
        (F.col("quota") % F.col("tokens")).alias("left"),
    )
    docs = look_up(keys, quotas, "origin", spread=["lot"]).withColumn(
        "place", _place(F.col("last_epoch"), seed)
    )

    def deduct_quota(df: DataFrame, *order_cols: str) -> DataFrame:
        """Sum tokens per block or document hash, and set ``left`` to the quota remaining before it."""
        totals = df.groupBy("origin", "left", *order_cols).agg(
            F.sum("tokens").alias("tokens")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("origin").orderBy(*order_cols)
        ) - F.col("tokens")
        return totals.withColumn("left", F.col("left") - preceding_tokens)

    last_blocks = materialize(
        deduct_quota(docs, "place").filter("left >= 0 AND left < tokens").drop("tokens")
    )
    tail = deduct_quota(
        look_up(docs.drop("left"), last_blocks, ["origin", "place"], spread=["lot"]),
        "place",
        "lot",
    )
    first_excluded = F.min(
        F.when(F.col("left") * 2 < F.col("tokens"), F.struct("place", "lot"))
    )
    next_block = F.struct(
        (F.max("place") + 1).alias("place"), F.lit(-(2**63)).alias("lot")
    )
    cutoffs = tail.groupBy("origin").agg(
        F.coalesce(first_excluded, next_block).alias("stop")
    )
    return quotas.drop("left").join(cutoffs, "origin")
