"""Bounded ordered windows, computed over overlapping blocks instead of a whole series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_COLUMN = "_block"

# A transformation that adds columns using the given ordered window.
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def assign_overlapping_blocks(
    df: DataFrame, position: Column, size: int, behind: int, ahead: int = 0
) -> DataFrame:
    """Assign each row to a block of ``size`` positions and replicate it to blocks whose window frames include it."""
    first_block = F.floor((position - ahead) / size)
    last_block = F.floor((position + behind) / size)
    return df.withColumn(BLOCK_COLUMN, F.explode(F.sequence(first_block, last_block)))


def apply_blockwise_window(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    step: WindowStep,
    *,
    behind: int,
    ahead: int = 0,
    size: int = 50_000,
) -> DataFrame:
    """Apply a window step that reads at most ``behind`` preceding and ``ahead`` following positions.

    Equivalent to one window per series ordered by the integer ``position``, but each window
    partition holds at most one block plus its overlap, regardless of series length.
    """
    size = max(size, behind + ahead)
    position_col = F.col("_position")
    blocks = assign_overlapping_blocks(
        df.withColumn("_position", position), position_col, size, behind, ahead
    )
    return (
        step(blocks, Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(position_col))
        .filter(F.col(BLOCK_COLUMN) == F.floor(position_col / size))
        .drop(BLOCK_COLUMN, "_position")
    )
