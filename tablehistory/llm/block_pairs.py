"""Compare the rows of two tables in blocks, as numpy matrices, without a row for each pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, on average.
BLOCK_ROWS = 4096


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1 if len(column) else 0)


def for_block_pairs(
    left: DataFrame, right: DataFrame, on: list[str], compute: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """The rows that ``compute`` returns for every pair of a left and a right block.

    Rows meet where they agree on the columns ``on`` (compared as Spark joins, so nulls meet nothing).  A
    group of any size is cut into blocks of about ``BLOCK_ROWS`` rows, and each pair of blocks is a task's
    work of its own, so memory is bounded and no key keeps one task busy.  A left row is copied once for
    each right block of its group, and the other way round.
    """
    count = lambda df, name: df.groupBy(*on).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    blocks = count(left, "left_blocks").join(count(right, "right_blocks"), on)

    def dealt(df: DataFrame, own: str, other: str, other_blocks: str) -> DataFrame:
        # The block follows from the row itself, so a task that runs again deals its rows the same way.
        drawn = df.withColumn(own, F.xxhash64(*df.columns)).join(blocks, on).withColumn(own, F.pmod(own, f"{own}s").cast("int"))
        return drawn.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks).cast("int") - 1))).drop("left_blocks", "right_blocks")

    keys = [*on, "left_block", "right_block"]
    a = dealt(left, "left_block", "right_block", "right_blocks").groupBy(*keys)
    right = right.select(*(F.col(c).alias(c) for c in right.columns))  # so that both sides may come from one table
    b = dealt(right, "right_block", "left_block", "left_blocks").groupBy(*keys)
    return a.cogroup(b).applyInArrow(compute, schema)


def first_rows(df: DataFrame, per: list[str], order: list, count: int, rank: str = "rank") -> DataFrame:
    """The first ``count`` rows of each group, numbered from 1."""
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*per).orderBy(*order))).where(F.col(rank) <= count)
