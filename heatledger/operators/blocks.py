"""Partition time series into time blocks so that ordered operations can run in parallel.

A window partitioned only by point would put years of high-frequency readings into one task. A block spans one
week, so it holds at most 604,800 readings per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, floor, sequence

from heatledger.functions.clock import DAY

BLOCK_SECONDS = 7 * DAY


def block_index(second: Column) -> Column:
    """Return the index of the block containing a wall-clock second."""
    return floor(second / BLOCK_SECONDS)


def assign_overlapping_blocks(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign rows to a ``block`` by wall-clock ``second``, replicating boundary rows into neighbouring blocks.

    Each row's primary block then contains all rows up to ``look_back`` seconds before it and
    ``look_ahead`` seconds after it. Use :func:`is_primary_block` to drop the copies afterwards.
    """
    second = col("second")
    return df.withColumn(
        "block",
        explode(
            sequence(block_index(second - look_ahead), block_index(second + look_back))
        ),
    )


def is_primary_block() -> Column:
    """Return whether a row is in its primary block rather than an overlap copy."""
    return col("block") == block_index(col("second"))


def block_window() -> WindowSpec:
    """Return a window partitioned by point and block, ordered by time."""
    return Window.partitionBy("point_id", "block").orderBy("second")
