"""Row numbering and ordered window calculations over data too large for a single task.

Where order matters, rows are range-partitioned into evenly sized chunks. Each chunk is processed independently,
and a one-row summary per chunk propagates results across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from heatledger.sources.workspace import materialize


def with_new_ids(
    df: DataFrame, id_col: str, natural_key: Sequence[str], max_id: Column
) -> DataFrame:
    """Assign deterministic sequential ids starting at ``max_id + 1``, ordered by a unique natural key."""
    keyed = df.withColumns({"natural_key": struct(*natural_key), "one": lit(1)})
    ranked = with_preceding_total(keyed, "natural_key", "one", "rows_before")
    return ranked.select(*df.columns, (max_id + col("rows_before") + 1).alias(id_col))


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the chunks to keep them stable across later steps and retries.
    return materialize(
        df.repartitionByRange(*order_by).withColumn("chunk", spark_partition_id()),
        "chunks",
    )


def with_preceding_total(
    df: DataFrame, order_by: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add the running total of the integer ``weight_col``, excluding the current row. ``order_by`` must be unique."""
    chunks = _materialize_range_partitions(df, [order_by])
    totals = dict(chunks.groupBy("chunk").agg(F.sum(weight_col)).collect())
    offsets = accumulate(
        (totals.get(chunk, 0) for chunk in range(max(totals, default=0))), initial=0
    )
    chunk_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[chunk]"
    )
    sum_within_chunk = F.sum(weight_col).over(
        Window.partitionBy("chunk").orderBy(order_by)
    ) - col(weight_col)
    return chunks.withColumn(output_col, chunk_offset + sum_within_chunk).drop("chunk")


def with_preceding_value(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows with the same key, ordered by ``order_by``.

    Equivalent to ``lag`` ignoring nulls, but scales to any number of rows per key. ``order_by`` must be unique per key.
    """
    chunks = _materialize_range_partitions(df, [*key_cols, order_by])
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*key_cols, "chunk")
        .orderBy(order_by)
        .rowsBetween(*preceding_frame)
    )
    preceding_chunks = (
        Window.partitionBy(*key_cols).orderBy("chunk").rowsBetween(*preceding_frame)
    )
    carried_values = (
        chunks.groupBy(*key_cols, "chunk")
        .agg(max_by(value, when(value.isNotNull(), order_by)).alias("final"))
        .select(
            *key_cols,
            "chunk",
            last("final", ignorenulls=True).over(preceding_chunks).alias("carried"),
        )
        .filter(col("carried").isNotNull())
    )
    return (
        chunks.join(carried_values, [*key_cols, "chunk"], "left")
        .withColumn(
            output_col,
            coalesce(last(value, ignorenulls=True).over(preceding_rows), "carried"),
        )
        .drop("chunk", "carried")
    )
