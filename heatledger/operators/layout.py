"""Repartition a full time-series table for sorting and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from heatledger.operators.ordering import with_preceding_total
from heatledger.schemas import Table

# Rows are sorted in memory, where they take ten times the compressed size that Spark would use to size the task.
_MOST_ROWS_PER_TASK = 2_000_000

# Avoid splitting a small table into tiny files just to use all cores.
_MIN_ROWS_PER_TASK = 100_000


def repartition_by_date_range(
    table: Table, df: DataFrame, dates: DataFrame
) -> DataFrame:
    """Repartition into contiguous date ranges of bounded size. A skewed date is split by hashing ``table.unit``.

    Args:
        dates: A DataFrame that is cheaper to count than ``df`` and has at least as many rows per ``date_value``.
    """
    epoch_day = expr("coalesce(unix_date(date_value), 0)")
    daily_counts = dates.groupBy(epoch_day.alias("day")).agg(
        count("*").alias("day_rows")
    )
    day_offsets = with_preceding_total(daily_counts, "day", "day_rows", "earlier_rows")
    total_rows = day_offsets.select(F.sum("day_rows")).first()[0] or 0
    rows_per_core = total_rows // df.sparkSession.sparkContext.defaultParallelism + 1
    rows_per_task = min(_MOST_ROWS_PER_TASK, max(_MIN_ROWS_PER_TASK, rows_per_core))

    partition_id = expr(
        f"int((earlier_rows + pmod(xxhash64({', '.join(table.unit)}), day_rows)) DIV {rows_per_task})"
    )
    with_offsets = df.withColumn("day", epoch_day).join(
        broadcast(day_offsets), "day", "left"
    )
    packed = _pack_rows(
        table, with_offsets.select(partition_id.alias("task"), *df.columns)
    )
    return _unpack_rows(
        table, packed.repartitionById(total_rows // rows_per_task + 1, "task")
    ).select(*df.columns)


def _pack_rows(table: Table, df: DataFrame) -> DataFrame:
    """Improve compression by putting repetitive columns first and nulling raw text that duplicates the measure."""
    if not table.raw_text:
        return df
    flagged = df.withColumn(
        "spelt", col(table.raw_text) == col(table.measure).cast("string")
    )
    varying_cols = [
        table.raw_text,
        *(name for name in table.key if name not in table.unit),
        table.measure,
    ]
    reordered = flagged.select(
        *(name for name in flagged.columns if name not in varying_cols), *varying_cols
    )
    return reordered.withColumn(
        table.raw_text, expr(f"if(spelt, NULL, {table.raw_text})")
    )


def _unpack_rows(table: Table, df: DataFrame) -> DataFrame:
    if not table.raw_text:
        return df
    return df.withColumn(
        table.raw_text, expr(f"if(spelt, string({table.measure}), {table.raw_text})")
    )
