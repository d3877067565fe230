"""Helpers for joining results back to documents that may have null or duplicate ids and arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    sequence,
    sha2,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from heatledger.operators.joins import KeySet
from heatledger.sources.workspace import measure_bytes, materialize_lookup


def row_key() -> Column:
    """Return a short, non-null join key that is equal for rows with the same id and text."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("row_key")


def salt_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Replace duplicate hashes in the ``key`` column with a new hash per row that is deterministic across retries.

    A content hash cannot distribute a heavily duplicated row across tasks, so identical rows are counted before the
    shuffle and then regenerated with a copy index as the salt. Input without duplicate keys is returned unchanged.
    """
    duplicate_hashes = materialize_lookup(
        df.groupBy(key).count().filter("count > 1").select(key), "shared-hashes"
    )
    duplicate_keys = KeySet(duplicate_hashes, measure_bytes(duplicate_hashes))
    if not duplicate_keys.size:
        return df
    # Not all types are groupable. Hash both forms: a string cast conflates null and "null"; JSON drops microseconds.
    row = struct(*df.columns)
    content_hash = sha2(concat(row.cast("string"), to_json(row)), 256).alias("content")
    row_counts = (
        duplicate_keys.keep(df)
        .groupBy(content_hash)
        .agg(first(row).alias("row"), count("*").alias("count"))
    )

    # Explode in two stages of sqrt(count) each, so that no single task generates all copies of a row.
    last_index = col("count") - 1
    chunk_size = ceil(sqrt("count"))
    chunks = row_counts.withColumn(
        "start", explode(sequence(lit(0), last_index, chunk_size))
    )
    chunks = chunks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "content",
        "start",
    )
    copies = chunks.withColumn(
        "number",
        explode(sequence("start", least(col("start") + chunk_size - 1, last_index))),
    )
    salted_row = col("row").withField(key, xxhash64("content", "number"))
    return copies.select(inline(array(salted_row))).unionByName(duplicate_keys.drop(df))


def temp_column_names(docs: DataFrame) -> list[str]:
    """Return the temporary names that :func:`stash_columns` assigns to the columns of ``docs``."""
    return [f"own_{i}" for i in range(len(docs.columns))]


def stash_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns and give the original columns temporary names to avoid name collisions."""
    return docs.select("*", *working_columns.values()).toDF(
        *temp_column_names(docs), *working_columns
    )


def restore_columns(
    df: DataFrame, docs: DataFrame, **result_columns: Column
) -> DataFrame:
    """Restore the column names of ``docs``. Each result column replaces the one with the same name or is appended."""
    columns = {
        name.lower(): col(temp_name).alias(name)
        for name, temp_name in zip(docs.columns, temp_column_names(docs))
    }
    return df.select(
        *(
            columns
            | {
                name.lower(): value.alias(name)
                for name, value in result_columns.items()
            }
        ).values()
    )
