"""DataFrame upserts: insert new keys and update existing ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

INSERT, UPDATE, KEPT = "insert", "update", "kept"


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest values in ``order_cols``.

    Uses an aggregation rather than a window, so partial aggregation reduces a skewed key to one row
    per task before the shuffle.
    """
    value_struct = struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        max_by(value_struct, struct(*order_cols)).alias("winner")
    )
    return latest.select(*key_cols, "winner.*")


def not_older(*version_cols: str) -> str:
    """Build a :func:`merge_rows` condition that requires the incoming version to be at least the stored version."""
    incoming_fields = ", ".join(f"incoming_{name} AS {name}" for name in version_cols)
    return f"struct({incoming_fields}) >= struct({', '.join(version_cols)})"


def merge_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    update_condition: str = "true",
    measure_col: str | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. Both must have unique, non-null keys.

    Only stored columns that are also in ``incoming`` are written, including null values. The other columns
    keep their value on update and are null on insert.

    Args:
        update_condition: SQL predicate for overwriting a stored row, over its columns and ``incoming_<column>``.
        measure_col: If given, ``old_value`` holds this column's stored value for every incoming key.

    Returns:
        The merged rows with their ``action``: ``insert``, ``update`` or ``kept``.
    """
    value_cols = [name for name in stored.columns if name not in key_cols]
    update_cols = [name for name in value_cols if name in incoming.columns]
    target = stored.selectExpr(*key_cols, *value_cols, "true AS was_stored")
    source = incoming.selectExpr(
        *key_cols,
        *(f"{name} AS incoming_{name}" for name in update_cols),
        "true AS arrived",
    )

    should_write = f"arrived AND (was_stored IS NULL OR {update_condition})"
    exprs = [
        (
            f"if({should_write}, incoming_{name}, {name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in stored.columns
    ]
    exprs.append(
        f"if({should_write}, if(was_stored, '{UPDATE}', '{INSERT}'), '{KEPT}') AS action"
    )
    if measure_col:
        exprs.append(f"if(arrived, {measure_col}, NULL) AS old_value")
    return target.join(source, list(key_cols), "full_outer").selectExpr(*exprs)


def insert_rows(
    incoming: DataFrame, dtypes: Mapping[str, str], measure_col: str | None = None
) -> DataFrame:
    """Return the :func:`merge_rows` result for an empty table with the given column types, skipping the join."""
    exprs = [
        name if name in incoming.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
    ]
    exprs.append(f"'{INSERT}' AS action")
    if measure_col:
        exprs.append(f"CAST(NULL AS {dtypes[measure_col]}) AS old_value")
    return incoming.selectExpr(*exprs)


def written_rows(merged: DataFrame) -> DataFrame:
    """Filter a merge result to the inserted and updated rows."""
    return merged.filter(col("action") != KEPT)
