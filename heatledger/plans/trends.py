"""Jobs that merge incoming readings into the trend table and maintain its change markers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from heatledger.functions.clock import timestamp_literal
from heatledger.operators.joins import KeySet
from heatledger.operators.markers import markers_for
from heatledger.operators.updates import (
    invalid_updates,
    newest_updates,
    update_markers,
    valid_updates,
)
from heatledger.operators.upsert import INSERT, UPDATE, not_older, written_rows
from heatledger.schemas import MARKERS, READINGS, SERIES_DAY, UPDATE_QUARANTINE
from heatledger.settings import RunSettings
from heatledger.sources.store import Store
from heatledger.sources.workspace import new_folder, run_concurrently

UPDATE_WRITER = "update"


def mark_days(store: Store, written: DataFrame, marker: int) -> DataFrame:
    """Set the marker for each point-day in ``written``. Derived days with a lower marker become stale."""
    return store.rewrite(MARKERS, markers_for(written, marker))


def with_stored_values(
    store: Store, readings: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Add ``was_stored`` (whether the reading's key exists in the store) and ``old_value`` (its stored numeric value).

    Stored readings for other days are pruned before the join. In a large batch, days not yet in the store skip it too.

    Args:
        days: The distinct series-days in ``readings``, if the caller can provide them more cheaply.
    """
    days = readings.select(*SERIES_DAY).distinct() if days is None else days
    incoming_keys = KeySet.write(days, new_folder(store.spark, "compared-days"))
    if incoming_keys.few:
        lookup_keys = incoming_keys
        candidates = readings
        new_readings = readings.limit(0)
    else:
        lookup_keys = KeySet.write(
            store.held_units(READINGS, incoming_keys),
            new_folder(store.spark, "held-days"),
        )
        candidates, new_readings = lookup_keys.sieve.split(readings)
    stored = store.read(READINGS, only=lookup_keys, exact=False)
    old_values = stored.selectExpr(
        *READINGS.key, "numeric_value AS old_value", "true AS was_stored"
    )
    joined = candidates.join(old_values.hint("merge"), list(READINGS.key), "left")
    return joined.unionByName(new_readings, allowMissingColumns=True).fillna(
        False, ["was_stored"]
    )


def upsert_readings(
    store: Store,
    readings: DataFrame,
    writer: str,
    run: RunSettings,
    days: DataFrame | None = None,
    keep_markers: bool = False,
) -> DataFrame:
    """Upsert readings with audit columns, and return the written rows as stored, with their ``action``.

    If ``readings`` has no ``rd_value`` column, numeric values are updated and the raw text is preserved.

    Args:
        days: Rows covering all series-days in ``readings``, if the caller can provide them more cheaply.
        keep_markers: Whether to set the markers of the written days to the run time.
    """
    incoming = readings.withColumns(
        {"written_by": lit(writer), "written_at": timestamp_literal(run.as_of)}
    )
    written = written_rows(store.upsert(READINGS, incoming, units=days))
    if keep_markers:
        mark_days(store, written, run.marker)
    return written


def merge_updates(
    store: Store, updates: DataFrame, keep_raw_text: bool = False
) -> DataFrame:
    """Merge the latest valid update for each reading into the trend table.

    The update ID is stored with each reading, so batches are idempotent and can be applied out of order.

    Returns:
        All readings for the affected series-days, with ``action`` and ``old_value``.
    """
    value_cols = ("numeric_value",) if keep_raw_text else ("rd_value", "numeric_value")
    audit_exprs = (
        f"'{UPDATE_WRITER}' AS written_by",
        "received_at AS written_at",
        "update_id AS origin_id",
    )
    # Prune columns first: deduplication selects the entire row, so Spark would also shuffle unused columns.
    projected = updates.select("update_id", "received_at", *READINGS.key, *value_cols)
    incoming = newest_updates(projected).selectExpr(
        *READINGS.key, *value_cols, *audit_exprs
    )
    not_superseded = f"written_by IS DISTINCT FROM '{UPDATE_WRITER}' OR incoming_origin_id >= origin_id"
    return store.upsert(
        READINGS, incoming, not_superseded, units=valid_updates(updates)
    )


def apply_updates(
    store: Store, updates: DataFrame, keep_raw_text: bool = False
) -> DataFrame:
    """Quarantine invalid updates idempotently and merge the rest with :func:`merge_updates`."""
    merged, _ = run_concurrently(
        store.spark,
        lambda: merge_updates(store, updates, keep_raw_text),
        lambda: store.append_new(UPDATE_QUARANTINE, invalid_updates(updates)),
    )
    return merged


def apply_waiting_updates(
    store: Store,
    run: RunSettings,
    keep_markers: bool = False,
    keep_raw_text: bool = False,
) -> DataFrame:
    """Run :func:`apply_updates` on the store's updates table, and optionally mark the written days with the run time."""
    merged = apply_updates(store, store.updates, keep_raw_text)
    if keep_markers:
        mark_days(store, written_rows(merged), run.marker)
    return merged


def advance_markers(store: Store, updates: DataFrame) -> DataFrame:
    """Advance each affected day's marker to the time its updates were received.

    This only invalidates derived days written before the updates were received. If a nightly run may have happened
    since then, use :func:`apply_waiting_updates` instead.

    Returns:
        Each affected day with its old and new marker. Markers never decrease.
    """
    merged = store.upsert(MARKERS, update_markers(updates), not_older("new_records"))
    action = when(col("action") == INSERT, INSERT).otherwise(UPDATE)
    return merged.select(
        *MARKERS.key,
        col("old_value").alias("old_marker"),
        "new_records",
        action.alias("action"),
    )
