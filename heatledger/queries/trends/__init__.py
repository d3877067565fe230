"""Queries that maintain, transfer and aggregate the trend table."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from heatledger.operators.upsert import written_rows
from heatledger.plans import markers, trends
from heatledger.queries.defaults import RUN, new_store
from heatledger.schemas import (
    DEGREE_DAY_POINTS,
    MARKERS,
    POINTS,
    READINGS,
    STATIONS,
    UPDATES,
)
from heatledger.settings import RunSettings
from heatledger.sources.export import write_export
from heatledger.sources.store import open_tables
from heatledger.sources.workspace import materialize, new_folder


def upsert_trend_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into the trend table and return each written reading with its previous value."""
    store = new_store(spark, data_dir, UPDATES, READINGS)
    merged = trends.apply_updates(store, store.updates)
    store.commit()
    return written_rows(merged).select(*READINGS.columns, "action", "old_value")


def upsert_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert numeric values only, preserving the raw text, and return all readings for the affected days."""
    store = new_store(spark, data_dir, UPDATES, READINGS)
    merged = trends.merge_updates(store, store.updates, keep_raw_text=True)
    store.commit()
    return merged.select(*READINGS.columns, "action")


def refresh_point_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the change markers for days affected by pending updates."""
    store = new_store(spark, data_dir, UPDATES, MARKERS)
    advanced_markers = trends.advance_markers(store, store.updates)
    store.commit()
    return advanced_markers


def repair_change_markers(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Backfill missing change markers so that those source days propagate to their derived points."""
    store = new_store(spark, data_dir, MARKERS, READINGS, POINTS, DEGREE_DAY_POINTS)
    repaired_markers = markers.repair_markers(store, run)
    store.commit()
    return repaired_markers
