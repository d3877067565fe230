"""Queries for alias points, which expose a station's weather readings to buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatledger.analytics.audits import detect_alias_drift
from heatledger.operators.points import with_point_details
from heatledger.plans import derived
from heatledger.queries.defaults import RUN, new_store
from heatledger.schemas import ALIASES, BUILDINGS, MARKERS, POINTS, READINGS, STATIONS
from heatledger.settings import RunSettings
from heatledger.sources.store import open_tables


def propagate_alias_values(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Create and populate alias points, and return the readings written; ``point_id`` is null for new points."""
    store = new_store(
        spark, data_dir, ALIASES, BUILDINGS, STATIONS, POINTS, MARKERS, READINGS
    )
    points_before = store.points
    written = derived.propagate_aliases(store, run)
    store.commit()
    return with_point_details(written, store.points, points_before).select(
        "site_id",
        "building_id",
        col("earlier_point_id").alias("point_id"),
        col("origin_id").alias("source_point_id"),
        "date_value",
        "time_value",
        "rd_value",
        "numeric_value",
        "action",
    )


def repair_alias_values(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Repair missing or incorrect readings on existing alias points, and return each with its old value."""
    store = new_store(spark, data_dir, ALIASES, BUILDINGS, STATIONS, POINTS, READINGS)
    repaired = derived.repair_aliases(store, run)
    store.commit()
    return repaired.select(*READINGS.columns, "action", "old_value")
