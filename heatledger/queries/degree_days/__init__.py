"""Heating and cooling degree-day queries for dependent points and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatledger.analytics import audits, temperatures
from heatledger.plans import derived
from heatledger.queries.defaults import RUN, new_store
from heatledger.schemas import (
    DEGREE_DAY_POINTS,
    MARKERS,
    METADATA,
    POINTS,
    READINGS,
    STATIONS,
)
from heatledger.settings import RunSettings
from heatledger.sources.store import open_tables
from heatledger.sources.workspace import materialize


def refresh_degree_days(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Recompute stale degree days, upsert them into their points, and return the readings written."""
    store = new_store(
        spark,
        data_dir,
        DEGREE_DAY_POINTS,
        STATIONS,
        POINTS,
        MARKERS,
        METADATA,
        READINGS,
    )
    written = derived.refresh_degree_days(store, run)
    store.commit()
    return written.select(*READINGS.columns, "action")


def rebuild_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the full degree-day history. Required after a base temperature changes."""
    store = new_store(
        spark, data_dir, DEGREE_DAY_POINTS, STATIONS, POINTS, METADATA, READINGS
    )
    history = derived.rebuild_degree_days(store)
    store.commit()
    return history


def reconcile_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored degree days that do not match the recomputed values."""
    tables = open_tables(spark, data_dir)
    return audits.detect_degree_day_drift(
        materialize(derived.degree_day_history(tables), "history"), tables.readings
    )


def year_to_date_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date degree-day totals, along with rolling 30-day and prior-year totals."""
    return temperatures.compute_running_degree_days(
        derived.degree_day_history(open_tables(spark, data_dir))
    )


def degree_days_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly degree days for base temperatures from 50 to 75."""
    tables = open_tables(spark, data_dir)
    return temperatures.compute_degree_days_by_base(tables.stations, tables.readings)


def time_weighted_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily degree days, weighting each temperature by its duration."""
    tables = open_tables(spark, data_dir)
    return temperatures.time_weighted_degree_days(tables.stations, tables.readings)
