"""Data quality checks for the catalog, change markers and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatledger.analytics import audits, quality, weather
from heatledger.queries.defaults import RUN
from heatledger.settings import RunSettings
from heatledger.sources.store import open_tables


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations among stations, points, buildings and readings."""
    tables = open_tables(spark, data_dir)
    return audits.audit_catalog(
        tables.stations,
        tables.points,
        tables.buildings,
        tables.aliases,
        tables.degree_day_points,
        tables.readings,
    )


def audit_point_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose change marker is inconsistent with their readings."""
    tables = open_tables(spark, data_dir)
    return audits.audit_markers(tables.markers, tables.readings)


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose raw text does not match the stored numeric value."""
    return quality.find_raw_value_mismatches(open_tables(spark, data_dir).readings)


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physically impossible weather readings and isolated temperature spikes."""
    tables = open_tables(spark, data_dir)
    return quality.implausible_readings(tables.points, tables.readings)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical readings from a temperature point."""
    tables = open_tables(spark, data_dir)
    return quality.find_stuck_runs(tables.points, tables.readings)


def incomplete_station_days(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Find station-days that count as present but are missing hours or entire weather elements."""
    tables = open_tables(spark, data_dir)
    return weather.find_incomplete_days(
        tables.stations, tables.points, tables.readings, run
    )
