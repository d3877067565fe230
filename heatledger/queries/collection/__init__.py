"""Queries that find missing station-days, request them from the weather service and store the responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.operators import calls, gaps, points
from heatledger.plans import collection
from heatledger.plans.range_collection import collect_ranges
from heatledger.queries.defaults import (
    ARCHIVE_KEY,
    PLANNED_CALLS_PER_RUN,
    RUN,
    log_collection_errors,
    new_store,
)
from heatledger.schemas import (
    CALENDAR,
    POINTS,
    RANGE_RESPONSES,
    READINGS,
    RESPONSES,
    STATIONS,
)
from heatledger.settings import RunSettings
from heatledger.sources.store import open_tables
from heatledger.sources.workspace import materialize


def missing_days(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Return the days in the lookback window on which an enabled station has no readings."""
    return gaps.missing_days(collection.find_gaps(open_tables(spark, data_dir), run))


def missing_day_ranges(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Group consecutive missing days into outages, each of which can be requested as one date range."""
    return gaps.outages(collection.find_gaps(open_tables(spark, data_dir), run), run)


def request_plan(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Build a service request for each missing day and assign it to a run based on the call quota."""
    station_gaps = collection.find_gaps(open_tables(spark, data_dir), run)
    return gaps.plan_requests(station_gaps, run.calls_per_run or PLANNED_CALLS_PER_RUN)


def missing_day_outcomes(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Report whether the stored response for each missing day is accepted."""
    return calls.day_outcomes(
        missing_days(spark, data_dir, run), open_tables(spark, data_dir).responses
    )


def run_status(spark: SparkSession, data_dir: str, run: RunSettings = RUN) -> DataFrame:
    """Summarise the nightly call outcomes per station, and flag whether the run must be reported as failed."""
    outcomes = materialize(missing_day_outcomes(spark, data_dir, run), "outcomes")
    return calls.summarise_calls(open_tables(spark, data_dir).stations, outcomes)


def collect_station_weather(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Backfill missing days from the stored responses, and return the readings written with their point names."""
    store = new_store(spark, data_dir, STATIONS, CALENDAR, READINGS, RESPONSES, POINTS)
    written = collection.collect_weather(store, run)
    store.commit()
    enriched = written.join(store.points.select("point_id", "point_name"), "point_id")
    return enriched.select(
        "point_name", "date_value", "time_value", "rd_value", "numeric_value", "action"
    )


def stamp_station_last_run(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Set ``last_run`` on the stations that have missing days, and return all stations."""
    store = new_store(spark, data_dir, STATIONS, CALENDAR, READINGS)
    stations = collection.update_station_last_run(
        store, gaps.missing_days(collection.find_gaps(store, run)), run
    )
    store.commit()
    return stations.select("station_id", "last_run", "stamped")
