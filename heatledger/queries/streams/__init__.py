"""Queries that replay a full input table through each streaming job, with restarts in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from heatledger import schemas
from heatledger.plans.trends import UPDATE_WRITER
from heatledger.queries.defaults import new_store
from heatledger.schemas import POINTS, READINGS, RESPONSES, STATIONS, UPDATES, Table
from heatledger.sources.store import Store
from heatledger.streaming import responses, sessions, updates
from heatledger.streaming.replay import StreamJob, replay

_ARRIVAL_COLUMNS = {UPDATES: "received_at", RESPONSES: "fetched_at"}


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    source: Table,
    *extra_tables: Table,
) -> Store:
    store = new_store(spark, data_dir, source, *extra_tables)
    store.commit()
    return replay(store, job, source, _ARRIVAL_COLUMNS[source])


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the response stream and return the latest value per station, element and local time."""
    return _replay_stream(
        spark, data_dir, responses.start_station_readings, RESPONSES
    ).read(schemas.STATION_READINGS)


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed and throttled weather API calls in sliding ten-minute windows."""
    return _replay_stream(spark, data_dir, responses.start_call_health, RESPONSES).read(
        schemas.CALL_HEALTH
    )


def stream_trend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the trend table and aggregate each affected series-day."""
    store = _replay_stream(
        spark, data_dir, updates.start_trend_upsert, UPDATES, READINGS
    )
    return (
        store.read_patched(READINGS)
        .groupBy(*schemas.SERIES_DAY)
        .agg(
            count("*").alias("readings"),
            count("rd_value").alias("raw_texts"),
            count("numeric_value").alias("valued"),
            F.sum("numeric_value").alias("value_sum"),
            bool_or(col("written_by") == UPDATE_WRITER).alias("updated"),
        )
        .filter("updated")
        .drop("updated")
    )


def stream_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return degree days for each day whose temperatures were changed by the update stream."""
    catalog = (schemas.DEGREE_DAY_POINTS, STATIONS, POINTS, schemas.METADATA)
    store = _replay_stream(
        spark,
        data_dir,
        partial(updates.start_degree_days, fill_points=False),
        UPDATES,
        READINGS,
        *catalog,
    )
    return store.read(schemas.DEGREE_DAY_HISTORY).drop("base")


def stream_alias_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out incoming station readings to all dependent alias points."""
    catalog = (schemas.ALIASES, schemas.BUILDINGS, STATIONS, POINTS)
    return _replay_stream(
        spark, data_dir, updates.start_alias_fanout, UPDATES, *catalog
    ).read(schemas.ALIAS_READINGS)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per series. Late-arriving backfills do not overwrite newer values."""
    return _replay_stream(
        spark, data_dir, updates.start_current_conditions, UPDATES
    ).read(schemas.CURRENT_CONDITIONS)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's reporting sessions and the inactivity gaps between them."""
    return _replay_stream(
        spark, data_dir, sessions.start_reporting_sessions, UPDATES
    ).read(schemas.SESSIONS)
