"""Queries that parse, ingest and validate landed weather API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from heatledger.analytics import service
from heatledger.functions.clock import from_seconds, wall_seconds
from heatledger.operators.responses import (
    hourly_records,
    local_readings,
    parse_responses,
    rejects,
)
from heatledger.plans.collection import replay_responses
from heatledger.queries.defaults import RUN, new_store
from heatledger.schemas import (
    LOADED_RESPONSES,
    POINTS,
    READINGS,
    RESPONSE_QUARANTINE,
    RESPONSE_READINGS,
    RESPONSES,
    STATIONS,
)
from heatledger.settings import RunSettings
from heatledger.sources.landing import land_responses, read_landing_stream
from heatledger.sources.store import open_tables
from heatledger.sources.workspace import new_folder
from heatledger.streaming.responses import start_response_archive


def decode_hourly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed hourly records from all valid responses."""
    return hourly_records(parse_responses(open_tables(spark, data_dir).responses))


def hourly_local_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per response, station-local time and element."""
    return local_readings(parse_responses(open_tables(spark, data_dir).responses))


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected responses, records and measurements with their rejection reasons."""
    return rejects(parse_responses(open_tables(spark, data_dir).responses))


def ingest_response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to a JSON landing directory, ingest it, and count the stored rows per response.

    A second ingestion pass picks up files that arrived during the first; already processed files are skipped.
    """
    landing_dir = new_folder(spark, "landing")
    store = new_store(spark, data_dir)
    land_responses(open_tables(spark, data_dir).responses, landing_dir)
    for _ in range(2):
        start_response_archive(
            store, read_landing_stream(spark, landing_dir, RESPONSES, "json")
        ).awaitTermination()

    reopened_store = store.reopen()
    reading_stats = (
        reopened_store.read(RESPONSE_READINGS)
        .groupBy("response_id")
        .agg(
            count("*").alias("readings"),
            from_seconds(F.min(wall_seconds())).alias("first_time"),
            from_seconds(F.max(wall_seconds())).alias("last_time"),
        )
    )
    reject_counts = (
        reopened_store.read(RESPONSE_QUARANTINE)
        .groupBy("response_id")
        .agg(count("*").alias("rejects"))
    )
    return (
        reopened_store.read(LOADED_RESPONSES)
        .join(reading_stats, "response_id", "left")
        .join(reject_counts, "response_id", "left")
        .fillna(0, ["readings", "rejects"])
        .select(
            *LOADED_RESPONSES.columns, "readings", "rejects", "first_time", "last_time"
        )
    )


def replay_response_archive(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Upsert missing or changed readings from landed responses into the trend table and return the changes."""
    store = new_store(spark, data_dir, RESPONSES, STATIONS, POINTS, READINGS)
    changes = replay_responses(store, run)
    store.commit()
    return changes


def response_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that changed when a station-day was refetched."""
    return service.find_revisions(open_tables(spark, data_dir).responses)


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in the hourly records to detect schema drift."""
    return service.profile_fields(open_tables(spark, data_dir).responses)


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with a clock change, duplicate hours or records outside the requested date."""
    return service.find_irregular_days(open_tables(spark, data_dir).responses)


def call_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's episodes of consecutive failed API calls, with recovery times."""
    return service.find_failure_episodes(open_tables(spark, data_dir).responses)
