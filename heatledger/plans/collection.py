"""Jobs that ingest weather service responses into the trend table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from heatledger.functions.clock import timestamp_literal
from heatledger.operators import calls, gaps, responses
from heatledger.operators.ordering import with_new_ids
from heatledger.plans.catalog import create_weather_points
from heatledger.plans.trends import upsert_readings, with_stored_values
from heatledger.schemas import (
    CALL_LOG,
    DEFERRED_DAYS,
    REPLAY_LOG,
    RESPONSE_QUARANTINE,
    RESPONSES,
    STATIONS,
    Table,
)
from heatledger.settings import RunSettings, require
from heatledger.sources.store import Store
from heatledger.sources.tables import TableSource
from heatledger.sources.weather_service import (
    WeatherService,
    call_service,
    small_batches,
)
from heatledger.sources.workspace import cached, materialize, run_concurrently


def find_gaps(tables: TableSource, run: RunSettings) -> DataFrame:
    """Return the enabled stations with their missing dates."""
    return gaps.station_gaps(tables.stations, tables.calendar, tables.readings, run)


def update_station_last_run(
    store: Store, missing_days: DataFrame, run: RunSettings
) -> DataFrame:
    """Update ``last_run`` for the stations that appear in ``missing_days``."""
    return store.replace(
        STATIONS, gaps.update_last_run(store.stations, missing_days, run)
    )


def assign_response_ids(store: Store, table: Table, requests: DataFrame) -> DataFrame:
    """Assign each request the ``response_id`` that its response will have in ``table``."""
    max_id = store.read(table).select(coalesce(F.max("response_id"), lit(0))).scalar()
    return with_new_ids(
        requests,
        "response_id",
        [name for name in table.columns if name in requests.columns],
        max_id,
    )


def fetch_missing_days(
    store: Store, run: RunSettings, service: WeatherService, access_key: str
) -> DataFrame:
    """Fetch all missing station-days, append the results to the responses table and return them.

    If the run has a call quota, days that exceed it are recorded as :func:`deferred_days`. A retried task
    repeats its calls, but only one attempt's responses are stored.
    """
    require(service=service, access_key=access_key)
    requests = service.prepare(
        assign_response_ids(
            store, RESPONSES, gaps.build_daily_requests(find_gaps(store, run))
        )
    )
    if run.calls_per_run is not None:
        queued = gaps.apply_call_quota(
            requests, store.read(RESPONSES), run.calls_per_run // service.attempts
        )
        store.append(
            DEFERRED_DAYS,
            _with_run_timestamp(
                queued.filter("deferred").select(*calls.STATION_DAY), run
            ),
        )
        requests = queued.filter("NOT deferred")
    with small_batches(store.spark):
        return store.append(RESPONSES, call_service(requests, service, access_key))


def _with_run_timestamp(df: DataFrame, run: RunSettings) -> DataFrame:
    return df.withColumn("run_at", timestamp_literal(run.as_of))


def _read_run_log(store: Store, table: Table, run: RunSettings) -> DataFrame:
    return (
        store.read(table)
        .filter(col("run_at") == timestamp_literal(run.as_of))
        .drop("run_at")
    )


def deferred_days(store: Store, run: RunSettings) -> DataFrame:
    """Return the station-days that a run deferred because of its call quota."""
    return _read_run_log(store, DEFERRED_DAYS, run)


def read_call_log(store: Store, run: RunSettings) -> DataFrame:
    """Return the missing days that a run found, each with its outcome."""
    return _read_run_log(store, CALL_LOG, run)


def _log_missing_days(store: Store, run: RunSettings) -> DataFrame:
    outcomes = calls.day_outcomes(
        gaps.missing_days(find_gaps(store, run)), store.responses
    )
    if store.has(DEFERRED_DAYS):
        outcomes = calls.with_deferrals(outcomes, deferred_days(store, run))
    return store.append(CALL_LOG, _with_run_timestamp(outcomes, run))


def decode_and_quarantine(store: Store, raw_responses: DataFrame) -> DataFrame:
    """Parse responses once, quarantine invalid data, and return the records in local time."""
    with cached(responses.parse_responses(raw_responses)) as parsed:
        records, _ = run_concurrently(
            store.spark,
            lambda: materialize(responses.local_records(parsed), "records"),
            lambda: store.append_new(RESPONSE_QUARANTINE, responses.rejects(parsed)),
        )
    return records


def collect_weather(
    store: Store, run: RunSettings, keep_markers: bool = False
) -> DataFrame:
    """Backfill missing station-days from the stored responses, and return the readings written.

    Logs the missing days and their outcomes before changing any readings. Also creates missing weather
    points, quarantines invalid data, and updates ``last_run`` for stations that had missing days.
    """
    outcomes, _ = run_concurrently(
        store.spark,
        lambda: _log_missing_days(store, run),
        lambda: create_weather_points(store),
    )
    records, _ = run_concurrently(
        store.spark,
        lambda: decode_and_quarantine(
            store, calls.accepted_responses(store.responses, outcomes)
        ),
        lambda: update_station_last_run(store, outcomes, run),
    )
    stations, points = store.stations, store.points
    readings = responses.point_readings(
        records, stations, points, precedence=("station_id", "request_date")
    )
    days = responses.point_days(records, stations, points)
    return upsert_readings(store, readings, "collect", run, days, keep_markers)


def replay_responses(
    store: Store, run: RunSettings, keep_markers: bool = False
) -> DataFrame:
    """Reprocess all stored responses and upsert the latest value of each missing or changed reading.

    Runs regardless of gaps and failed calls, so it picks up values that the service has revised.

    Returns:
        The changes appended to the replay log.
    """
    records = materialize(
        responses.local_records(responses.parse_responses(store.responses)), "records"
    )
    stations, points = store.stations, store.points
    readings = responses.point_readings(records, stations, points)
    days = responses.point_days(records, stations, points)
    changes = (
        with_stored_values(store, readings, days)
        .filter("numeric_value IS DISTINCT FROM old_value")
        .withColumn("change", when(col("was_stored"), "revise").otherwise("insert"))
        .withColumnsRenamed({"numeric_value": "new_value", "origin_id": "response_id"})
    )
    logged_changes = store.append(REPLAY_LOG, changes.select(*REPLAY_LOG.columns))
    changed_readings = responses.as_readings(
        logged_changes.withColumnRenamed("new_value", "value")
    )
    upsert_readings(store, changed_readings, "replay", run, keep_markers=keep_markers)
    return logged_changes
