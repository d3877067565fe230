"""Backfill missing days with far fewer calls: one date-range request per outage and group of co-located stations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from heatledger.analytics.call_groups import build_call_groups
from heatledger.operators import gaps, responses
from heatledger.operators.calls import call_failed
from heatledger.operators.joins import fan_out
from heatledger.operators.points import element_points
from heatledger.plans.catalog import create_weather_points
from heatledger.plans.collection import (
    find_gaps,
    assign_response_ids,
    update_station_last_run,
)
from heatledger.plans.nightly import FailedCallsError
from heatledger.plans.trends import upsert_readings
from heatledger.schemas import RANGE_QUARANTINE, RANGE_RESPONSES, READING_KEY
from heatledger.settings import BadSettingError, RunSettings, require
from heatledger.sources.store import Store
from heatledger.sources.weather_service import (
    WeatherService,
    call_service,
    small_batches,
)
from heatledger.sources.workspace import cached, materialize, run_concurrently


@dataclass(frozen=True)
class CollectedRanges:
    """The committed result of a range collection.

    Attributes:
        written: The readings written, with their ``action`` and the originating ``station_id`` and ``response_id``.
        failed_groups: The number of groups that stopped at a failed call.
    """

    written: DataFrame
    failed_groups: int

    def raise_for_failures(self) -> None:
        if self.failed_groups:
            raise FailedCallsError(self.failed_groups)


def collect_ranges(
    store: Store,
    run: RunSettings,
    service: WeatherService,
    access_key: str,
    keep_markers: bool = False,
) -> CollectedRanges:
    """Fetch every date range that any station in a call group is missing, and backfill each station's own gaps.

    Each group sends requests under its lowest station ID, oldest outage first, and stops at its first failure. Responses
    are committed before parsing, so no paid response is lost. Readings for the same point and time are deduplicated
    by preferring the highest station ID, then the later entry in the response.
    """
    require(service=service, access_key=access_key)
    if run.calls_per_run is not None:
        raise BadSettingError(
            "ranges are all asked for; a call allowance applies to single days only"
        )
    members = materialize(
        find_gaps(store, run).join(build_call_groups(store.stations), "station_id"),
        "group-members",
    )
    requests = assign_response_ids(store, RANGE_RESPONSES, gaps.range_requests(members))
    raw_responses = call_service(
        service.prepare(requests), service, access_key, RANGE_RESPONSES
    )
    with small_batches(store.spark):
        stored_responses = store.append(RANGE_RESPONSES, raw_responses)
    store.commit()

    records, targets, *_ = run_concurrently(
        store.spark,
        lambda: _decode_and_quarantine(store, stored_responses),
        lambda: materialize(_target_stations(members), "takers"),
        lambda: create_weather_points(store),
        lambda: update_station_last_run(store, gaps.missing_days(members), run),
    )
    station_records = fan_out(
        records.withColumnRenamed("station_id", "group_id"),
        targets,
        "group_id",
        "station_id",
    )
    deduplicated = responses.deduplicate_readings(
        station_records, "link", precedence=("station_id",)
    )
    deduplicated = deduplicated.withColumn("response_id", col("response_id.id"))
    deduplicated = deduplicated.join(element_points(store.points), ["link", "element"])
    readings = materialize(
        responses.as_readings(deduplicated, keep=("station_id", "response_id")),
        "range-readings",
    )
    written = upsert_readings(
        store, readings, "collect_ranges", run, keep_markers=keep_markers
    )
    store.commit()
    provenance = readings.select(*READING_KEY, "station_id", "response_id")
    return CollectedRanges(
        written.join(provenance, list(READING_KEY)),
        stored_responses.filter(call_failed()).count(),
    )


def _target_stations(members: DataFrame) -> DataFrame:
    """Return the target stations per group and day. Stations with the same link share readings, so keep the highest ID."""
    days = members.dropna(subset="link").withColumn(
        "date_value", explode("missing_dates")
    )
    return days.groupBy("group_id", "date_value", "link").agg(
        F.max("station_id").alias("station_id")
    )


def _decode_and_quarantine(store: Store, raw_responses: DataFrame) -> DataFrame:
    """Parse range responses, quarantine invalid data, and return the local-time records within the requested range."""
    with cached(
        responses.parse_responses(responses.split_range_responses(raw_responses))
    ) as parsed:
        in_requested_range = col("date_value").between(
            col("request_date"), col("response_id.last_date")
        )
        rejects = responses.rejects(parsed).withColumns(
            {"day": col("response_id.day"), "response_id": col("response_id.id")}
        )
        records, _ = run_concurrently(
            store.spark,
            lambda: materialize(
                responses.local_records(parsed).filter(in_requested_range), "records"
            ),
            lambda: store.append_new(
                RANGE_QUARANTINE, rejects.select(*RANGE_QUARANTINE.columns)
            ),
        )
    return records
