"""Streaming jobs that process weather responses from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from heatledger.codes import STATUS_THROTTLED
from heatledger.operators.calls import call_failed
from heatledger.operators.responses import (
    local_readings,
    parse_responses,
    rejects,
    deduplicate_readings,
)
from heatledger.operators.upsert import not_older
from heatledger.plans.collection import decode_and_quarantine
from heatledger.schemas import (
    CALL_HEALTH,
    LOADED_RESPONSES,
    RESPONSE_QUARANTINE,
    RESPONSE_READINGS,
    STATION_READINGS,
)
from heatledger.sources.store import Store
from heatledger.sources.workspace import cached, run_concurrently
from heatledger.streaming.runner import start_job


def _archive_batch(store: Store, batch: DataFrame) -> None:
    new_responses_df = batch.join(
        store.read(LOADED_RESPONSES), "response_id", "left_anti"
    )
    with cached(parse_responses(new_responses_df)) as parsed_df:
        run_concurrently(
            store.spark,
            lambda: store.append(RESPONSE_READINGS, local_readings(parsed_df)),
            lambda: store.append_new(RESPONSE_QUARANTINE, rejects(parsed_df)),
            lambda: store.append(
                LOADED_RESPONSES, parsed_df.select(*LOADED_RESPONSES.columns)
            ),
        )


def start_response_archive(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Archive the readings and rejected records of every response, including retries, exactly once.

    The checkpoint skips files that were already loaded, and a table of ids deduplicates redelivered responses.
    """
    return start_job(store, "response_archive", responses, _archive_batch, every)


def _upsert_station_readings(store: Store, batch: DataFrame) -> None:
    records = decode_and_quarantine(store, batch)
    store.upsert(
        STATION_READINGS,
        deduplicate_readings(records, "station_id"),
        not_older("response_id"),
        units=records,
    )


def start_station_readings(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one value per station, element and local time, taken from the latest response that has one."""
    return start_job(
        store, "station_readings", responses, _upsert_station_readings, every
    )


def start_call_health(
    store: Store, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count total, failed and throttled calls over ten-minute windows that slide every five minutes."""
    counts_df = (
        responses.select("response_id", "fetched_at", "status")
        .dropDuplicates(["response_id"])
        .groupBy(window("fetched_at", "10 minutes", "5 minutes"))
        .agg(
            count("*").alias("calls"),
            count_if(call_failed()).alias("failures"),
            count_if(col("status") == STATUS_THROTTLED).alias("throttled"),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "failure_share": col("failures") / col("calls"),
            }
        )
        .select(*CALL_HEALTH.columns)
    )

    def overwrite_windows(snapshot: Store, updated_df: DataFrame) -> None:
        snapshot.rewrite(CALL_HEALTH, updated_df)

    return start_job(
        store, "call_health", counts_df, overwrite_windows, every, output_mode="update"
    )
