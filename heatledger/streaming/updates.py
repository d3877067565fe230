"""Streaming jobs for incoming readings. Results do not depend on ordering, batch boundaries or duplicates."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.clock import from_seconds, wall_seconds
from heatledger.operators import aliases, degree_days
from heatledger.operators.joins import salted_join
from heatledger.operators.points import at_weather_site
from heatledger.operators.updates import newest_updates, valid_updates
from heatledger.operators.upsert import not_older, written_rows
from heatledger.plans.derived import (
    degree_day_pairs,
    existing_alias_pairs,
    read_source_readings,
)
from heatledger.plans.trends import apply_updates, mark_days
from heatledger.schemas import (
    ALIAS_READINGS,
    CURRENT_CONDITIONS,
    DEGREE_DAY_HISTORY,
    POINT_DAY,
    READINGS,
)
from heatledger.sources.store import Store
from heatledger.sources.workspace import materialize, run_concurrently
from heatledger.streaming.runner import start_job


def _touched_days(pairs: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each pair to the dates with valid weather-site updates for its ``source_point_id``."""
    updated_days = at_weather_site(valid_updates(updates)).selectExpr(
        "point_id AS source_point_id", "date_value"
    )
    return salted_join(
        pairs, updated_days.distinct(), on=["source_point_id"], by=["point_id"]
    )


def start_trend_upsert(
    store: Store,
    updates: DataFrame,
    every: str | None = None,
    keep_markers: bool = False,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Upsert valid updates into the trend table, keeping the highest id per key, and quarantine invalid ones.

    Args:
        keep_markers: Whether to write change markers for the days written, so the next nightly run picks them up.
        clock: Returns the marker timestamp in epoch seconds. This is the write time, not the reading's arrival time.
    """

    def upsert_batch(snapshot: Store, batch: DataFrame) -> None:
        merged_df = apply_updates(snapshot, batch)
        if keep_markers:
            mark_days(snapshot, written_rows(merged_df), int(clock()))

    return start_job(store, "trend_upsert", updates, upsert_batch, every)


def start_degree_days(
    store: Store,
    updates: DataFrame,
    every: str | None = None,
    fill_points: bool = True,
    keep_markers: bool = False,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Upsert updates into the trend table and recompute the affected degree days in the same commit.

    Each affected day is recomputed from the merged readings, so a correction replaces the original value.
    The catalog is read once, when the job starts.

    Args:
        fill_points: Whether to upsert the results into the degree-day points as well as the history table.
        keep_markers: As in :func:`start_trend_upsert`, for the updated days. The next nightly run then also
            recomputes their degree days and propagates both readings and degree days to alias points.
    """
    pairs = degree_day_pairs(store)

    def upsert_and_recompute(snapshot: Store, batch: DataFrame) -> None:
        affected_keys = _touched_days(pairs, batch).select(*POINT_DAY).distinct()
        affected_days, merged_df = run_concurrently(
            snapshot.spark,
            lambda: materialize(pairs.join(affected_keys, "point_id"), "affected-days"),
            lambda: apply_updates(snapshot, batch),
        )
        recomputed_df = degree_days.degree_days_on(
            affected_days, read_source_readings(snapshot, affected_days)
        )
        stored_df = snapshot.rewrite(DEGREE_DAY_HISTORY, recomputed_df)
        if fill_points:
            snapshot.upsert(
                READINGS,
                degree_days.as_readings(stored_df).withColumn(
                    "written_by", lit("stream")
                ),
            )
        if keep_markers:
            mark_days(snapshot, written_rows(merged_df), int(clock()))

    return start_job(store, "degree_days", updates, upsert_and_recompute, every)


def start_alias_fanout(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Copy incoming station readings to the existing alias points. The catalog is read when the job starts."""
    routes = aliases.routes(existing_alias_pairs(store))

    def fan_out_batch(snapshot: Store, batch: DataFrame) -> None:
        copies = aliases.copy_readings(
            routes, newest_updates(batch), version=["update_id"]
        )
        snapshot.upsert(
            ALIAS_READINGS,
            copies,
            not_older("source_point_id", "update_id"),
            _touched_days(routes, batch),
        )

    return start_job(store, "alias_fanout", updates, fan_out_batch, every)


def start_current_conditions(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each series' latest value by local event time, so that a late backfill never overwrites it."""
    reading = struct(
        from_seconds(wall_seconds()).alias("local_time"),
        "update_id",
        "numeric_value",
        "received_at",
    )
    latest_df = (
        valid_updates(updates)
        .filter(col("numeric_value").isNotNull())
        .groupBy(*CURRENT_CONDITIONS.key)
        .agg(F.max(reading).alias("latest"))
        .select(*CURRENT_CONDITIONS.key, "latest.*")
    )

    def overwrite_series(snapshot: Store, updated_df: DataFrame) -> None:
        snapshot.rewrite(CURRENT_CONDITIONS, updated_df)

    return start_job(
        store,
        "current_conditions",
        latest_df,
        overwrite_series,
        every,
        output_mode="update",
    )
