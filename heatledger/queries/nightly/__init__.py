"""Queries for the end-to-end nightly run and its outputs."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from heatledger.codes import STATUS_OK
from heatledger.operators import calls
from heatledger.operators.joins import KeySet
from heatledger.operators.points import with_point_details
from heatledger.operators.upsert import INSERT, UPDATE
from heatledger.plans.collection import find_gaps, read_call_log
from heatledger.plans.trends import with_stored_values
from heatledger.queries.defaults import (
    ARCHIVE_KEY,
    RUN,
    log_collection_errors,
    new_store,
)
from heatledger.schemas import (
    MARKERS,
    NEXT_NIGHT_RESPONSES,
    POINT_DAY,
    READINGS,
    RESPONSE_QUARANTINE,
    RESPONSES,
    TREND_STORE_TABLES,
)
from heatledger.settings import RunSettings
from heatledger.sources.store import Store, open_tables
from heatledger.sources.workspace import new_folder


def _with_stage_details(
    written: DataFrame, points: DataFrame, points_before: DataFrame, *cols: Column | str
) -> DataFrame:
    """Return readings with their point details and the stage that wrote them; ``point_id`` is null for new points."""
    return with_point_details(written, points, points_before).select(
        col("written_by").alias("stage"),
        "site_id",
        col("earlier_point_id").alias("point_id"),
        "point_name",
        "building_id",
        "date_value",
        "time_value",
        *cols,
    )


def _diff_against_version(written: DataFrame, snapshot: Store) -> DataFrame:
    """Add each reading's ``old_value`` and ``action`` relative to an earlier snapshot of the store."""
    action = when(col("was_stored"), UPDATE).otherwise(INSERT)
    return with_stored_values(snapshot, written).withColumn("action", action)
