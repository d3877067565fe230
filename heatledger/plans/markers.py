"""Jobs that adjust change markers so the next nightly run reprocesses days that have no new writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heatledger.analytics.audits import audit_markers
from heatledger.codes import ALIAS_TYPE
from heatledger.operators.joins import join_points
from heatledger.schemas import MARKERS
from heatledger.settings import RunSettings
from heatledger.sources.store import Store
from heatledger.sources.workspace import materialize


def _derived_points(store: Store) -> DataFrame:
    alias_points = store.points.filter(col("point_type") == ALIAS_TYPE)
    return store.degree_day_points.select("point_id").union(
        alias_points.select("point_id")
    )


def _write_markers(store: Store, days: DataFrame, run: RunSettings) -> DataFrame:
    return store.rewrite(
        MARKERS, days.withColumn("new_records", lit(run.marker).cast("bigint"))
    )


def delete_markers(store: Store, days: DataFrame) -> None:
    """Delete the markers for the given point-days."""
    store.rewrite(MARKERS, store.markers.limit(0), units=days)


def invalidate_dependent_days(store: Store, days: DataFrame, run: RunSettings) -> None:
    """Make the next nightly run recompute everything that depends on the given distinct point-days.

    Source point markers are set to the run time. On a degree-day or alias point that would flag the day as up to date,
    so its marker is deleted instead. The nightly run writes a new marker only after recomputing the day.
    """
    days = materialize(days, "announced-days")
    derived_points = _derived_points(store)
    delete_markers(store, join_points(days, derived_points, "left_semi"))
    _write_markers(store, join_points(days, derived_points, "left_anti"), run)


def repair_markers(store: Store, run: RunSettings) -> DataFrame:
    """Find source point-days that have readings but no valid marker, mark them with the run time and return them.

    The next nightly run propagates these days to degree-day and alias points. Markers of those derived points are
    left unchanged, because a missing marker is what triggers their refresh.
    """
    unmarked_days = audit_markers(store.markers, store.readings).filter(
        col("readings") > 0
    )
    return _write_markers(
        store, join_points(unmarked_days, _derived_points(store), "left_anti"), run
    )
