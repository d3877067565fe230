"""Jobs that refresh degree-day points and alias points from their source stations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heatledger.analytics.audits import detect_alias_drift
from heatledger.operators import aliases, degree_days
from heatledger.operators.joins import KeySet, filter_by_points
from heatledger.operators.upsert import INSERT
from heatledger.plans.catalog import create_alias_points
from heatledger.plans.trends import upsert_readings
from heatledger.schemas import DEGREE_DAY_HISTORY, POINT_DAY, READINGS
from heatledger.settings import RunSettings
from heatledger.sources.store import Store
from heatledger.sources.tables import TableSource
from heatledger.sources.workspace import materialize, materialize_lookup


def degree_day_pairs(tables: TableSource) -> DataFrame:
    """Return degree-day points with their base temperatures and enabled stations, materialized for reuse in joins."""
    pairs = degree_days.dependencies(
        tables.degree_day_points, tables.stations, tables.points
    )
    return materialize_lookup(
        degree_days.with_bases(pairs, tables.metadata), "degree-day-pairs"
    )


def degree_day_history(tables: TableSource) -> DataFrame:
    """Compute degree days from the full reading history, ignoring change markers."""
    pairs = degree_day_pairs(tables)
    readings = filter_by_points(tables.readings, pairs, "source_point_id")
    return degree_days.all_degree_days(pairs, readings)


def alias_sources(tables: TableSource) -> DataFrame:
    """Return the source weather points for each building."""
    return aliases.building_sources(
        tables.aliases, tables.buildings, tables.stations, tables.points
    )


def existing_alias_pairs(tables: TableSource) -> DataFrame:
    """Return the existing alias points with their sources, materialized for reuse in joins."""
    return materialize_lookup(
        aliases.alias_pairs(alias_sources(tables), tables.points), "alias-pairs"
    )


def read_source_readings(store: Store, days: DataFrame) -> DataFrame:
    """Load readings for each ``source_point_id`` and date. May return extra rows, which a join with ``days`` drops."""
    keys = days.selectExpr("source_point_id AS point_id", "date_value")
    return store.read(READINGS, only=KeySet.measure(keys), exact=False)


def stale_days(tables: TableSource) -> DataFrame:
    """Return the days on which degree-day points are stale relative to their stations."""
    return materialize_lookup(
        degree_days.stale_days(degree_day_pairs(tables), tables.markers), "stale-days"
    )


def recompute_days(
    store: Store, days: DataFrame, run: RunSettings, keep_markers: bool = False
) -> DataFrame:
    """Recompute the given :func:`stale_days`, upsert their numeric values and return the readings written."""
    recomputed = degree_days.as_readings(
        degree_days.degree_days_on(days, read_source_readings(store, days))
    )
    return upsert_readings(
        store,
        recomputed,
        "degree_days",
        run,
        days.dropna(subset="site_id"),
        keep_markers,
    )


def refresh_degree_days(
    store: Store, run: RunSettings, keep_markers: bool = False
) -> DataFrame:
    """Recompute all stale degree days, upsert their numeric values and return the readings written."""
    return recompute_days(store, stale_days(store), run, keep_markers)


def rebuild_degree_days(store: Store) -> DataFrame:
    """Recompute the full degree-day history, overwrite the stored table and return it."""
    return store.replace(
        DEGREE_DAY_HISTORY,
        degree_day_history(store).select(*DEGREE_DAY_HISTORY.columns),
    )


def due_days(tables: TableSource, sources: DataFrame) -> DataFrame:
    """Return the days on which alias points are stale relative to their :func:`alias_sources`."""
    routes = materialize_lookup(
        aliases.routes(aliases.alias_pairs(sources, tables.points)), "routes"
    )
    return materialize_lookup(aliases.due_days(routes, tables.markers), "due-days")


def copy_days(
    store: Store,
    days: DataFrame,
    writer: str,
    run: RunSettings,
    keep_markers: bool = False,
) -> DataFrame:
    """Copy source readings for the given :func:`due_days` to their alias points, and return the readings written."""
    copies = aliases.copy_readings(
        days, read_source_readings(store, days)
    ).withColumnRenamed("source_point_id", "origin_id")
    return upsert_readings(store, copies, writer, run, days, keep_markers)


def propagate_aliases(
    store: Store, run: RunSettings, keep_markers: bool = False
) -> DataFrame:
    """Create missing alias points, copy source readings for all stale days, and return the readings written.

    New alias points have no markers yet, so their source's full history is backfilled in the same run.
    """
    sources = materialize(alias_sources(store), "alias-sources")
    create_alias_points(store, sources)
    return copy_days(store, due_days(store, sources), "alias", run, keep_markers)


def repair_aliases(
    store: Store, run: RunSettings, keep_markers: bool = False
) -> DataFrame:
    """Resync every day on which an alias point's readings are missing or differ from its sources.

    Ignores markers, so it repairs drift that the nightly run cannot detect. Readings that exist only on the
    alias point are left unchanged.

    Returns:
        The readings that were inserted or whose numeric value changed.
    """
    routes = materialize_lookup(aliases.routes(existing_alias_pairs(store)), "routes")
    drifted_days = (
        detect_alias_drift(routes, store.readings)
        .filter("missing + different > 0")
        .select(*POINT_DAY)
    )
    days_to_copy = materialize_lookup(
        routes.join(drifted_days, "point_id"), "drifted-days"
    )
    written = copy_days(store, days_to_copy, "alias_repair", run, keep_markers)
    return written.filter(
        f"action = '{INSERT}' OR numeric_value IS DISTINCT FROM old_value"
    )
