"""Consistency checks for the catalog, change markers and derived points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, length, lit, when

from heatledger.codes import LINK_LENGTH
from heatledger.operators.aliases import copy_readings
from heatledger.operators.degree_days import DAILY_TIME
from heatledger.operators.joins import (
    join_points,
    filter_by_points,
    prefilter_by_points,
    salted_join,
)
from heatledger.operators.points import duplicate_points
from heatledger.schemas import POINT_DAY, READING_ORDER

# Maximum allowed difference between stored and expected degree days.
DEGREE_DAY_TOLERANCE = 1


def _find_orphaned_links(
    links: DataFrame, owner_key: str, owners: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the distinct owner IDs of links that reference an unknown owner or station."""
    unknown_owner = links.join(owners, owner_key, "left_anti").select(owner_key)
    unknown_station = links.join(stations, "station_id", "left_anti").select(owner_key)
    return unknown_owner.union(unknown_station).distinct()


def _find_mismatched_readings(points: DataFrame, readings: DataFrame) -> DataFrame:
    catalog = points.selectExpr("point_id", "site_id AS own_site_id", "true AS known")
    finding = when(col("known").isNull(), "unknown_point").when(
        col("site_id") != col("own_site_id"), "wrong_site"
    )
    return (
        readings.groupBy("point_id", "site_id")
        .count()
        .join(catalog, "point_id", "left")
        .filter(finding.isNotNull())
        .groupBy(finding.alias("finding"), col("point_id").alias("subject_id"))
        .agg(F.sum("count").alias("readings"))
    )


def audit_catalog(
    stations: DataFrame,
    points: DataFrame,
    buildings: DataFrame,
    aliases: DataFrame,
    degree_day_points: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Find integrity violations that cause the nightly run to silently skip or misroute data."""
    link = col("link")
    shared_links = stations.groupBy(link).count().filter(col("count") > 1)
    ids_by_finding = {
        "bad_link": stations.filter(~length(link).eqNullSafe(LINK_LENGTH)).select(
            "station_id"
        ),
        "shared_link": salted_join(
            stations, shared_links, on=["link"], by=["station_id"]
        ).select("station_id"),
        "no_reference_point": stations.join(points, "point_id", "left_anti").select(
            "station_id"
        ),
        "duplicate_name": duplicate_points(points).select("point_id"),
        "broken_dependency": _find_orphaned_links(
            degree_day_points, "point_id", points, stations
        ),
        "broken_alias": _find_orphaned_links(
            aliases, "building_id", buildings, stations
        ),
    }
    findings = (
        ids.select(lit(finding), "*", lit(None))
        for finding, ids in ids_by_finding.items()
    )
    return reduce(
        DataFrame.union, findings, _find_mismatched_readings(points, readings)
    )


def audit_markers(markers: DataFrame, readings: DataFrame) -> DataFrame:
    """Find point-days with readings but no usable change marker, or with a marker but no readings.

    Readings without a usable marker are not propagated to derived points.
    """
    finding = (
        when(col("listed").isNull(), "unlisted")
        .when(col("readings") == 0, "no_readings")
        .when(col("new_records").isNull(), "null_marker")
    )
    return (
        readings.groupBy(*POINT_DAY)
        .agg(count("*").alias("readings"))
        .join(
            markers.withColumn("listed", lit(True)).hint("merge"),
            list(POINT_DAY),
            "full_outer",
        )
        .fillna(0, ["readings"])
        .select(*POINT_DAY, finding.alias("finding"), "readings", "new_records")
        .filter(col("finding").isNotNull())
    )


def detect_alias_drift(alias_routes: DataFrame, readings: DataFrame) -> DataFrame:
    """Find days on which an alias point's readings differ from its source readings, matched by timestamp."""
    targets = alias_routes.selectExpr("point_id", "site_id AS own_site_id").distinct()
    stored = (
        join_points(prefilter_by_points(readings, alias_routes), targets)
        .filter(col("site_id") == col("own_site_id"))
        .selectExpr(*READING_ORDER, "numeric_value AS stored_value", "true AS stored")
    )
    is_expected = col("source_point_id").isNotNull()
    is_stored = col("stored").isNotNull()
    values_match = col("numeric_value").eqNullSafe(col("stored_value"))
    return (
        copy_readings(
            alias_routes, prefilter_by_points(readings, alias_routes, "source_point_id")
        )
        .join(stored, list(READING_ORDER), "full_outer")
        .groupBy(*POINT_DAY)
        .agg(
            count_if(~is_stored).alias("missing"),
            count_if(~is_expected).alias("extra"),
            count_if(is_expected & is_stored & ~values_match).alias("different"),
            count_if(is_expected & is_stored & values_match).alias("matching"),
        )
        .filter(greatest("missing", "extra", "different") > 0)
    )


def detect_degree_day_drift(expected: DataFrame, readings: DataFrame) -> DataFrame:
    """Reconcile stored degree days with their expected values.

    Findings are ``missing``, ``unsupported`` (no underlying temperature data) or ``differs``.
    """
    series_keys = expected.select("site_id", "point_id").distinct()
    stored = (
        filter_by_points(readings.filter(col("time_value") == DAILY_TIME), series_keys)
        .join(series_keys, ["site_id", "point_id"], "left_semi")
        .selectExpr(*POINT_DAY, "numeric_value AS stored_value", "true AS stored")
    )
    expected_value = col("expected_value")
    stored_value = col("stored_value")
    exceeds_tolerance = (
        F.round(F.abs(expected_value - stored_value), 6) > DEGREE_DAY_TOLERANCE
    )
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("expected").isNull(), "unsupported")
        .when(
            (expected_value.isNull() != stored_value.isNull()) | exceeds_tolerance,
            "differs",
        )
    )
    return (
        expected.selectExpr(
            *POINT_DAY, "degree_days AS expected_value", "true AS expected"
        )
        .join(stored, list(POINT_DAY), "full_outer")
        .select(*POINT_DAY, finding.alias("finding"), expected_value, stored_value)
        .filter(col("finding").isNotNull())
    )
