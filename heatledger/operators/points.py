"""Point catalog operations: map each station's weather elements to points and allocate ids for new points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    substring_index,
    when,
)

from heatledger.codes import ELEMENT_CLASSES, ELEMENTS, ENABLED, VISIBLE, WEATHER_SITE
from heatledger.operators.joins import fits_broadcast, salted_join, shuffle_strategy
from heatledger.sources.workspace import measure_bytes

# Orphaned ids this large are placeholders. New ids never reach them, and incrementing from them would overflow.
_PLACEHOLDER_IDS_FROM = 2**62


def enabled_stations(stations: DataFrame) -> DataFrame:
    """Return the stations for which weather collection is enabled."""
    return stations.filter(col("enabled") == ENABLED)


def at_weather_site(df: DataFrame) -> DataFrame:
    """Filter points or readings to the site that holds all station weather data."""
    return df.filter(col("site_id") == WEATHER_SITE)


def weather_point_name() -> Column:
    """Build the ``<link>-<element>`` name used to look up a station's points."""
    return concat("link", lit("-"), "element")


def element_points(points: DataFrame) -> DataFrame:
    """Map each ``link`` and ``element`` to the lowest ``point_id`` whose name matches exactly."""
    element = substring_index("point_name", "-", -1)
    link = left("point_name", length("point_name") - length(element) - 1)
    return (
        at_weather_site(points)
        .filter(col("point_name").contains("-") & element.isin(*ELEMENTS))
        .groupBy(link.alias("link"), element.alias("element"))
        .agg(F.min("point_id").alias("point_id"))
    )


def with_elements(stations: DataFrame) -> DataFrame:
    """Explode each row with a link into twelve rows, one per ``element``, with ``point_class`` and ``point_name``."""
    map_entries = ", ".join(
        f"'{element}', {point_class}"
        for element, point_class in ELEMENT_CLASSES.items()
    )
    return (
        stations.filter(col("link").isNotNull())
        .selectExpr("*", f"explode(map({map_entries})) AS (element, point_class)")
        .withColumn("point_name", weather_point_name())
    )


def absent_weather_points(stations: DataFrame, points: DataFrame) -> DataFrame:
    """Return the points missing for enabled stations, without ids. Stations with the same link share points."""
    return (
        with_elements(enabled_stations(stations).select("link").distinct())
        .join(at_weather_site(points).select("point_name"), "point_name", "left_anti")
        .select(
            lit(WEATHER_SITE).cast("bigint").alias("site_id"),
            "point_name",
            "point_class",
            lit(None).cast("bigint").alias("building_id"),
            lit(None).cast("int").alias("point_type"),
            lit(VISIBLE).alias("hidden"),
        )
    )


def highest_point_id(points: DataFrame, other_dfs: Sequence[DataFrame] = ()) -> Column:
    """Return the highest id in the catalog or ``other_dfs``, so that no new point inherits a dangling reference."""
    referenced_ids = (
        df.select("point_id").filter(col("point_id") < _PLACEHOLDER_IDS_FROM)
        for df in other_dfs
    )
    all_ids = reduce(DataFrame.union, referenced_ids, points.select("point_id"))
    return all_ids.select(coalesce(F.max("point_id"), lit(0))).scalar()


def with_point_details(
    df: DataFrame, points: DataFrame, previous_points: DataFrame
) -> DataFrame:
    """Enrich time-series rows with point name, building and an ``earlier_point_id`` that is null for new points."""
    existing_id = when(
        col("point_id") <= highest_point_id(previous_points), col("point_id")
    )
    details = points.select("point_id", "point_name", "building_id")
    size_bytes = measure_bytes(details)
    # The catalog has one row per point, so AQE can split a hot key and no salting is needed.
    strategy = (
        "broadcast"
        if fits_broadcast(details, size_bytes)
        else shuffle_strategy(details, size_bytes)
    )
    return df.join(details.hint(strategy), "point_id", "left").withColumn(
        "earlier_point_id", existing_id
    )


def duplicate_points(points: DataFrame) -> DataFrame:
    """Map each duplicate weather point to ``kept_point_id``, the lowest id with the same name."""
    weather_points = at_weather_site(points).select("point_id", "point_name")
    canonical = weather_points.groupBy("point_name").agg(
        F.min("point_id").alias("kept_point_id"), count("*").alias("n")
    )
    return (
        salted_join(
            weather_points,
            canonical.filter(col("n") > 1),
            on=["point_name"],
            by=["point_id"],
        )
        .filter(col("point_id") != col("kept_point_id"))
        .select("point_id", "kept_point_id")
    )


def reference_point_repairs(stations: DataFrame, points: DataFrame) -> DataFrame:
    """Return enabled stations whose reference point is null or unknown, with their temperature point if any."""
    temperature_points = element_points(points).filter(col("element") == "temp")
    return (
        enabled_stations(stations)
        .join(points.select("point_id"), "point_id", "left_anti")
        .select("station_id", "link", col("point_id").alias("old_point_id"))
        .join(
            temperature_points.select("link", col("point_id").alias("new_point_id")),
            "link",
            "left",
        )
        .drop("link")
    )
