"""Change markers: the time, in epoch seconds, at which a point-day was last written.

A derived point-day is stale if its marker is lower than that of its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from heatledger.operators.joins import fan_out, prefilter_by_points
from heatledger.schemas import POINT_DAY


def with_markers(pairs: DataFrame, markers: DataFrame) -> DataFrame:
    """Expand each (``point_id``, ``source_point_id``) pair to one row per date in the source's markers.

    Adds ``source_marker``, ``target_marker`` and ``target_listed``, which distinguishes null from missing markers.
    """
    sources = prefilter_by_points(markers, pairs, "source_point_id").selectExpr(
        "point_id AS source_point_id", "date_value", "new_records AS source_marker"
    )
    targets = prefilter_by_points(markers, pairs).selectExpr(
        *POINT_DAY, "new_records AS target_marker", "true AS listed"
    )
    # Force a sort-merge join: markers compress so well that Spark would otherwise broadcast millions of them.
    joined = fan_out(sources, pairs).join(
        targets.hint("merge"), list(POINT_DAY), "left"
    )
    return joined.withColumn("target_listed", col("listed").isNotNull()).drop("listed")


def markers_for(readings: DataFrame, marker: int) -> DataFrame:
    """Assign ``marker`` to every distinct point-day in ``readings``."""
    return (
        readings.select(*POINT_DAY)
        .distinct()
        .withColumn("new_records", lit(marker).cast("bigint"))
    )
