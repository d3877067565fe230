"""Climate zones: k-means over the stations' twelve monthly mean temperatures.

MLlib's k-means may leave clusters empty and its result depends on how the input is partitioned. Here each
iteration is one aggregation that returns a row per cluster, initialisation is deterministic, and empty clusters
are reseeded with the profiles farthest from their centres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    floor,
    lit,
    when,
)

from heatledger.schemas import Table

Centre = Sequence[float]

MONTHS = tuple(f"month_{month:02d}" for month in range(1, 13))
CLIMATE_CENTRES = Table(
    "climate_centres",
    f"cluster int, stations bigint, {', '.join(f'{month} double' for month in MONTHS)}",
    key=("cluster",),
)

# Once no centre moves further than this, reassigning a profile can reduce its distance by at most twice this value.
_CONVERGENCE_TOLERANCE = 0.0004

# Floating-point error allowed in the mean of many identical profiles.
_NUMERICAL_TOLERANCE = 1e-7


def monthly_profiles(daily_means: DataFrame) -> DataFrame:
    """Average one year of ``daily_means`` by point and month, keeping only points with all twelve months."""
    month = F.month("date_value")
    # Round so that identical profiles stay equal regardless of summation order.
    monthly_means = (
        F.round(avg(when(month == month_number, col("mean_temp"))), 10).alias(name)
        for month_number, name in enumerate(MONTHS, start=1)
    )
    annual_mean = expr(f"({' + '.join(MONTHS)}) / {len(MONTHS)}")
    return (
        daily_means.groupBy("point_id")
        .agg(*monthly_means)
        .dropna()
        .withColumn("annual_mean", annual_mean)
    )


def _distances(centres: Sequence[Centre]) -> Column:
    """Return an array of the Euclidean distances from a profile to each centre."""
    centres_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})" for centre in centres
    )
    squared_distance_sql = " + ".join(
        f"({month} - c[{i}]) * ({month} - c[{i}])" for i, month in enumerate(MONTHS)
    )
    return expr(f"transform(array({centres_sql}), c -> sqrt({squared_distance_sql}))")


def _assign_clusters(profiles: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the 1-based index of the ``nearest`` centre and the ``distance`` to it."""
    return profiles.withColumn("distances", _distances(centres)).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "array_position(distances, array_min(distances)) AS nearest",
    )


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect the centre and farthest profile of each non-empty cluster, ordered by lowest station id."""
    clusters = assignments.groupBy("nearest").agg(
        expr("min(station_id) AS first_station"),
        expr(
            f"array({', '.join(f'round(avg({month}), 10)' for month in MONTHS)}) AS centre"
        ),
        expr(f"max(struct(distance, array({', '.join(MONTHS)}) AS profile)) AS misfit"),
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.first_station)


def _initial_centres(profiles: DataFrame, num_clusters: int) -> list[Centre]:
    """Bucket profiles into equal-width bins by annual mean and return each non-empty bin's mean profile."""
    min_temp, max_temp = profiles.select(
        F.min("annual_mean"), F.max("annual_mean")
    ).first()
    if min_temp is None:
        return []
    bin_index = floor(
        (col("annual_mean") - min_temp)
        * num_clusters
        / (max_temp - min_temp + _CONVERGENCE_TOLERANCE)
    )
    return [
        cluster.centre
        for cluster in _summarise_clusters(
            profiles.withColumns({"nearest": bin_index, "distance": lit(0.0)})
        )
    ]


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 6, max_steps: int = 500
) -> DataFrame:
    """Add each station's ``cluster``, numbered by lowest station id, and its ``distance`` to the cluster centre.

    Produces ``num_clusters`` clusters unless there are fewer distinct profiles. Every iteration reads ``profiles``,
    so it should be materialized or cached.
    """
    centres = _initial_centres(profiles, num_clusters)
    if not centres:
        return profiles.withColumns(
            {"cluster": lit(None).cast("int"), "distance": lit(None).cast("double")}
        )
    for _ in range(max_steps):
        assignments = _assign_clusters(profiles, centres)
        clusters = _summarise_clusters(assignments)
        max_shift = max(
            math.dist(cluster.centre, centres[cluster.nearest - 1])
            for cluster in clusters
        )
        outliers = sorted(
            (
                cluster.misfit
                for cluster in clusters
                if cluster.misfit.distance > _NUMERICAL_TOLERANCE
            ),
            reverse=True,
        )
        reseeded_centres = [
            outlier.profile for outlier in outliers[: num_clusters - len(clusters)]
        ]
        centres = [cluster.centre for cluster in clusters] + reseeded_centres
        if max_shift <= _CONVERGENCE_TOLERANCE and not reseeded_centres:
            cluster_order = lit([cluster.nearest for cluster in clusters])
            labelled = assignments.withColumn(
                "cluster", array_position(cluster_order, col("nearest")).cast("int")
            )
            distance = element_at(_distances(centres), col("cluster"))
            return labelled.select(
                *profiles.columns, "cluster", distance.alias("distance")
            )
    raise ArithmeticError(f"the clusters have not settled after {max_steps} steps")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the station count and mean profile of each cluster."""
    monthly_means = (avg(month).alias(month) for month in MONTHS)
    return clustered.groupBy("cluster").agg(
        count("*").alias("stations"), *monthly_means
    )
