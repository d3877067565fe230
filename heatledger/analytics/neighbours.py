"""Nearest-neighbour search for stations and spatial interpolation of missing temperatures.

The search is exact but avoids an all-pairs comparison. It uses a hierarchical grid whose cell size halves at
each level. For each location, the smallest enclosing cell with enough candidates gives an upper bound on the
search radius, and only a few cells of that size are then scanned.

Joins on cells use a sort-merge hint because Spark's size estimates ignore the rows exploded for each level.
Per-cell and per-location results are materialized before being joined back, which lets adaptive query execution
split a skewed cell or location across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    when,
)

from heatledger.analytics.temperatures import compute_daily_means, get_temperatures
from heatledger.functions.sphere import (
    AXES,
    chord_to_arc,
    arc_to_chord,
    has_position,
    length,
    position,
)
from heatledger.operators.points import enabled_stations
from heatledger.sources.workspace import materialize

_FINEST_LEVEL = 22
_CELL_KEY = ("level", *(f"cell_{axis}" for axis in AXES))

# Distances are ranked at millimetre precision, so every search bound is padded slightly.
_TOLERANCE_KM = 1e-5


def _cell_index(coordinate: Column, max_chord: float) -> Column:
    return floor(coordinate / max_chord * F.pow(2.0, "level"))


def _explode_grid_levels(locations: DataFrame, max_chord: float) -> DataFrame:
    levels = locations.withColumn(
        "level", explode(sequence(lit(0), lit(_FINEST_LEVEL)))
    )
    return levels.withColumns(
        {f"cell_{axis}": _cell_index(col(axis), max_chord) for axis in AXES}
    )


def _compute_search_radii(
    locations: DataFrame, grid: DataFrame, min_candidates: int, max_chord: float
) -> DataFrame:
    """Compute a ``radius`` per location that covers at least ``min_candidates`` stations, capped at ``max_chord``."""
    dense_cells = (
        grid.groupBy(*_CELL_KEY)
        .agg(
            F.count("*").alias("candidates"),
            *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        )
        .filter(col("candidates") >= min_candidates)
    )
    max_corner_distance = length(
        expr(f"greatest({axis} - low_{axis}, high_{axis} - {axis})") for axis in AXES
    )
    return (
        _explode_grid_levels(locations, max_chord)
        .join(
            materialize(dense_cells, "filled-cells").hint("merge"),
            list(_CELL_KEY),
            "left",
        )
        .groupBy(*AXES)
        .agg(
            least(F.min(max_corner_distance) + _TOLERANCE_KM, lit(max_chord)).alias(
                "radius"
            )
        )
    )


def _get_search_cells(radii: DataFrame, max_chord: float) -> DataFrame:
    """Return the cells covering each location's search area: at most 27, each at least as wide as the radius."""
    radius = col("radius")
    cells = radii.withColumn(
        "level", least(floor(log2(max_chord / radius)).cast("int"), lit(_FINEST_LEVEL))
    )
    for axis in AXES:
        indices = sequence(
            _cell_index(col(axis) - radius, max_chord),
            _cell_index(col(axis) + radius, max_chord),
        )
        cells = cells.withColumn(f"cell_{axis}", explode(indices))
    return cells


def _top_n_per_group(
    df: DataFrame, count: int, partition_by: tuple[str, ...], *order_by: Column | str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("neighbour_rank", rank).filter(col("neighbour_rank") <= count)


def nearest_stations(
    stations: DataFrame, count: int = 3, within_km: float = 50.0
) -> DataFrame:
    """Find the nearest other enabled stations for each station with coordinates, breaking ties by lowest ID."""
    max_chord = arc_to_chord(within_km) + _TOLERANCE_KM
    num_candidates = count + 1
    positions = stations.filter(has_position()).select(
        "station_id", "enabled", *position()
    )
    # Keep one extra candidate to allow for a self-match. Any others at the same location cannot make the top N.
    candidates = _top_n_per_group(
        enabled_stations(positions), num_candidates, AXES, "station_id"
    )
    grid = _explode_grid_levels(candidates, max_chord)

    neighbour_cells = grid.selectExpr(
        *_CELL_KEY,
        "station_id AS neighbour_id",
        *(f"{axis} AS other_{axis}" for axis in AXES),
    )
    chord = length(col(axis) - col(f"other_{axis}") for axis in AXES)
    in_range = (
        _get_search_cells(
            _compute_search_radii(
                positions.select(*AXES).distinct(), grid, num_candidates, max_chord
            ),
            max_chord,
        )
        .join(neighbour_cells.hint("merge"), list(_CELL_KEY))
        .filter(chord <= col("radius"))
        .select(*AXES, "neighbour_id", chord_to_arc(chord).alias("distance_km"))
        .filter(col("distance_km") <= within_km)
    )
    sort_keys = (F.round("distance_km", 6), "neighbour_id")
    pairs = positions.join(
        materialize(
            _top_n_per_group(in_range, num_candidates, AXES, *sort_keys), "shortlists"
        ),
        list(AXES),
    )
    neighbours = _top_n_per_group(
        pairs.filter("station_id != neighbour_id"), count, ("station_id",), *sort_keys
    )
    return neighbours.select(
        "station_id", "neighbour_rank", "neighbour_id", "distance_km"
    )


def estimate_missing_days(
    missing_days: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Impute missing daily mean temperatures from neighbouring stations, weighted by inverse squared distance.

    Distances are clamped to a minimum of one kilometre.
    """
    weights = (
        nearest_stations(stations)
        .join(
            stations.selectExpr("station_id AS neighbour_id", "point_id"),
            "neighbour_id",
        )
        .select(
            "station_id",
            "point_id",
            F.pow(greatest("distance_km", lit(1.0)), -2).alias("weight"),
        )
    )
    mean_temp = col("mean_temp")
    weight = when(mean_temp.isNotNull(), col("weight"))
    return (
        missing_days.select("station_id", "date_value")
        .join(weights, "station_id", "left")
        .join(
            compute_daily_means(get_temperatures(stations, readings)),
            ["point_id", "date_value"],
            "left",
        )
        .groupBy("station_id", "date_value")
        .agg(
            F.count(mean_temp).cast("int").alias("neighbours"),
            (F.sum(weight * mean_temp) / F.sum(weight)).alias("estimated_temp"),
        )
    )
