"""Spatial clustering of nearly co-located stations.

Stations are bucketed into 3D grid cells small enough that all stations in a cell are within the distance threshold,
so only cells need to be linked. Cell pairs are compared using their bounding boxes and one sample station each.
Only unresolved pairs are subdivided, which avoids an all-pairs comparison of stations in dense areas.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    floor,
    lit,
    min_by,
    shiftright,
    struct,
)

from heatledger.functions.sphere import (
    AXES,
    arc_to_chord,
    has_position,
    length,
    position,
)
from heatledger.operators.components import connected_components
from heatledger.operators.joins import salted_join
from heatledger.operators.points import enabled_stations
from heatledger.sources.workspace import new_folder, write_and_measure

# Each refinement level splits a cell into 2**2 parts along each axis.
_SPLIT_BITS = 2

# Stations within the threshold are at most two cells apart on each axis.
# Use only half of the symmetric offsets so that each pair is generated once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def _grid_cell(max_chord: float, level: int = 0) -> Column:
    cell_size = 0.999 * max_chord / math.sqrt(3)
    return struct(
        *(
            floor(col(axis) / cell_size * 2.0 ** (level * _SPLIT_BITS)).alias(axis)
            for axis in AXES
        )
    )


def _compute_bounding_boxes(
    positions: DataFrame, max_chord: float, level: int
) -> DataFrame:
    """Compute the bounding ``box`` of the stations in each occupied cell, using the lowest-ID station as a sample."""
    box_aggs = (
        struct(*(agg_fn(axis).alias(axis) for axis in AXES)).alias(name)
        for name, agg_fn in (
            ("low", F.min),
            ("high", F.max),
            ("sample", lambda axis: min_by(axis, "station_id")),
        )
    )
    cells = positions.groupBy(_grid_cell(max_chord, level).alias("cube")).agg(
        F.min("station_id").alias("id"), *box_aggs
    )
    return cells.select(struct("*").alias("box"))


def _find_candidate_pairs(boxes: DataFrame) -> DataFrame:
    offsets = expr(
        f"explode(array({', '.join(f'array{offset}' for offset in _NEIGHBOUR_OFFSETS)}))"
    )
    target = struct(
        *(
            (col(f"a_box.cube.{axis}") + col("offset")[i]).alias(axis)
            for i, axis in enumerate(AXES)
        )
    )
    return (
        boxes.select(col("box").alias("a_box"), offsets.alias("offset"))
        .join(boxes.toDF("b_box").hint("merge"), target == col("b_box.cube"))
        .selectExpr("a_box.id AS a", "b_box.id AS b", "a_box", "b_box")
    )


def _refine_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    parent = struct(
        *(shiftright(f"box.cube.{axis}", _SPLIT_BITS).alias(axis) for axis in AXES)
    )
    for side in ("a_box", "b_box"):
        pairs = (
            pairs.join(child_boxes, col(f"{side}.cube") == parent)
            .drop(side)
            .withColumnRenamed("box", side)
        )
    return pairs


def _find_connected_cells(positions: DataFrame, max_chord: float) -> DataFrame:
    """Return edges ``(a, b)`` between cells that have a pair of stations within ``max_chord``.

    Each cell is identified by its lowest station ID.
    """
    box_distance = length(
        expr(
            f"greatest(a_box.low.{axis} - b_box.high.{axis}, b_box.low.{axis} - a_box.high.{axis}, 0D)"
        )
        for axis in AXES
    )
    sample_distance = length(
        expr(f"a_box.sample.{axis} - b_box.sample.{axis}") for axis in AXES
    )
    pairs = _find_candidate_pairs(_compute_bounding_boxes(positions, max_chord, 0))
    edges = []
    for level in count(1):
        evaluated_pairs, metrics = write_and_measure(
            pairs.filter(box_distance <= max_chord).withColumn(
                "linked", sample_distance <= max_chord
            ),
            new_folder(positions.sparkSession, "cube-pairs"),
            open=count_if(~col("linked")),
        )
        edges.append(evaluated_pairs.filter("linked").select("a", "b"))
        if not metrics["open"]:
            return reduce(DataFrame.union, edges)
        pairs = _refine_pairs(
            evaluated_pairs.join(edges[-1], ["a", "b"], "left_anti"),
            _compute_bounding_boxes(positions, max_chord, level),
        )


def build_call_groups(stations: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Group enabled stations into connected components, linking stations at most ``within_km`` apart.

    The group ID is the lowest station ID in the group. Stations without coordinates form singleton groups.
    """
    max_chord = arc_to_chord(within_km)
    enabled = enabled_stations(stations)
    positions = enabled.filter(has_position()).select("station_id", *position())
    station_cells = positions.select("station_id", _grid_cell(max_chord).alias("cube"))
    cells = (
        station_cells.groupBy("cube")
        .agg(F.min("station_id").alias("node"), F.count("*").alias("stations"))
        .join(
            connected_components(_find_connected_cells(positions, max_chord)),
            "node",
            "left",
        )
        .withColumn("leader", coalesce("leader", "node"))
    )
    groups = cells.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.sum("stations").alias("group_size")
    )
    cell_groups = salted_join(cells, groups, on=["leader"], by=["node"])
    station_groups = salted_join(
        station_cells, cell_groups, on=["cube"], by=["station_id"]
    )
    singletons = enabled.filter(~has_position().eqNullSafe(True)).select(
        "station_id", "station_id", lit(1)
    )
    return station_groups.select("station_id", "group_id", "group_size").union(
        singletons
    )
