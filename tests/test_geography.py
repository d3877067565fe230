"""Tests comparing grid-based spatial searches with all-pairs SQL on station layouts that break a naive grid."""

from random import Random

import pytest

from heatledger.analytics.call_groups import build_call_groups
from heatledger.analytics.neighbours import nearest_stations
from heatledger.operators.components import connected_components
from heatledger.queries.sql import sql_for
from heatledger.schemas import STATIONS
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_dataframe, station, collect_tuples


def make_dense_stations():
    rng = Random(5)

    def make_cluster(latitude, longitude, spread, size):
        return [
            (latitude + rng.uniform(0, spread), longitude + rng.uniform(0, spread))
            for _ in range(size)
        ]

    locations = [
        *[(10.0, 10.0)] * 150,
        *make_cluster(10.0, 10.0, 0.0001, 150),
        *make_cluster(10.0181, 10.0, 0.001, 150),
        *make_cluster(9.98102, 10.0, 0.001, 150),
        *make_cluster(9.7, 9.7, 0.6, 400),
        *make_cluster(-40.0, 20.0, 6.0, 100),
        *(
            (latitude, (longitude + 180) % 360 - 180)
            for latitude, longitude in make_cluster(0.0, 179.95, 0.1, 40)
        ),
        *((rng.choice([90.0, 89.99, 89.8]), rng.uniform(-180, 180)) for _ in range(40)),
        *((50 + 0.0179 * step, 0.0) for step in range(60)),
        (None, 1.0),
        (91.0, 0.0),
    ]
    rng.shuffle(locations)
    return [
        station(station_id, enabled=rng.choice([1] * 12 + [0, None]), at=location)
        for station_id, location in enumerate(locations)
    ]


@pytest.mark.parametrize(
    ("search", "statement"),
    [
        (nearest_stations, "nearest_stations"),
        (build_call_groups, "station_call_groups"),
    ],
)
def test_spatial_search_matches_all_pairs_sql(spark, folder_of, search, statement):
    stations = make_dense_stations()
    expected = run_sql(folder_of(weather_stations=stations), sql_for(statement))
    assert_same_rows(
        search(make_dataframe(spark, STATIONS, stations)), expected, tolerance=1e-6
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(-1, -2)]
    )
    nodes_by_component = {}
    for node, component_id in collect_tuples(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]
