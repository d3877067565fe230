"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from heatledger import open_tables
from heatledger.analytics.temperatures import get_temperatures
from heatledger.operators.joins import KeySet, fan_out, join_points, filter_by_points
from heatledger.queries import all_queries
from heatledger.schemas import POINT_DAY, READINGS
from heatledger.sources.workspace import materialize_lookup
from tests.rows import day, make_dataframe, reading, station, collect_tuples
from tests.sessions import override_settings

QUERIES_WITH_ORDERED_WINDOWS = [
    "fill_hourly_gaps",
    "implausible_readings",
    "meter_readings_with_temperature",
    "stuck_sensor_runs",
    "time_weighted_degree_days",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_gap_detection_pushes_down_filters_and_reads_only_key_columns(
    spark, odd_dir, plan_of
):
    plan = plan_of(all_queries()["missing_days"](spark, odd_dir))
    assert (
        "EqualTo(site_id,140)" in plan
        and "GreaterThanOrEqual(date_value,2023-10-15)" in plan
    )
    assert "struct<site_id:bigint,point_id:bigint,date_value:date>" in plan


@pytest.mark.parametrize("name", QUERIES_WITH_ORDERED_WINDOWS)
def test_plan_avoids_full_series_windows_and_forced_broadcasts(
    spark, odd_dir, as_if_large, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, odd_dir))
    windows = re.findall(r"windowspecdefinition\(([^(]*)", plan)
    assert windows and all(
        "block#" in window or "inner_run#" in window for window in windows
    )
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|Python", plan)


def test_response_body_is_parsed_with_schema_only_once(spark, odd_dir, plan_of):
    assert (
        plan_of(all_queries()["hourly_local_readings"](spark, odd_dir)).count(
            "from_json(StructField(bodies"
        )
        == 1
    )


def test_fan_out_distributes_skewed_key_across_partitions(spark, odd_dir, as_if_large):
    source_df = (
        open_tables(spark, odd_dir)
        .readings.selectExpr("1L AS source_point_id", "date_value")
        .limit(1)
    )
    targets_df = spark.range(5000).selectExpr("id AS point_id", "1L AS source_point_id")
    partition_sizes = collect_tuples(
        fan_out(source_df, targets_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count(),
        "count",
    )
    assert (
        sum(count for (count,) in partition_sizes) == 5000
        and partition_sizes[-1][0] < 2000
    )


@pytest.mark.parametrize("threshold", ["10m", "8", "-1"])
def test_filters_return_same_rows_with_and_without_broadcast(
    spark, store_of, threshold
):
    history = [
        reading(point_id, 1.0, day(-age)) for point_id in range(50) for age in range(30)
    ]
    store = store_of(
        trend_readings=history,
        weather_stations=[station(1, point_id=3), station(2, point_id=3), station(3)],
    )
    batch_rows = [reading(point_id, 1.0) for point_id in range(50)] + [
        reading(7, 1.0, day(-29))
    ]
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        keys = KeySet.measure(
            make_dataframe(spark, READINGS, batch_rows).select(*POINT_DAY)
        )
        assert collect_tuples(
            store.read(READINGS, only=keys), *READINGS.columns
        ) == sorted(batch_rows)
        assert keys.drop(store.readings).count() == 1500 - 51
        assert (
            collect_tuples(filter_by_points(store.readings, store.stations), "point_id")
            == [(3,)] * 30
        )
        assert (
            collect_tuples(get_temperatures(store.stations, store.readings), "point_id")
            == [(3,)] * 30
        )


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (20_000, False)])
def test_lookup_with_long_names_is_not_broadcast(
    spark, plan_of, name_length, is_broadcast
):
    names_df = spark.range(1000).selectExpr(
        "id AS point_id", f"repeat('x', {name_length}) AS point_name"
    )
    for lookup_df in (names_df, materialize_lookup(names_df, "names")):
        assert (
            "Broadcast"
            in plan_of(
                join_points(
                    make_dataframe(spark, READINGS, [reading(1, 1.0)]), lookup_df
                )
            )
        ) == is_broadcast
