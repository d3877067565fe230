"""Results must not depend on how a long series is partitioned into blocks or chunks."""

from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

from pyspark.sql.functions import col, lit

from heatledger.operators.ordering import with_new_ids, with_preceding_value
from heatledger.queries import audits, collection, degree_days, energy, weather
from tests.rows import RUN, day, point, series, station, collect_tuples

# Blocks are weeks since 1970-01-01, so they begin on Thursdays.
BLOCK_BOUNDARY = datetime(2024, 4, 4)
HOUR = timedelta(hours=1)
CATALOG = {
    "points": [point(1), point(2, None, 40, building=1)],
    "weather_stations": [station(1, "KAAA", 1)],
}


def test_stuck_sensor_run_spans_blocks_and_ends_at_null(spark, folder_of):
    step = timedelta(days=5)
    values = [1.0, *[2.0] * 7, None, *[2.0] * 6, *[3.0] * 5]
    runs_df = audits.stuck_sensor_runs(
        spark,
        folder_of(**CATALOG, trend_readings=series(1, BLOCK_BOUNDARY, step, values)),
    )
    assert collect_tuples(runs_df, "first_time", "last_time", "readings") == [
        (BLOCK_BOUNDARY + step, BLOCK_BOUNDARY + 7 * step, 7),
        (BLOCK_BOUNDARY + 9 * step, BLOCK_BOUNDARY + 14 * step, 6),
    ]


def test_queries_use_adjacent_readings_across_block_boundary(spark, folder_of):
    temperatures = series(1, BLOCK_BOUNDARY - 6 * HOUR, 6 * HOUR, [50.0, 80.0, 62.0])
    meter_readings = series(
        2,
        BLOCK_BOUNDARY - timedelta(seconds=1),
        6 * HOUR + timedelta(seconds=1),
        [1.0, 2.0, 3.0],
    )
    folder = folder_of(
        **CATALOG,
        station_aliases=[(1, 1)],
        trend_readings=temperatures + meter_readings
    )

    assert collect_tuples(
        audits.implausible_readings(spark, folder), "numeric_value", "finding"
    ) == [(80.0, "spike")]
    filled_rows = collect_tuples(
        weather.fill_hourly_gaps(spark, folder), "local_time", "temp"
    )
    assert [temp for _, temp in filled_rows] == [55, 60, 65, 70, 75, 77, 74, 71, 68, 65]
    weighted_df = degree_days.time_weighted_degree_days(spark, folder)
    assert collect_tuples(weighted_df, "covered_seconds", "hdd", "cdd") == [
        (21600, 15.0, 0.0),
        (43200, 1.5, 7.5),
    ]
    meter_df = energy.meter_readings_with_temperature(spark, folder)
    assert collect_tuples(meter_df, "energy", "temp") == [
        (1.0, 50.0),
        (2.0, 62.0),
        (3.0, None),
    ]


def test_requests_are_numbered_without_gaps_across_chunks(
    spark, folder_of, as_if_large
):
    folder = folder_of(
        weather_stations=[station(n * n) for n in range(50)],
        dim_date=[(day(n),) for n in range(3)],
    )
    plan_df = collection.request_plan(spark, folder, replace(RUN, calls_per_run=40))
    assert [
        row[2:]
        for row in collect_tuples(
            plan_df, "station_id", "request_date", "call_number", "run_number"
        )
    ] == [(index + 1, index // 40 + 1) for index in range(150)]


def test_preceding_value_is_forward_filled_across_all_null_chunks(spark, as_if_large):
    rows = [("hot", n, n if n in (3, 390) else None) for n in range(400)] + [
        ("cold", 1, 7),
        ("warm", 1, None),
    ]
    Random(2).shuffle(rows)
    source_df = spark.createDataFrame(rows, "k string, n int, v int")
    actual = collect_tuples(
        with_preceding_value(source_df, ["k"], col("n"), col("v"), "before"),
        "k",
        "n",
        "before",
    )
    expected_hot_rows = [
        ("hot", n, 390 if n > 390 else 3 if n > 3 else None) for n in range(400)
    ]
    assert actual == [("cold", 1, None), *expected_hot_rows, ("warm", 1, None)]


def test_new_ids_are_distinct_and_independent_of_partitioning(spark):
    results = [
        collect_tuples(
            with_new_ids(
                spark.range(0, 5000, 1, num_partitions), "new", ["id"], lit(77)
            )
        )
        for num_partitions in (1, 7)
    ]
    assert results[0] == results[1]
    assert len({new_id for _, new_id in results[0] if new_id > 77}) == 5000
