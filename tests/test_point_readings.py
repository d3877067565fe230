from heatledger.codes import ELEMENTS
from heatledger.operators.responses import point_readings
from tests.rows import point, station, collect_tuples


def test_station_day_records_map_to_points_in_single_partition(
    spark, store_of, as_if_large
):
    names = ["ABC-temp", "ABC-temp", "ABC-uvindex", "ABC-dew", "ABC-precip", "XYZ-temp"]
    store = store_of(
        weather_stations=[station(1, "ABC")],
        points=[point(*id_and_name) for id_and_name in enumerate(names)],
    )
    records_df = spark.range(10, 24).selectExpr(
        *(
            "1L AS response_id",
            "1L AS station_id",
            "DATE '2024-04-10' AS date_value",
            "id || ':00:00' AS time_value",
        ),
        *(f"double({index}) AS {name}" for index, name in enumerate(ELEMENTS)),
    )
    readings_df = point_readings(records_df, store.stations, store.points)
    actual = collect_tuples(
        readings_df.selectExpr("point_id", "numeric_value", "spark_partition_id()")
    )
    values_by_name = {f"ABC-{name}": index for index, name in enumerate(ELEMENTS)}
    assert [row[:2] for row in actual] == [
        (point_id, values_by_name[names[point_id]])
        for point_id in (0, 2, 3, 4)
        for _ in range(14)
    ]
    assert len({partition_id for *_, partition_id in actual}) == 1
