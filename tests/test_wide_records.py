from collections import Counter

from heatledger.analytics import weather
from tests.rows import day, point, reading, station, collect_tuples


def test_pivot_partition_count_scales_with_input_size(store_of, monkeypatch):
    monkeypatch.setattr(weather, "_READINGS_PER_TASK", 20, raising=False)
    store = store_of(
        weather_stations=[station(1, "ABC")],
        points=[point(1, "ABC-temp"), point(2, "ABC-dew")],
        trend_readings=[
            reading(point_id, float(point_id * i), day(i))
            for point_id in (1, 2)
            for i in range(300)
        ],
    )
    pivoted_df = weather.pivot_readings(store.stations, store.points, store.readings)
    rows = collect_tuples(
        pivoted_df.selectExpr(
            "date_value", "temp", "dew", "precip", "spark_partition_id()"
        )
    )
    assert [row[:4] for row in rows] == [(day(i), i, 2 * i, None) for i in range(300)]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) <= 25
