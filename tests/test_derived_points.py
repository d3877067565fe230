from heatledger.plans import derived
from heatledger.schemas import DEGREE_DAY_HISTORY, READINGS
from tests.rows import DAY, RUN, day, point, reading, station, collect_tuples


def test_degree_days_match_expected_values_and_are_idempotent(store_of):
    classes_and_bases = {
        20: (622, "65"),
        21: (622, "75"),
        22: (621, "75"),
        23: (None, "72.5 F"),
        24: (621, "n/a"),
    }
    store = store_of(
        weather_stations=[station(1, "KAAA", 10)],
        points=[
            point(point_id, None, point_class, site=7)
            for point_id, (point_class, _) in classes_and_bases.items()
        ],
        degree_day_points=[(point_id, 1) for point_id in classes_and_bases],
        point_metadata=[
            (point_id, 624, base) for point_id, (_, base) in classes_and_bases.items()
        ],
        point_daily=[(10, DAY, 5)],
        trend_readings=[
            reading(10, 60.0),
            reading(10, 80.0, at="12:00:00"),
            reading(10, None, at="13:00:00"),
            reading(10, 500.0, site=7),
            reading(24, 3.0, site=7, text="3.0"),
        ],
    )
    assert collect_tuples(
        derived.refresh_degree_days(store, RUN),
        "point_id",
        "numeric_value",
        "rd_value",
        "action",
    ) == [
        (20, 5.0, None, "insert"),
        (21, 0.0, None, "insert"),
        (22, 5.0, None, "insert"),
        (23, 2.5, None, "insert"),
        (24, None, "3.0", "update"),
    ]
    after_first_run = collect_tuples(store.readings)
    derived.refresh_degree_days(store, RUN)
    assert collect_tuples(store.readings) == after_first_run

    derived.rebuild_degree_days(store)
    derived.rebuild_degree_days(store)
    assert store.read(DEGREE_DAY_HISTORY).count() == 5


def test_degree_days_and_aliases_handle_null_markers_differently(store_of):
    source_and_target_markers = [
        (5, 4),
        (5, 5),
        (5, None),
        (None, 4),
        (None, "unlisted"),
    ]
    markers = [
        (10, day(n), source) for n, (source, _) in enumerate(source_and_target_markers)
    ] + [
        (point_id, day(n), target)
        for n, (_, target) in enumerate(source_and_target_markers)
        for point_id in (20, 30)
        if target != "unlisted"
    ]
    store = store_of(
        weather_stations=[station(1, "KAAA", 10)],
        points=[
            point(10, "KAAA-temp"),
            point(20, None, 621),
            point(30, site=7, building=1, point_type=7),
        ],
        degree_day_points=[(20, 1)],
        buildings=[(1, "Hall", 7)],
        station_aliases=[(1, 1)],
        point_daily=markers,
        trend_readings=[reading(10, 50.0, day(n)) for n in range(6)],
    )
    assert collect_tuples(derived.refresh_degree_days(store, RUN), "date_value") == [
        (day(0),),
        (day(2),),
        (day(4),),
    ]
    assert collect_tuples(derived.propagate_aliases(store, RUN), "date_value") == [
        (day(0),),
        (day(4),),
    ]


def test_alias_propagation_writes_expected_readings(store_of):
    store = store_of(
        weather_stations=[
            station(1, "KAAA", enabled=0),
            station(2, "KBBB"),
            station(3, "KCC"),
        ],
        buildings=[
            (1, "Sensed", 7),
            (2, "Hidden", 7),
            (3, "Shared", 8),
            (4, "Unlinked", 8),
        ],
        station_aliases=[(1, 1), (2, 1), (3, 1), (3, 2), (4, 3)],
        points=[
            point(10, "KAAA-temp"),
            point(11, "KBBB-temp"),
            point(12, "KCC-temp"),
            point(20, "own sensor", site=7, building=1, point_type=1),
            point(21, "retired", site=7, building=2, point_type=7, hidden=1),
            point(22, "Shared temp", site=9, building=3, point_type=7),
        ],
        point_daily=[(point_id, DAY, 5) for point_id in (10, 11, 12)],
        trend_readings=[
            reading(10, 1.0, text="1"),
            reading(10, 2.0, at="01:00:00"),
            reading(11, None),
            reading(12, 3.0),
        ],
    )
    written_df = derived.propagate_aliases(store, RUN).join(
        store.points.select("point_id", "point_name"), "point_id"
    )
    assert collect_tuples(
        written_df, "point_name", "site_id", "time_value", "numeric_value", "rd_value"
    ) == [
        ("Hidden temp", 7, "00:00:00", 1.0, None),
        ("Hidden temp", 7, "01:00:00", 2.0, None),
        ("Shared temp", 8, "00:00:00", None, None),
        ("Shared temp", 8, "01:00:00", 2.0, None),
    ]
