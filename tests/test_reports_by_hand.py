"""Tests for reports and repairs on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from heatledger.queries import aliases, audits, degree_days, energy, responses
from tests.rows import (
    DAY,
    body,
    day,
    hour,
    midnight_epoch,
    point,
    reading,
    response,
    station,
    collect_tuples,
)

HALL_CATALOG = {
    "weather_stations": [station(1, "KAAA", 10)],
    "buildings": [(1, "Hall", 7)],
    "station_aliases": [(1, 1), (1, 1)],
    "points": [
        point(10, "KAAA-temp"),
        point(11, "KAAA-temp"),
        point(30, "Hall temp", site=7, building=1, point_type=7),
    ],
}
HEATING_CATALOG = {
    "weather_stations": [station(1, "KAAA", 10)],
    "points": [point(20, "heating", 621, site=7)],
    "degree_day_points": [(20, 1)],
    "point_metadata": [(20, 624, "65")],
}


def hours(point_id, values_by_hour, site=140, on=DAY):
    return [
        reading(point_id, value, on, f"{hour_of_day:02d}:00:00", site)
        for hour_of_day, value in values_by_hour.items()
    ]


# At 0:00 the higher source takes precedence, 1:00 is null on both sides, 2:00 differs, 3:00 is missing and 4:00 is extra.
DRIFTED_READINGS = [
    *hours(10, {0: 1.0, 1: None, 2: 2.0, 3: 3.0}),
    *hours(11, {0: 9.0}),
    *hours(30, {0: 9.0, 1: None, 2: -2.0, 4: 4.0}, site=7),
    *hours(10, {0: 5.0}, on=day(1)),
    *hours(30, {0: 5.0}, site=7, on=day(1)),
]


def test_alias_repair_reports_only_changed_rows(spark, folder_of):
    result_df = aliases.repair_alias_values(
        spark, folder_of(**HALL_CATALOG, trend_readings=DRIFTED_READINGS)
    )
    assert collect_tuples(result_df, "time_value", "numeric_value", "action") == [
        ("02:00:00", 2.0, "update"),
        ("03:00:00", 3.0, "insert"),
    ]


def test_degree_day_reconciliation_tolerates_difference_of_one(spark, folder_of):
    temperatures = [reading(10, 50.0, day(n)) for n in range(4)]
    stored_rows = [
        reading(20, value, day(n), site=7)
        for n, value in {0: 16.0, 1: 16.5, 2: None, 4: 3.0}.items()
    ]
    result_df = degree_days.reconcile_degree_days(
        spark, folder_of(**HEATING_CATALOG, trend_readings=temperatures + stored_rows)
    )
    assert collect_tuples(result_df) == [
        (20, day(1), "differs", 15.0, 16.5),
        (20, day(2), "differs", 15.0, None),
        (20, day(3), "missing", 15.0, None),
        (20, day(4), "unsupported", None, 3.0),
    ]


def test_running_totals_across_year_boundary_and_leap_day(spark, folder_of):
    expected = [
        (date(2023, 2, 28), 1.0, 1.0, 1.0, None),
        (date(2023, 3, 1), 2.0, 3.0, 3.0, None),
        (date(2023, 12, 31), 4.0, 7.0, 4.0, None),
        (date(2024, 1, 29), 8.0, 8.0, 12.0, None),
        (date(2024, 1, 30), 16.0, 24.0, 24.0, None),
        (date(2024, 2, 29), 32.0, 56.0, 32.0, 1.0),
    ]
    temperatures = [reading(10, 65 - row[1], row[0]) for row in expected]
    result_df = degree_days.year_to_date_degree_days(
        spark, folder_of(**HEATING_CATALOG, trend_readings=temperatures)
    )
    assert collect_tuples(result_df) == [(20, *row) for row in expected]


def test_catalog_integrity_audit_detects_all_violation_types(spark, folder_of):
    folder = folder_of(
        weather_stations=[
            station(1, "KAAA", 10),
            station(2, "KAAA", 10),
            station(3, "kaaa "),
            station(4, None, 11),
        ],
        points=[
            point(10, "KAAA-temp"),
            point(11, "KAAA-temp"),
            point(12, "KAAA-temp", site=None),
        ],
        buildings=[(1, "Hall", 7), (2, "Shed", 7)],
        station_aliases=[(1, 1), (2, None), (3, 1)],
        degree_day_points=[(10, 1), (11, 9), (98, 1)],
        trend_readings=[
            *hours(99, {0: 1.0, 1: 1.0}),
            reading(10, 1.0),
            reading(10, 1.0, site=7),
            reading(12, 1.0),
        ],
    )
    assert collect_tuples(audits.catalog_integrity_audit(spark, folder)) == [
        *(("bad_link", station_id, None) for station_id in (3, 4)),
        *(("broken_alias", building_id, None) for building_id in (2, 3)),
        *(("broken_dependency", point_id, None) for point_id in (11, 98)),
        ("duplicate_name", 11, None),
        ("no_reference_point", 3, None),
        *(("shared_link", station_id, None) for station_id in (1, 2)),
        ("unknown_point", 99, 2),
        ("wrong_site", 10, 1),
    ]


def test_station_day_with_empty_hourly_slots_is_incomplete(spark, folder_of):
    readings = [
        *hours(10, {0: 1.0, 1: 1.0, 2: None}),
        reading(10, 1.0, at="00:30:00"),
        *hours(11, {5: 1.0}),
    ]
    folder = folder_of(
        weather_stations=[station(1, "KAAA", 10), station(2, "KAAA", 10, enabled=0)],
        points=[point(10, "KAAA-temp"), point(11, "KAAA-dew", 182)],
        trend_readings=[*readings, reading(10, None, day(1)), reading(11, 1.0, day(2))],
    )
    assert collect_tuples(audits.incomplete_station_days(spark, folder)) == [
        (1, DAY, 3, 2, 2),
        (1, day(1), 0, 0, 0),
    ]


def test_revisions_skip_responses_without_readings(spark, folder_of):
    original_body = body([hour(midnight_epoch(DAY))])
    revised_body = body([hour(midnight_epoch(DAY), temp=2.0, dew=None)])
    response_rows = [
        response(1, original_body),
        response(2, "{}"),
        response(3, revised_body),
        response(3, revised_body),
        response(4, revised_body),
    ]
    assert collect_tuples(
        responses.response_revisions(spark, folder_of(weather_responses=response_rows))
    ) == [
        (3, 1, 1, DAY, "dew", DAY, "00:00:00", 1.0, None),
        (3, 1, 1, DAY, "temp", DAY, "00:00:00", 1.0, 2.0),
    ]


def test_failure_episodes_end_at_next_success(spark, folder_of):
    fetch_times = [
        datetime(2024, 4, 15) + timedelta(minutes=offset) for offset in range(6)
    ]
    calls = [(200, 0), (429, 0), (None, 0), (500, 1), (200, 1), (503, 2)]
    response_rows = [
        response(
            response_id, on=day(n), status=status, fetched=fetch_times[response_id]
        )
        for response_id, (status, n) in enumerate(calls)
    ]
    assert collect_tuples(
        responses.call_failure_episodes(
            spark, folder_of(weather_responses=response_rows + response_rows[1:2])
        )
    ) == [
        (1, 1, 3, 2, fetch_times[1], fetch_times[3], fetch_times[4]),
        (1, 5, 1, 1, fetch_times[5], fetch_times[5], None),
    ]


def test_sensor_bias_compares_hourly_means(spark, folder_of):
    # The hourly differences are -1, 1, 3 and 5.
    sensor_readings = [
        *hours(40, {0: 48.0, 1: 51.0, 2: 53.0, 3: 55.0, 4: 99.0}, site=7),
        reading(40, 50.0, at="00:30:00", site=7),
    ]
    tables = HALL_CATALOG | {
        "points": [*HALL_CATALOG["points"], point(40, "roof", site=7, building=1)]
    }
    folder = folder_of(
        **tables,
        trend_readings=[
            *sensor_readings,
            *hours(10, dict.fromkeys(range(4), 50.0)),
            reading(30, 0.0, site=7),
        ],
    )
    assert collect_tuples(energy.onsite_sensor_bias(spark, folder)) == [
        pytest.approx((40, 1, 1, 4, 2.0, 3.0, 2.0))
    ]
