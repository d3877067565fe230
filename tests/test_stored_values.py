from heatledger.plans.trends import with_stored_values
from tests.rows import incompressible_readings, reading, collect_tuples
from tests.sessions import assert_max_shuffle_bytes


def test_only_overlapping_point_days_are_compared(spark, store_of):
    store = store_of(
        trend_readings=[
            reading(1, 5.0),
            reading(2, None),
            *incompressible_readings(8, 20_000),
        ]
    )
    incoming_rows = [
        reading(1, 6.0),
        reading(1, 7.0, at="01:00:00"),
        reading(2, 8.0),
        *incompressible_readings(9, 20_000),
    ]
    with assert_max_shuffle_bytes(spark, 50_000):
        comparison_df = with_stored_values(
            store, store_of(trend_readings=incoming_rows).readings
        )
        actual = collect_tuples(
            comparison_df,
            "point_id",
            "time_value",
            "numeric_value",
            "old_value",
            "was_stored",
        )
    expected_stored = [
        (5.0, True),
        (None, False),
        (None, True),
        *[(None, False)] * 20_000,
    ]
    assert actual == [
        (row[1], row[3], row[5], *stored_fields)
        for row, stored_fields in zip(incoming_rows, expected_stored, strict=True)
    ]
