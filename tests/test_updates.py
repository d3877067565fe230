from datetime import datetime
from random import Random
from heatledger.plans.trends import advance_markers, apply_updates, merge_updates
from heatledger.schemas import READINGS, UPDATE_QUARANTINE, UPDATES
from tests.rows import (
    DAY,
    make_dataframe,
    incompressible_readings,
    reading,
    collect_tuples,
    update,
)
from tests.sessions import assert_max_shuffle_bytes


def test_apply_updates_ignores_duplicate_and_stale_batches(spark, store_of):
    batch = [
        update(5, reading(1, 5.0, text="five")),
        update(4, reading(1, 4.0)),
        update(6, reading(1, 6.0, at="24:00:00")),
        update(6, reading(1, 6.0, at="24:00:00")),
        update(7, reading(None, 7.0, site=None)),
        update(8, reading(None, 8.0)),
        update(9, reading(1, 9.0, on=None)),
    ]
    store = store_of(trend_readings=[reading(1, 0.0)])
    for rows in (batch, batch, [update(3, reading(1, 3.0))]):
        apply_updates(store, make_dataframe(spark, UPDATES, rows))

    assert collect_tuples(store.readings, *READINGS.columns) == [
        reading(1, 5.0, text="five")
    ]
    assert collect_tuples(store.read(UPDATE_QUARANTINE), "update_id", "reason") == [
        (6, "bad_time"),
        (7, "no_site"),
        (8, "no_point"),
        (9, "no_date"),
    ]


def test_merging_numeric_values_does_not_shuffle_update_text(store_of):
    # Use synthetic random text so that compression cannot hide it in the shuffle size.
    rows = incompressible_readings(1, 2000)
    rng = Random(1)
    updates = [
        update(update_id, (*row[:4], rng.randbytes(250).hex(), row[5]))
        for update_id, row in enumerate(rows)
    ]
    store = store_of(
        trend_readings=[reading(1, 0.0, text="first")], trend_updates=updates
    )
    with assert_max_shuffle_bytes(store.spark, 200_000):
        merge_updates(store, store.updates, keep_raw_text=True)
    assert collect_tuples(store.readings, *READINGS.columns) == [
        reading(1, rows[0][5], text="first"),
        *rows[1:],
    ]


def test_markers_never_decrease(store_of):
    received_at = datetime(1970, 1, 1, 0, 1, 40, 900_000)
    store = store_of(
        point_daily=[(1, DAY, 50), (2, DAY, 500), (3, DAY, None), (5, DAY, 7)],
        trend_updates=[
            update(point_id, reading(point_id, 1.0), received_at)
            for point_id in (1, 2, 3, 4)
        ],
    )
    for _ in range(2):
        advance_markers(store, store.updates)
        assert collect_tuples(store.markers, "point_id", "new_records") == [
            (1, 100),
            (2, 500),
            (3, 100),
            (4, 100),
            (5, 7),
        ]
