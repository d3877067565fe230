"""Tests for batches with too many point-day keys to broadcast."""

import pytest

from heatledger.operators import sieve
from heatledger.operators.joins import KeySet
from heatledger.schemas import POINT_DAY, READINGS
from tests.rows import (
    day,
    make_dataframe,
    incompressible_readings,
    reading,
    collect_tuples,
)
from tests.sessions import (
    LARGE_BATCH_SETTINGS,
    override_settings,
    assert_max_shuffle_bytes,
)


def test_upsert_does_not_shuffle_unchanged_or_new_days(spark, store_of):
    unchanged_rows = incompressible_readings(1, 20_000)
    new_rows = incompressible_readings(2, 20_000)
    store = store_of(
        trend_readings=[
            *unchanged_rows,
            reading(3, 1.0),
            reading(3, 2.0, at="01:00:00"),
        ]
    )
    with assert_max_shuffle_bytes(spark, 50_000):
        store.upsert(
            READINGS, store_of(trend_readings=[*new_rows, reading(3, None)]).readings
        )
        store.commit()
        stored_rows = collect_tuples(store.reopen().readings, *READINGS.columns)
    assert stored_rows == [
        *unchanged_rows,
        *new_rows,
        reading(3, None),
        reading(3, 2.0, at="01:00:00"),
    ]


@pytest.mark.parametrize("blocks", [1, 2**18], ids=["overfull", "roomy"])
def test_key_filtering_is_exact_regardless_of_prefilter_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(sieve, "_MAX_BLOCKS", blocks)
    rows = [
        reading(point_id, 1.0, day(offset))
        for point_id in range(60)
        for offset in range(30)
    ]
    null_key_row = reading(None, 1.0)
    readings_df = make_dataframe(spark, READINGS, [null_key_row, *rows])
    with override_settings(spark, LARGE_BATCH_SETTINGS):
        keys = KeySet.measure(
            make_dataframe(
                spark, READINGS, [null_key_row, *rows[::2], *rows[::2]]
            ).select(*POINT_DAY)
        )
        assert collect_tuples(keys.keep(readings_df), *READINGS.columns) == rows[::2]
        assert collect_tuples(keys.drop(readings_df), *READINGS.columns) == [
            null_key_row,
            *rows[1::2],
        ]
