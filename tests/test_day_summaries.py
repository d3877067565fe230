from heatledger.operators import sieve
from heatledger.operators.joins import KeySet
from heatledger.schemas import POINT_DAY, READINGS
from tests.rows import (
    DAY,
    day,
    make_dataframe,
    incompressible_readings,
    reading,
    collect_tuples,
)
from tests.sessions import assert_max_shuffle_bytes


def test_days_in_large_key_set_are_aggregated_before_shuffle(
    spark, store_of, monkeypatch
):
    monkeypatch.setattr(sieve, "_MAX_BLOCKS", 1)
    per_second_rows = incompressible_readings(1, 20_000)
    daily_rows = [reading(2, 1.0, day(offset)) for offset in range(1000)]
    store = store_of(trend_readings=per_second_rows + daily_rows)
    with assert_max_shuffle_bytes(spark, 50_000):
        key_set = KeySet.measure(
            make_dataframe(
                spark, READINGS, [per_second_rows[0], *daily_rows[::2]]
            ).select(*POINT_DAY)
        )
        daily_max_df = (
            store.read(READINGS, only=key_set, exact=False)
            .groupBy(*POINT_DAY)
            .max("numeric_value")
        )
        actual = collect_tuples(key_set.confirm(daily_max_df))
    assert actual == [
        (1, DAY, max(row[5] for row in per_second_rows)),
        *((2, day(offset), 1.0) for offset in range(0, 1000, 2)),
    ]
