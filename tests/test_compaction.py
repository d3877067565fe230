"""Tests that compaction keeps shuffles small, bounds task size and preserves all values."""

from collections import Counter

from heatledger.operators import layout
from heatledger.schemas import MARKERS, READINGS
from tests.rows import (
    day,
    make_dataframe,
    incompressible_readings,
    reading,
    collect_tuples,
)
from tests.sessions import override_settings, assert_max_shuffle_bytes


def test_text_matching_numeric_value_is_not_shuffled(spark, store_of):
    rows = [
        (*row[:4], str(row[5]), row[5]) for row in incompressible_readings(1, 50_000)
    ]
    store = store_of(trend_readings=rows)
    with assert_max_shuffle_bytes(spark, 25 * len(rows)):
        store.compact(READINGS)
    assert collect_tuples(store.readings, *READINGS.columns) == rows


def test_compaction_preserves_text_and_numeric_values_exactly(spark, store_of):
    texts = [
        None,
        "",
        "0.0",
        "-0.0",
        "5",
        "5.0",
        "5.00",
        " 5.0",
        "5.0 ",
        "1.0E7",
        "NaN",
        "nan",
        "Infinity",
    ]
    numbers = [None, 0.0, -0.0, 5.0, 1e7, float("nan"), float("inf")]
    rows = [
        reading(point_id, n, day(offset), text=text)
        for point_id, text in enumerate(texts)
        for offset, n in enumerate(numbers)
    ]
    store = store_of(trend_readings=[*rows, reading(99, 1.0, on=None)])
    store.upsert(
        READINGS,
        make_dataframe(spark, READINGS, rows[::3]).selectExpr(
            "*", "'job' AS written_by", "7L AS origin_id"
        ),
    )
    before = sorted(map(repr, store.read(READINGS).collect()))
    store.compact(READINGS)
    assert (
        sorted(map(repr, store.read(READINGS).collect())) == before
        and len(before) == len(rows) + 1
    )


def test_compaction_splits_skewed_date_and_coalesces_small_dates(store_of, monkeypatch):
    monkeypatch.setattr(layout, "_MOST_ROWS_PER_TASK", 200)
    rows = [(point_id, day(0), point_id) for point_id in range(1000)] + [
        (1, day(offset), None) for offset in range(1, 15)
    ]
    store = store_of(point_daily=rows)
    store.compact(MARKERS)
    rows_per_file = Counter(
        collect_tuples(store.markers.selectExpr("input_file_name()"))
    )
    assert len(rows_per_file) == 6 and max(rows_per_file.values()) <= 250
    assert Counter(collect_tuples(store.markers)) == Counter(rows)


def test_compaction_preserves_session_settings(spark, store_of):
    store = store_of(trend_readings=[reading(1, 1.0)])
    with override_settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        before = spark.conf.getAll
        store.compact(READINGS)
        assert spark.conf.getAll == before
    assert [name.split(".", 1)[1] for name in store.readings.inputFiles()] == [
        "c000.gz.parquet"
    ]
