from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from heatledger import schemas
from heatledger.schemas import READINGS, RESPONSES, UPDATES
from heatledger.sources.landing import land_responses, read_landing_stream
from heatledger.streaming.responses import (
    start_call_health,
    start_response_archive,
    start_station_readings,
)
from heatledger.streaming.runner import commit_batch
from heatledger.streaming.sessions import start_reporting_sessions
from heatledger.streaming.updates import (
    start_alias_fanout,
    start_current_conditions,
    start_degree_days,
    start_trend_upsert,
)
from tests.rows import (
    DAY,
    arrow_table,
    body,
    day,
    make_dataframe,
    hour,
    point,
    reading,
    response,
    station,
    collect_tuples,
    update,
)

NOON = datetime(2024, 4, 14, 12)


@pytest.fixture
def store(store_of):
    return store_of(
        trend_readings=[reading(1, 0.0)],
        weather_stations=[station(1, "KAAA", 1)],
        points=[point(2, "heating", 621, site=7)],
        degree_day_points=[(2, 1)],
        point_metadata=[(2, 624, "65")],
    )


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes rows to a new landing file and runs a streaming job to completion."""
    landing_dir = tmp_path / "landing"
    file_counter = count()
    landing_dir.mkdir()

    def land_and_run(start_job, table, rows):
        pq.write_table(
            arrow_table(table, rows), landing_dir / f"{next(file_counter)}.parquet"
        )
        start_job(
            store, read_landing_stream(spark, str(landing_dir), table)
        ).awaitTermination()
        return store.reopen()

    return land_and_run


def simulate_crash_before_checkpoint_commit(store, job_name, batch_id):
    """Delete the batch's checkpoint commit files to simulate a crash between the store and Spark commits."""
    for path in Path(
        store.root.removeprefix("file:"), "_streams", job_name, "commits"
    ).glob(f"*{batch_id}*"):
        path.unlink()


def test_updates_apply_exactly_once_after_crash_and_redelivery(store, deliver):
    first_batch = [update(5, reading(1, 5.0)), update(6, reading(1, 6.0, at="7:00:00"))]
    deliver(start_trend_upsert, UPDATES, first_batch)
    simulate_crash_before_checkpoint_commit(store, "trend_upsert", 0)
    final_store = deliver(
        start_trend_upsert, UPDATES, [update(4, reading(1, 4.0)), first_batch[1]]
    )

    assert final_store.version == store.version + 2
    assert collect_tuples(final_store.readings, *READINGS.columns) == [reading(1, 5.0)]
    assert collect_tuples(final_store.read(schemas.UPDATE_QUARANTINE), "update_id") == [
        (6,)
    ]


def test_calls_are_counted_exactly_once_after_crash_and_redelivery(store, deliver):
    throttled = response(1, status=429, fetched=NOON)
    deliver(start_call_health, RESPONSES, [throttled])
    simulate_crash_before_checkpoint_commit(store, "call_health", 0)
    final_store = deliver(
        start_call_health,
        RESPONSES,
        [throttled, response(2, fetched=NOON - timedelta(seconds=1))],
    )

    assert collect_tuples(final_store.read(schemas.CALL_HEALTH)) == [
        (NOON - timedelta(minutes=10), 1, 0, 0, 0.0),
        (NOON - timedelta(minutes=5), 2, 1, 1, 0.5),
        (NOON, 1, 1, 1, 1.0),
    ]


def test_degree_days_use_corrected_reading(deliver):
    deliver(start_degree_days, UPDATES, [update(1, reading(1, 120.0, at="12:00:00"))])
    final_store = deliver(
        start_degree_days, UPDATES, [update(2, reading(1, 20.0, at="12:00:00"))]
    )
    assert collect_tuples(final_store.read(schemas.DEGREE_DAY_HISTORY)) == [
        (2, DAY, 2, 10.0, 65.0, 55.0)
    ]
    assert collect_tuples(
        final_store.readings.filter("point_id = 2"), *READINGS.columns
    ) == [reading(2, 55.0, site=7)]


def test_late_update_merges_two_sessions(deliver):
    updates = [
        update(hours, reading(1, 1.0), NOON + timedelta(hours=hours))
        for hours in (0, 4, 2)
    ]
    initial_store = deliver(start_reporting_sessions, UPDATES, updates[:2])
    assert collect_tuples(
        initial_store.read(schemas.SESSIONS), "updates", "silent_seconds"
    ) == [(1, None), (1, 4 * 3600)]

    final_store = deliver(start_reporting_sessions, UPDATES, updates[1:])
    assert collect_tuples(final_store.read(schemas.SESSIONS)) == [
        (1, NOON, NOON + timedelta(hours=4), 3, None)
    ]


def test_batch_does_not_rewrite_older_sessions(spark, deliver):
    updates = [
        update(days, reading(1, 1.0), NOON + timedelta(days=days)) for days in range(5)
    ]
    before_df = deliver(start_reporting_sessions, UPDATES, updates[:4]).read(
        schemas.SESSIONS
    )
    after_df = deliver(start_reporting_sessions, UPDATES, updates[4:]).read(
        schemas.SESSIONS
    )
    assert collect_tuples(after_df, "silent_seconds") == [(None,), *[(86400,)] * 4]
    written_df = spark.read.parquet(
        *(
            path
            for path in {*after_df.inputFiles()} - {*before_df.inputFiles()}
            if "/rows/" in path
        )
    )
    assert collect_tuples(written_df, "started_at") == [
        (NOON + timedelta(days=3),),
        (NOON + timedelta(days=4),),
    ]


def test_latest_response_takes_precedence_after_crash_and_late_retry(store, deliver):
    newer = response(2, body([hour(0, 2.0, dew=None)]))
    older = response(1, body([hour(0, 1.0)]))
    deliver(start_station_readings, RESPONSES, [newer, response(3, status=500)])
    simulate_crash_before_checkpoint_commit(store, "station_readings", 0)
    final_store = deliver(start_station_readings, RESPONSES, [older, newer])

    readings_df = final_store.read(schemas.STATION_READINGS).filter(
        "element IN ('dew', 'temp')"
    )
    assert collect_tuples(readings_df, "element", "value", "response_id") == [
        ("dew", 1.0, 1),
        ("temp", 2.0, 2),
    ]
    quarantined = collect_tuples(
        final_store.read(schemas.RESPONSE_QUARANTINE),
        "response_id",
        "element",
        "reason",
    )
    assert quarantined == [(2, "dew", "no_value"), (3, "", "failed_call")]


def test_alias_fanout_preserves_precedence_after_crash_and_late_updates(
    spark, store, deliver
):
    points = [
        point(1, "KAAA-temp"),
        point(3, "KAAA-temp"),
        point(9, "Hall temp", building=4, point_type=7, site=7),
    ]
    for table, rows in (
        (schemas.POINTS, points),
        (schemas.BUILDINGS, [(4, "Hall", 7)]),
        (schemas.ALIASES, [(4, 1)]),
    ):
        store.replace(table, make_dataframe(spark, table, rows))
    store.commit()
    deliver(start_alias_fanout, UPDATES, [update(5, reading(3, 5.0))])
    simulate_crash_before_checkpoint_commit(store, "alias_fanout", 0)
    late_updates = [
        update(4, reading(3, 4.0)),
        update(6, reading(1, 6.0)),
        update(7, reading(1, 7.0, day(-300))),
    ]
    final_store = deliver(start_alias_fanout, UPDATES, late_updates)
    expected = [
        (7, 9, day(-300), "00:00:00", 7.0, 1, 7),
        (7, 9, DAY, "00:00:00", 5.0, 3, 5),
    ]
    assert collect_tuples(final_store.read(schemas.ALIAS_READINGS)) == expected


def test_current_conditions_ignore_backfill_after_crash(store, deliver):
    deliver(
        start_current_conditions, UPDATES, [update(1, reading(1, 1.0, at="12:00:00"))]
    )
    simulate_crash_before_checkpoint_commit(store, "current_conditions", 0)
    second_batch = [
        update(2, reading(1, 2.0, day(-30))),
        update(3, reading(1, None, at="13:00:00")),
        update(4, reading(2, 4.0)),
    ]
    conditions_df = deliver(start_current_conditions, UPDATES, second_batch).read(
        schemas.CURRENT_CONDITIONS
    )
    assert collect_tuples(conditions_df, "point_id", "numeric_value", "update_id") == [
        (1, 1.0, 1),
        (2, 4.0, 4),
    ]


def test_reloading_landing_directory_is_idempotent(spark, store, tmp_path):
    landing_dir = str(tmp_path / "json")
    rows = [
        response(1, body([hour(0, temp=None)]), fetched=NOON),
        response(2, status=503),
    ]

    def run_archive():
        start_response_archive(
            store, read_landing_stream(spark, landing_dir, RESPONSES, "json")
        ).awaitTermination()
        return store.reopen()

    land_responses(make_dataframe(spark, RESPONSES, rows[:1]), landing_dir)
    assert run_archive().version == run_archive().version
    land_responses(make_dataframe(spark, RESPONSES, rows), landing_dir)
    final_store = run_archive()

    assert sorted(
        path.name[-10:] for path in Path(landing_dir).glob("fetched_date=*")
    ) == ["2024-04-14", "2024-04-15"]
    assert final_store.read(schemas.RESPONSE_READINGS).count() == 11
    assert collect_tuples(final_store.read(schemas.RESPONSE_QUARANTINE), "reason") == [
        ("failed_call",),
        ("no_value",),
    ]


def test_batch_is_retried_on_latest_version_after_write_conflict(spark, store):
    versions = []

    def process_batch(batch_store, batch_df):
        versions.append(batch_store.version)
        batch_store.upsert(READINGS, batch_df)
        if len(versions) == 1:
            store.upsert(
                READINGS,
                make_dataframe(spark, READINGS, [reading(1, 1.0, at="01:00:00")]),
            )
            store.commit({"other job": "done"})

    commit_batch(
        store,
        "example",
        0,
        make_dataframe(spark, READINGS, [reading(1, 2.0, at="02:00:00")]),
        process_batch,
    )
    assert versions == [1, 2]
    assert collect_tuples(store.reopen().readings, "numeric_value") == [
        (0.0,),
        (1.0,),
        (2.0,),
    ]
    assert store.reopen().progress == {"other job": "done", "stream/example": 0}
