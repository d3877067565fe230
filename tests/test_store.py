from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest

from heatledger import MissingSettingError, Store, open_tables
from heatledger.operators.joins import KeySet
from heatledger.schemas import MARKERS, POINT_DAY, POINTS, READINGS
from heatledger.sources import store as store_module
from heatledger.sources.store import ConcurrentCommitError
from heatledger.sources.workspace import (
    materialize,
    scratch,
    shared_folder,
    run_concurrently,
)
from tests.rows import day, make_dataframe, point, reading, collect_tuples
from tests.sessions import override_settings


def stored(source):
    return collect_tuples(source.readings, *READINGS.columns)


def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(spark, store_of):
    unchanged_rows = [
        reading(1, 2.0, at="01:00:00"),
        reading(1, 3.0, day(1)),
        reading(1, 4.0, site=7),
    ]
    store = store_of(trend_readings=[reading(1, 5.0, text="5.0"), *unchanged_rows])
    incoming_rows = [reading(1, None), reading(1, 9.0, at="02:00:00", text="9")]

    merged_df = store.upsert(READINGS, make_dataframe(spark, READINGS, incoming_rows))

    assert collect_tuples(merged_df, "time_value", "action", "old_value") == [
        ("00:00:00", "update", 5.0),
        ("01:00:00", "kept", None),
        ("02:00:00", "insert", None),
    ]
    assert stored(store) == sorted(incoming_rows + unchanged_rows)


def test_upsert_preserves_columns_missing_from_source(spark, store_of):
    store = store_of(trend_readings=[reading(1, 5.0, text="5.0")])
    store.upsert(
        READINGS,
        make_dataframe(
            spark, READINGS, [reading(1, None), reading(2, 7.0, text="x")]
        ).drop("rd_value"),
    )
    assert stored(store) == [reading(1, None, text="5.0"), reading(2, 7.0)]


def test_writes_become_visible_atomically_on_commit(spark, store_of):
    store = store_of(trend_readings=[reading(1, 1.0)])
    pre_commit_snapshot = store.reopen()
    store.upsert(READINGS, make_dataframe(spark, READINGS, [reading(1, 2.0)]))
    store.upsert(MARKERS, make_dataframe(spark, MARKERS, [(1, day(0), 5)]))
    assert (stored(store.reopen()), store.reopen().markers.count()) == (
        [reading(1, 1.0)],
        0,
    )

    store.commit()

    assert (stored(store.reopen()), store.reopen().markers.count()) == (
        [reading(1, 2.0)],
        1,
    )
    assert stored(pre_commit_snapshot) == [reading(1, 1.0)]


def test_second_concurrent_commit_is_rejected(store_of):
    first_writer = store_of()
    second_writer = first_writer.reopen()
    first_writer.commit({"winner": "first"})
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit({"winner": "second"})
    assert first_writer.reopen().progress == {"winner": "first"}


def test_retry_after_commit_conflict_loses_no_data(spark, store_of):
    first_writer = store_of()
    second_writer = first_writer.reopen()
    first_writer.upsert(READINGS, make_dataframe(spark, READINGS, [reading(1, 1.0)]))
    second_writer.compact(READINGS)
    first_writer.commit()
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit()
    second_writer = second_writer.reopen()
    second_writer.compact(READINGS)
    second_writer.commit()
    assert stored(first_writer.reopen()) == [reading(1, 1.0)]


def test_empty_append_leaves_no_directory(spark, store_of):
    store = store_of(points=[point(1)])
    assert store.append(POINTS, make_dataframe(spark, POINTS, [])).collect() == []
    assert (
        store.append_new(POINTS, make_dataframe(spark, POINTS, [point(1)])).count() == 0
    )
    assert not list(Path(store.root.removeprefix("file:")).glob("points/*"))
    assert collect_tuples(store.points) == [point(1)]


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 3], ids=["keys broadcast", "keys shuffled"]
)
def test_repeated_upserts_match_dict_reference(
    spark, store_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(store_module, "MAX_PATCHES", 2)
    rng = Random(3)

    def generate_batch(point_ids, day_offsets):
        rows = (
            reading(
                rng.choice(point_ids),
                rng.random(),
                day(rng.choice(day_offsets)),
                f"0{rng.randrange(3)}:00:00",
            )
            for _ in range(25)
        )
        return {row[:4]: row for row in rows}

    expected_by_key = generate_batch(range(6), range(8))
    store = store_of(trend_readings=list(expected_by_key.values()))
    with override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(8 * broadcast_rows)}
    ):
        for point_ids, day_offsets in [
            (range(3), range(6)),
            ([0], [5]),
            ([1], [5]),
            (range(3), range(4, 9)),
        ]:
            changes = generate_batch(point_ids, day_offsets)
            store.upsert(READINGS, make_dataframe(spark, READINGS, changes.values()))
            expected_by_key |= changes
        assert stored(store) == sorted(expected_by_key.values())


def test_compacted_table_is_self_contained_and_prunes_month_partitions(spark, store_of):
    rows = [reading(1, 1.0, date(2024, month, 5)) for month in (1, 2, 3)]
    store = store_of(trend_readings=rows[:2])
    store.upsert(READINGS, make_dataframe(spark, READINGS, rows[2:]))
    store.compact(READINGS)
    assert stored(store) == rows

    files = store.readings.inputFiles()
    (obsolete_patch,) = store.unused_folders()
    assert not any(Path(obsolete_patch).name in uri for uri in files)
    assert len(files) == 3 and all("-store/trend_readings/" in uri for uri in files)
    # Deliberately corrupt January's file so the read fails unless that partition is pruned.
    Path(
        next(uri for uri in files if "month=2024-01-01" in uri).removeprefix("file://")
    ).write_text("broken")
    february_keys = KeySet.measure(
        make_dataframe(spark, READINGS, rows[1:2]).select(*POINT_DAY)
    )
    assert (
        collect_tuples(store.read(READINGS, only=february_keys), *READINGS.columns)
        == rows[1:2]
    )


def test_upsert_with_late_arriving_reading_scans_only_affected_months(spark, store_of):
    dates = [date(2023, 4, 5), date(2023, 9, 5), date(2024, 1, 5), date(2024, 4, 5)]
    store = store_of(
        trend_readings=[reading(1, 1.0, date_value) for date_value in dates]
    )
    store.compact(READINGS)
    store.upsert(READINGS, make_dataframe(spark, READINGS, [reading(1, 2.0, dates[1])]))
    # Deliberately corrupt the intervening months and their patch so the upsert fails if it reads them.
    for uri in store.readings.inputFiles():
        if "-04-01/" not in uri:
            Path(uri.removeprefix("file://")).write_text("broken")
    merged_df = store.upsert(
        READINGS,
        make_dataframe(
            spark, READINGS, [reading(1, 3.0, dates[0]), reading(1, 3.0, dates[-1])]
        ),
    )
    assert collect_tuples(merged_df, "date_value", "old_value") == [
        (dates[0], 1.0),
        (dates[-1], 1.0),
    ]


def test_store_can_be_source_for_reports_and_other_stores(spark, store_of, tmp_path):
    original = store_of(trend_readings=[reading(1, 1.0)])
    original.upsert(READINGS, make_dataframe(spark, READINGS, [reading(2, 2.0)]))
    original.commit()
    branch = Store.over(spark, str(tmp_path / "branch"), original.root)
    branch.upsert(READINGS, make_dataframe(spark, READINGS, [reading(1, 3.0)]))
    branch.commit()

    assert stored(branch) == [reading(1, 3.0), reading(2, 2.0)]
    assert stored(open_tables(spark, original.root)) == [
        reading(1, 1.0),
        reading(2, 2.0),
    ]


def test_missing_input_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="trend_readings"):
        stored(Store.over(spark, str(tmp_path / "store"), str(tmp_path / "misspelt")))


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_context_cleans_up_only_its_own_intermediate_results(spark):
    def write_intermediate_file():
        return Path(
            materialize(spark.range(1), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    existing_path = write_intermediate_file()
    with scratch(spark):
        scratch_paths = [
            write_intermediate_file(),
            *run_concurrently(spark, write_intermediate_file),
        ]
        assert all(path.exists() for path in scratch_paths)
    assert [
        path.exists()
        for path in (existing_path, *scratch_paths, write_intermediate_file())
    ] == [True, False, False, True]


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
