from heatledger.operators.markers import with_markers
from tests.rows import day, collect_tuples
from tests.sessions import assert_max_shuffle_bytes


def test_markers_for_unrelated_points_are_not_shuffled(spark, store_of):
    unrelated_markers = [
        (point_id, day(-age), point_id * age)
        for point_id in range(10, 1010)
        for age in range(50)
    ]
    store = store_of(
        point_daily=[
            (1, day(0), 7),
            (1, day(1), 8),
            (2, day(0), None),
            *unrelated_markers,
        ]
    )
    pairs_df = spark.range(1).selectExpr(
        "id + 2 AS point_id", "id + 1 AS source_point_id"
    )
    with assert_max_shuffle_bytes(spark, 50_000):
        actual = collect_tuples(
            with_markers(pairs_df, store.markers),
            "point_id",
            "date_value",
            "source_marker",
            "target_listed",
        )
    assert actual == [(2, day(0), 7, True), (2, day(1), 8, False)]
