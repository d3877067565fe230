from hashlib import sha256

from heatledger.operators.points import with_point_details
from tests.rows import point, reading, collect_tuples
from tests.sessions import assert_max_shuffle_bytes


def test_large_catalog_is_shuffled_once(spark, store_of):
    names = [sha256(bytes(index)).hexdigest() for index in range(3000)]
    store = store_of(
        points=[point(*id_and_name) for id_and_name in enumerate(names)],
        trend_readings=[reading(point_id, 1.0) for point_id in (5, 2000, 4000)],
    )
    with assert_max_shuffle_bytes(spark, 400_000):
        enriched_df = with_point_details(
            store.readings, store.points, store.points.filter("point_id < 100")
        )
        actual = collect_tuples(
            enriched_df, "point_id", "earlier_point_id", "point_name"
        )
    assert actual == [(5, 5, names[5]), (2000, None, names[2000]), (4000, None, None)]
