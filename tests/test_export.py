from heatledger.schemas import READINGS
from heatledger.sources.export import read_export, write_export
from tests.rows import make_dataframe, incompressible_readings, reading, collect_tuples


def test_gzipped_export_is_smaller_and_round_trips(spark, tmp_path):
    texts = [None, "", ' "a",\tä\n\\N ']
    rows = [
        *incompressible_readings(1, 5000),
        *(reading(2 + index, None, text=text) for index, text in enumerate(texts)),
    ]
    write_export(make_dataframe(spark, READINGS, rows), str(tmp_path / "plain"))
    write_export(
        make_dataframe(spark, READINGS, rows), str(tmp_path / "small"), gzipped=True
    )
    plain_size, gzipped_size = (
        sum(path.stat().st_size for path in tmp_path.glob(pattern))
        for pattern in ("*/*.csv", "*/*.csv.gz")
    )
    assert 0 < gzipped_size < plain_size / 2
    assert collect_tuples(read_export(spark, str(tmp_path / "small"))) == rows
