"""Helpers for building synthetic input rows in tests."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heatledger import RunSettings
from heatledger.codes import ELEMENTS
from heatledger.schemas import INPUT_TABLES, Table

RUN = RunSettings(datetime(2024, 4, 15))
DAY = date(2024, 4, 10)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, rows_by_table.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ("*",))).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def dates(first_date: date, last_date: date) -> list[date]:
    return [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]


def station(
    station_id, link=None, point_id=None, enabled=1, at=(40.0, -100.0), last_run=None
) -> tuple:
    return (station_id, *at, link, point_id, enabled, last_run)


def point(
    point_id,
    name=None,
    point_class=13,
    site=140,
    building=None,
    point_type=None,
    hidden=0,
) -> tuple:
    return (point_id, site, name, point_class, building, point_type, hidden)


def reading(point_id, value, on=DAY, at="00:00:00", site=140, text=None) -> tuple:
    return (site, point_id, on, at, text, value)


def series(
    point_id, start: datetime, step: timedelta, values: Iterable, site=140
) -> list[tuple]:
    samples = ((start + index * step, value) for index, value in enumerate(values))
    return [
        reading(point_id, value, timestamp.date(), f"{timestamp:%H:%M:%S}", site)
        for timestamp, value in samples
    ]


def incompressible_readings(point_id, count: int) -> list[tuple]:
    """Generate one reading per second from the start of ``DAY``, with random values that do not compress."""
    rng = Random(point_id)
    values = (rng.random() for _ in range(count))
    return series(
        point_id, datetime.combine(DAY, time.min), timedelta(seconds=1), values
    )


def update(update_id, row: tuple, received_at=datetime(2024, 4, 14, 12)) -> tuple:
    return (update_id, received_at, *row)


def hour(epoch, value=1.0, **overrides) -> dict:
    return {"datetimeEpoch": epoch} | dict.fromkeys(ELEMENTS, value) | overrides


def midnight_epoch(on: date, zone="UTC") -> int:
    return int(datetime.combine(on, time.min, ZoneInfo(zone)).timestamp())


def body(hours: list, zone="UTC") -> str:
    return json.dumps({"timezone": zone, "tzoffset": 3.0, "days": [{"hours": hours}]})


def response(
    response_id,
    text=None,
    station_id=1,
    on=DAY,
    status=200,
    fetched=datetime(2024, 4, 15, 1),
) -> tuple:
    return (response_id, station_id, on, fetched, status, text)
