from datetime import date, datetime, timedelta, timezone
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from heatledger import MissingSettingError, RunSettings
from heatledger.functions import clock
from heatledger.functions.degrees import cooling_degrees, heating_degrees
from heatledger.functions.text import extract_first_number, format_decimal


def evaluate(spark, data_type, values, column):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"v {data_type}")
        .select(column)
        .collect()
    ]


def test_extract_first_number_parses_free_text(spark):
    cases = {
        "60.5°F": 60.5,
        "62,5": 62,
        "HDD-60": -60,
        "65 F (was 68)": 65,
        "7.": 7,
        "1e3": 1,
        "６５": None,
        "": None,
    }
    assert evaluate(spark, "string", [*cases, None], extract_first_number("v")) == [
        *cases.values(),
        None,
    ]


def test_format_decimal_returns_shortest_string_without_exponent(spark):
    rng = Random(1)
    values = [
        0.0,
        -0.0,
        12.0,
        0.05,
        -0.0004,
        1e-5,
        1e7,
        -1.5e7,
        12345678.9,
        1e22,
        1.25e-300,
    ]
    values += [round(rng.uniform(-180, 180), rng.randint(0, 6)) for _ in range(2000)]
    values += [
        float(f"{rng.randint(-999, 999)}e{rng.randint(-12, 12)}") for _ in range(2000)
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, "double", [*values, None], format_decimal(col("v"))) == [
        *expected,
        None,
    ]


def test_is_valid_time_requires_strict_hh_mm_ss(spark):
    invalid_times = [
        "24:00:00",
        "7:00:00",
        "07:60:00",
        " 07:00:00",
        "07:00:00\n",
        "07:00",
        "０7:00:00",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        "string",
        ["00:00:00", "23:59:59", *invalid_times],
        clock.is_valid_time("v"),
    )
    assert actual == [True, True] + [False] * len(invalid_times)


@pytest.mark.parametrize("day", ["2024-03-10", "1969-12-31"])
def test_wall_clock_time_round_trips_in_session_time_zone_dst_gap(spark, day):
    timestamp = clock.from_seconds(
        clock.wall_seconds(lit(date.fromisoformat(day)), "v")
    )
    formatted = concat_ws(" ", timestamp.cast("date"), clock.format_time(timestamp))
    assert evaluate(spark, "string", ["02:30:00"], formatted) == [f"{day} 02:30:00"]


def test_degrees_clamp_at_zero_and_preserve_nulls(spark):
    assert evaluate(spark, "double", [60.0, 70.0, None], heating_degrees(col("v"))) == [
        5,
        0,
        None,
    ]
    assert evaluate(spark, "double", [60.0, 70.0, None], cooling_degrees(col("v"))) == [
        0,
        5,
        None,
    ]


@pytest.mark.parametrize(
    ("as_of", "months", "first", "last"),
    [
        (datetime(2024, 4, 15), 6, date(2023, 10, 15), date(2024, 4, 13)),
        (datetime(2024, 4, 15, 10), 6, date(2023, 10, 16), date(2024, 4, 13)),
        (datetime(2024, 8, 31), 6, date(2024, 2, 29), date(2024, 8, 29)),
        (datetime(2024, 1, 1), 12, date(2023, 1, 1), date(2023, 12, 30)),
        (
            datetime(2024, 4, 15, 2, tzinfo=timezone(timedelta(hours=2))),
            6,
            date(2023, 10, 15),
            date(2024, 4, 13),
        ),
    ],
)
def test_look_back_window(as_of, months, first, last):
    run = RunSettings(as_of, months)
    assert (run.first_date, run.last_date) == (first, last)


def test_run_settings_are_validated():
    with pytest.raises(MissingSettingError, match="as_of"):
        RunSettings(None)
    with pytest.raises(ValueError, match="calls_per_run"):
        RunSettings(datetime(2024, 4, 15), calls_per_run=0)
