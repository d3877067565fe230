"""A small synthetic portfolio covering as many cases of invalid data, shared references and duplicates as possible."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from itertools import combinations_with_replacement, count
from random import Random

from heatledger.codes import ELEMENT_CLASSES, ELEMENTS
from tests.rows import (
    body,
    dates,
    day,
    hour,
    midnight_epoch,
    point,
    reading,
    response,
    series,
    station,
    update,
)

START = datetime(2023, 1, 1)
DAYS = 468

STATIONS = [
    station(1, "AAAA", 100, at=(51.5, -0.0004)),
    station(2, "AAAA", 100, at=(51.5, -0.0004), last_run=datetime(2024, 3, 10, 2, 30)),
    station(3, "BBBB", 200, at=(51.51, 0.01)),
    station(4, "CCCC", 300, enabled=0, at=(51.6, 0.1)),
    station(5, "bbbb", None, at=(-15.0, 179.999)),
    station(6, "DDD", 400, at=(-15.0, -179.995)),
    station(7, "E-EEE", 999, at=(90.0, 12.0)),
    station(8, None, 500, at=(90.0, -170.0)),
    station(9, "FFFF", 200, enabled=None, at=(None, 3.0)),
    station(10, "GGGG", None, at=(123.0, 12.0)),
]
POINTS = [
    *(
        point(100 + n, f"AAAA-{name}", point_class)
        for n, (name, point_class) in enumerate(ELEMENT_CLASSES.items())
    ),
    point(150, "AAAA-temp"),
    point(151, "AAAA-temp"),
    point(160, "AAAA", None),
    point(199, "BBBB-temp"),
    point(200, "BBBB-temp"),
    point(201, "BBBB-dew ", 182),
    point(202, "BBBB-humidity", 97, site=7),
    point(300, "CCCC-temp"),
    point(400, "DDD-temp"),
    point(450, "E-EEE-temp"),
    point(500, None),
    point(501, None),
    point(600, "AAAA-cdd", 622),
    point(601, "heating", 621, site=7, building=1),
    point(602, "unclassed", None, site=8),
    point(603, "homeless", 622, site=None),
    point(604, "no base", 621),
    point(700, "Hall temp", site=7, building=1, point_type=7),
    point(701, "Hall temp again", site=9, building=1, point_type=7),
    point(702, "Hall dew", 182, site=7, building=1, point_type=7, hidden=1),
    point(703, "Roof sensor", site=8, building=2),
    point(704, "Flagless", 97, site=8, building=2, point_type=7, hidden=None),
    point(705, "Shed temp", site=None, building=3, point_type=7),
    *(
        point(800 + n, "meter", 40, site=7, building=building_id)
        for n, building_id in enumerate([1, 1, 2, 3, 4, 5, 99, None, 6])
    ),
]
BUILDINGS = [
    (1, "Hall", 7),
    (2, ' Süd, "B" ', 8),
    (3, "Shed", None),
    (4, None, 7),
    (5, "Lone", 9),
    (6, "Lab", 8),
]
ALIASES = [
    (1, 1),
    (1, 1),
    (1, 2),
    (1, 3),
    (2, 3),
    (2, 0),
    (3, 4),
    (4, 4),
    (4, 6),
    (4, None),
    (6, 1),
    (99, 1),
]
DEGREE_DAY_POINTS = [
    (600, 1),
    (600, 1),
    (601, 1),
    (601, 2),
    (601, 3),
    (602, 6),
    (602, 4),
    (603, 3),
    (604, 8),
]
BASES = [
    (600, "60.5°F"),
    (600, "60.5°F"),
    (600, "70"),
    (601, "62,5"),
    (602, "HDD-60"),
    (603, "base 55"),
]


def _weather(rng: Random) -> list[tuple]:
    rows = []
    for point_id, mean_temp in ((100, 60), (200, 63), (300, 48), (400, 80), (500, 20)):
        values = [
            round(mean_temp - 20 * math.cos(step * math.pi / 730) + rng.gauss(0, 3), 1)
            for step in range(4 * DAYS)
        ]
        for step in rng.sample(range(len(values) - 40), 40):
            run_length = rng.choice([1, 1, 1, 5, 6, 35])
            values[step : step + run_length] = [
                rng.choice([None, 999.9, -99.9, values[step], 125.0])
            ] * run_length
        missing_dates = set(rng.sample(dates(START.date(), day(-6)), 25)) | {
            date(2023, 11, 5),
            date(2024, 3, 10),
            day(-1),
        }
        rows += [
            row
            for row in series(point_id, START, timedelta(hours=6), values)
            if row[2] not in missing_dates
        ]
    high_frequency_values = rng.choices([-0.1, 55.0, 55.0], k=900)
    rows += series(
        100,
        datetime(2024, 4, 2, 0, 0, 7),
        timedelta(seconds=431),
        high_frequency_values,
    )
    hourly_start = datetime(2024, 4, 6)
    for point_id in (
        *range(100, 112),
        150,
        151,
        160,
        199,
        201,
        450,
        700,
        701,
        703,
        998,
    ):
        for site in (140, 7):
            num_hours = rng.randint(20, 70)
            values = rng.choices(
                [None, 0.0, 50.0, 51.5, 400.0, 1000.0],
                [1, 5, 20, 20, 1, 1],
                k=num_hours,
            )
            rows += series(point_id, hourly_start, timedelta(hours=1), values, site)
    dew_only_day_reading = reading(103, 40.0, day(7))
    return [*rows, dew_only_day_reading]


def _meters(rng: Random) -> list[tuple]:
    rows = series(804, START, timedelta(days=1), [12.5] * DAYS, site=7)
    for point_id in (800, 801, 802, 803, 805, 806, 807):
        values = [
            round(500 + 200 * math.cos(step * math.pi / 183) + rng.gauss(0, 30), 1)
            for step in range(DAYS)
        ]
        values = [
            rng.choices([value, None, value * 9], [50, 1, 1])[0] for value in values
        ]
        rows += series(
            point_id,
            START + timedelta(hours=rng.choice([0, 5, 23])),
            timedelta(days=1),
            values,
            site=7,
        )
    load = [
        10 + 8 * (16 <= step % 48 < 36) + rng.randint(0, 9) / 10
        for step in range(48 * 40)
    ]
    return rows + series(808, datetime(2024, 3, 1), timedelta(minutes=30), load, site=8)


def _readings(rng: Random) -> list[tuple]:
    rows = _weather(rng) + _meters(rng)
    for point_id, site in ((600, 140), (601, 7), (602, 8), (602, 7)):
        rows += series(
            point_id,
            datetime(2024, 3, 1),
            timedelta(days=1),
            rng.choices([None, 0.0, 5.0], k=44),
            site,
        )
    texts = [
        "",
        " ",
        " 7.5 est",
        "7,5",
        "n/a",
        '"q", \\N',
        "\\N",
        "a\tb\r\nc\\n",
        "６５°",
        "#1e3",
        "-.5",
        "\0",
    ]
    values_by_key = {row[:4]: row[5] for row in rows}
    return [
        (*key, rng.choices([None, str(value), rng.choice(texts)], [5, 30, 1])[0], value)
        for key, value in values_by_key.items()
    ]


def _updates(rng: Random) -> list[tuple]:
    times = ["00:00:00", "02:30:00", "06:00:00", "23:59:59"] * 3 + [
        "24:00:00",
        "7:00:00",
        "06:00:00\n",
        None,
    ]
    rows = []
    for update_id in range(1, 500):
        updated_reading = reading(
            rng.choice([100, 100, 150, 200, 400, 700, 997, None]),
            rng.choice([None, 0.0, 41.5, 77.25]),
            rng.choice(
                [day(-1), day(-3), day(4), date(2023, 2, 1), date(2024, 3, 10), None]
            ),
            rng.choice(times),
            rng.choice([140] * 5 + [7, None]),
            rng.choice([None, "", "as typed ", "41,5°"]),
        )
        delay = timedelta(
            minutes=30 * rng.randrange(200), microseconds=rng.choice([0, 0, 7])
        )
        rows.append(update(update_id, updated_reading, datetime(2024, 3, 8) + delay))
    return rows + rng.choices(rows, k=60)


def _malformed_bodies(epoch: int) -> list[str | None]:
    """Return deliberately malformed response bodies."""
    valid_body = body([hour(epoch)])
    edge_case_records = [
        hour(
            epoch,
            temp="12.5",
            dew=None,
            precip=True,
            winddir={"a": 1},
            uvindex=[1],
            pressure=1000,
        ),
        hour(epoch, 9.0),
        hour(epoch + 3600, 0.00004, Temp=3, note=None),
        hour(float(epoch)),
        hour(str(epoch)),
        {"datetimeEpoch": epoch + 7200},
        {"temp": 1.0},
        None,
        5,
        [hour(epoch)],
    ]
    return [
        None,
        "",
        "null",
        "<html>busy</html>",
        valid_body[:-9],
        f"{valid_body} trailing",
        f"{valid_body},{valid_body}",
        valid_body + "]}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        "{}",
        '{"timezone": "UTC", "days": "none"}',
        '{"timezone": "UTC", "days": [{"hours": {"a": 1}}]}',
        json.dumps(
            {"timezone": "UTC", "days": [{"hours": [hour(epoch)]}, 7]}, indent=2
        ),
        body([], "Nowhere/Town"),
        *(body([hour(epoch)], zone) for zone in (None, "", "+02:00", "utc", 5)),
        body(edge_case_records, "Asia/Kolkata"),
    ]


def _responses(rng: Random) -> list[tuple]:
    ids, rows = count(1), []
    zones = ["America/Los_Angeles", "Europe/Berlin", "Australia/Lord_Howe"]
    for station_id in (1, 2, 3, 4, 5, 7, 8, 77):
        zone = zones[station_id // 3 % 3]
        for requested_date in [
            date(2023, 11, 5),
            date(2024, 3, 10),
            date(2024, 3, 31),
            *dates(day(-3), day(3)),
        ]:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                end_epoch = midnight_epoch(
                    requested_date + timedelta(days=1), zone
                ) + rng.randint(0, 1)
                hours = [
                    hour(
                        epoch,
                        float(epoch // 3600 % 90),
                        **{rng.choice(ELEMENTS): rng.choice([None, 0.05])},
                    )
                    for epoch in range(
                        midnight_epoch(requested_date, zone), end_epoch, 3600
                    )
                ]
                status = rng.choices([200, 429, 500, None], [20, 1, 1, 1])[0]
                fetched_at = datetime(2024, 3, 10, 1) + timedelta(
                    seconds=150 * rng.randrange(700)
                )
                rows.append(
                    response(
                        next(ids),
                        body(hours, zone),
                        station_id,
                        requested_date,
                        status,
                        fetched_at,
                    )
                )
    for offset, text in enumerate(_malformed_bodies(midnight_epoch(day(-40)))):
        rows.append(response(next(ids), text, 10, day(offset - 60)))
    return rows + rng.choices(rows, k=15)


def _next_night_responses() -> list[tuple]:
    requests = [
        (station_id, day(offset))
        for station_id in (1, 2, 3, 4, 77)
        for offset in (-2, 1, 4)
    ]
    return [
        response(
            i,
            body([hour(midnight_epoch(requested_date) + 7200, 30.5 + i)]),
            station_id,
            requested_date,
            503 if i == 7 else 200,
        )
        for i, (station_id, requested_date) in enumerate(requests)
    ]


def _range_responses(rng: Random) -> list[tuple]:
    """Return responses for all date ranges near the window boundaries, some deliberately malformed."""
    boundary_dates = [
        date(2023, 10, 15),
        date(2024, 1, 19),
        date(2024, 1, 21),
        *dates(day(-3), day(3)),
    ]
    ids, rows = count(1), []
    for station_id, *_ in STATIONS:
        for first_date, last_date in combinations_with_replacement(boundary_dates, 2):
            days = [last_date, first_date, first_date, last_date + timedelta(days=1)]
            hours_by_day = (
                [
                    hour(
                        midnight_epoch(date_value) + 21600 * n,
                        rng.choice([None, 0.5, 7.0]),
                    )
                    for n in range(5)
                ]
                for date_value in days
            )
            entries = [
                *({"hours": hours} for hours in hours_by_day),
                {"hours": []},
                None,
            ]
            entries.append(
                json.dumps({"hours": [hour(midnight_epoch(first_date), 99.0)]})
            )
            valid_body = json.dumps({"timezone": "Europe/Berlin", "days": entries})
            text = rng.choices(
                [
                    valid_body,
                    valid_body[:-1],
                    valid_body.replace("Berlin", "Nowhere"),
                    "{}",
                ],
                [9, 1, 1, 1],
            )[0]
            status = rng.choices([200, 500, None], [12, 1, 1])[0]
            rows.append(
                (
                    next(ids),
                    station_id,
                    first_date,
                    last_date,
                    datetime(2024, 4, 15),
                    status,
                    text,
                )
            )
    return rows + rng.choices(rows, k=50)


def build_edge_case_portfolio(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = Random(seed)
    readings = _readings(rng)
    point_days = sorted(
        {row[1:3] for row in readings} | {(100, day(-1)), (200, day(9)), (777, day(0))}
    )
    return {
        "trend_readings": readings,
        "trend_updates": _updates(rng),
        "weather_responses": _responses(rng),
        "weather_stations": STATIONS,
        "points": POINTS,
        "point_daily": [
            (*key, rng.choice([None, 10, 20, 20, 2**40]))
            for key in point_days
            if rng.random() < 0.9
        ],
        "point_metadata": [(point_id, 624, text) for point_id, text in BASES]
        + [(604, 624, "６５"), (604, 624, None), (604, 305, "65"), (996, 624, "65")],
        "degree_day_points": DEGREE_DAY_POINTS + [(604, None), (604, 55), (996, 1)],
        "station_aliases": ALIASES,
        "buildings": BUILDINGS,
        "dim_date": [
            (value,)
            for value in dates(date(2023, 1, 1), date(2024, 6, 1))
            if value != date(2024, 1, 20)
        ],
        "next_night_responses": _next_night_responses(),
        "range_responses": _range_responses(rng),
    }
