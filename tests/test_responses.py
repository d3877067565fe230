import json
from datetime import date
from random import Random

from heatledger.operators.responses import local_readings, parse_responses, rejects
from heatledger.plans.collection import replay_responses
from heatledger.schemas import READINGS, RESPONSES
from tests.rows import (
    DAY,
    RUN,
    body,
    day,
    make_dataframe,
    hour,
    midnight_epoch,
    point,
    reading,
    response,
    station,
    collect_tuples,
)


def parse_response_rows(spark, *rows):
    return parse_responses(make_dataframe(spark, RESPONSES, rows))


def get_temperature_readings(spark, request_date, timezone, num_hours):
    records = [
        hour(midnight_epoch(request_date, timezone) + 3600 * index, float(index))
        for index in range(num_hours)
    ]
    readings_df = local_readings(
        parse_response_rows(
            spark, response(1, body(records, timezone), on=request_date)
        )
    )
    return collect_tuples(
        readings_df.filter("element = 'temp'"), "date_value", "time_value", "value"
    )


def test_dst_overlap_keeps_first_record_of_repeated_hour(spark):
    rows = get_temperature_readings(spark, date(2023, 11, 5), "America/Los_Angeles", 25)
    assert len(rows) == 24
    assert [row[1:] for row in rows[1:3]] == [("01:00:00", 1.0), ("02:00:00", 3.0)]


def test_dst_gap_is_not_filled(spark):
    rows = get_temperature_readings(spark, date(2024, 3, 31), "Europe/Berlin", 23)
    assert [row[1] for row in rows] == [
        f"{hour_of_day:02d}:00:00" for hour_of_day in range(24) if hour_of_day != 2
    ]


def test_next_day_record_is_assigned_its_local_date(spark):
    assert get_temperature_readings(spark, DAY, "Asia/Kolkata", 25)[-1] == (
        day(1),
        "00:00:00",
        24.0,
    )


def test_deduplication_keeps_first_record_without_filling_nulls(spark):
    parsed_df = parse_response_rows(
        spark, response(1, body([hour(0, None, dew=1.5), hour(0, 9.0)]))
    )
    assert collect_tuples(local_readings(parsed_df), "element", "value") == [
        ("dew", 1.5)
    ]


def test_rejects_report_first_matching_reason(spark):
    # Synthetic responses, deliberately corrupted for this test.
    parsed_df = parse_response_rows(
        spark,
        response(1, body([hour(0)]), status=None),
        response(2, body([hour(0)])[:-1]),
        response(2, body([hour(0)])[:-1]),
        response(3, body([], "Nowhere/Town")),
        response(4, body([hour(0)], "PST")),
        response(
            5, body([hour(0.5, None), hour(0, temp="N/A"), hour(10**17), hour(3600)])
        ),
    )
    assert collect_tuples(
        rejects(parsed_df), "response_id", "position", "element", "reason"
    ) == [
        (1, -1, "", "failed_call"),
        (2, -1, "", "bad_json"),
        (3, -1, "", "no_hours"),
        (4, -1, "", "bad_timezone"),
        (5, 0, "", "no_epoch"),
        (5, 1, "temp", "no_value"),
        (5, 2, "", "no_epoch"),
    ]
    assert local_readings(parsed_df).count() == 11 + 12


def test_body_with_trailing_text_is_rejected_as_bad_json(spark):
    # Synthetic responses, deliberately corrupted for this test. The second body exercises the path for atypical values.
    bodies = (body([hour(0)]), body([hour(0, temp="N/A")]))
    payloads = [
        payload + suffix
        for payload in bodies
        for suffix in (",{}]} junk", ",{}]", ',{"timezone":"UTC"}]}', "]}")
    ]
    parsed_df = parse_response_rows(
        spark,
        *(
            response(response_id, payload)
            for response_id, payload in enumerate(payloads)
        ),
    )
    assert collect_tuples(rejects(parsed_df), "reason") == [("bad_json",)] * len(
        payloads
    )


def test_double_encoded_json_is_not_decoded(spark):
    quoted_entry = body([json.dumps(hour(0)), hour(3600)])
    quoted_hours = body(json.dumps([hour(0)]))
    parsed_df = parse_response_rows(
        spark, response(1, quoted_entry), response(2, quoted_hours)
    )
    assert collect_tuples(rejects(parsed_df), "response_id", "position", "reason") == [
        (1, 0, "no_epoch"),
        (2, -1, "no_hours"),
    ]
    assert (
        collect_tuples(local_readings(parsed_df), "time_value") == [("01:00:00",)] * 12
    )


def test_millisecond_epoch_is_interpreted_as_seconds(spark):
    parsed_df = parse_response_rows(spark, response(1, body([hour(1_712_710_800_000)])))
    days, seconds = divmod(1_712_710_800_000, 86400)
    readings_df = local_readings(parsed_df).selectExpr(
        "unix_date(date_value)", "time_value"
    )
    assert collect_tuples(readings_df) == [(days, f"{seconds // 3600:02d}:00:00")] * 12
    assert rejects(parsed_df).isEmpty()


def decode_with_python(payload):
    """Return the rejection reason for an invalid response body, otherwise each record's (epoch, temperature)."""

    def get_typed_field(obj, key, *allowed_types):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if type(value) in allowed_types else None

    try:
        document = json.loads(payload)
    except ValueError:
        return "bad_json"
    records = get_typed_field(
        (get_typed_field(document, "days", list) or [None])[0], "hours", list
    )
    if not isinstance(document, dict):
        return "bad_json"
    if not records:
        return "no_hours"
    if get_typed_field(document, "timezone", str) != "Europe/Berlin":
        return "bad_timezone"
    return [
        (
            get_typed_field(record, "datetimeEpoch", int),
            get_typed_field(record, "temp", int, float),
        )
        for record in records
    ]


def test_parser_matches_python_reference_on_fuzzed_bodies(spark):
    # Generate synthetic response bodies, then deliberately corrupt them.
    rng, payloads = Random(4), []
    for _ in range(4000):
        records = [
            {"datetimeEpoch": 3600, "temp": -1.5},
            {"temp": rng.choice([7, "N/A", None]), "extra": [1, {}]},
        ]
        payload = body(records, "Europe/Berlin")
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(["", *'{}[],:" 0.-\\\n'])
                + payload[offset + rng.choice([0, 1, 1, 9]) :]
            )
        payloads.append(payload)

    parsed_rows = parse_response_rows(
        spark,
        *(
            response(response_id, payload)
            for response_id, payload in enumerate(payloads)
        ),
    ).collect()
    assert len(parsed_rows) == len(payloads)
    for row in parsed_rows:
        records = [
            (record.datetimeEpoch, record.temp) if record else (None, None)
            for record in row.hours or []
        ]
        assert (row.problem or records) == decode_with_python(
            payloads[row.response_id]
        ), payloads[row.response_id]


def test_replay_writes_only_changes_and_is_idempotent(store_of):
    records = [
        hour(midnight_epoch(DAY) + 3600 * index, value)
        for index, value in enumerate([1.0, 2.0, 0.0004])
    ]
    store = store_of(
        weather_stations=[station(1, "KAAA", enabled=0)],
        points=[point(10, "KAAA-temp")],
        weather_responses=[
            response(1, body([hour(midnight_epoch(DAY), 8.0)])),
            response(2, body(records)),
        ],
        trend_readings=[reading(10, 1.0, text="1 F"), reading(10, 7.0, at="01:00:00")],
    )
    assert collect_tuples(
        replay_responses(store, RUN), "change", "old_value", "new_value"
    ) == [
        ("insert", None, 0.0004),
        ("revise", 7.0, 2.0),
    ]
    assert [row[4] for row in collect_tuples(store.readings, *READINGS.columns)] == [
        "1 F",
        "2.0",
        "0.0004",
    ]
    assert replay_responses(store, RUN).isEmpty()
