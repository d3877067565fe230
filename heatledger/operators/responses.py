"""Parse the weather service's JSON responses into readings in station-local time."""

from __future__ import annotations

import zoneinfo
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    get_json_object,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    sha2,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from heatledger.codes import ELEMENTS, EPOCH_FIELD, WEATHER_SITE
from heatledger.functions.clock import local_time, format_time
from heatledger.functions.evaluation import evaluate_once
from heatledger.functions.text import format_decimal
from heatledger.operators.calls import call_failed
from heatledger.operators.points import element_points
from heatledger.schemas import POINT_DAY

RESPONSE_COLUMNS = ("response_id", "station_id", "request_date")

_RECORD_SCHEMA = f"struct<{EPOCH_FIELD}: bigint, {', '.join(f'{name}: double' for name in ELEMENTS)}>"
_BODY_SCHEMA = (
    f"struct<timezone: string, days: array<struct<hours: array<{_RECORD_SCHEMA}>>>>"
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

# Range of epoch seconds that a Spark timestamp (64-bit microseconds) can represent in every time zone.
_STORABLE_EPOCHS = (-9_223_371_000_000, 9_223_371_000_000)


@cache
def _zone_names() -> str:
    names = zoneinfo.available_timezones()
    if not names:
        raise RuntimeError(
            "no IANA time zone database found; install the tzdata package"
        )
    return ", ".join(f"'{name}'" for name in sorted(names))


def _object_texts(json_path: str) -> Column:
    """Extract each item of an array in ``body`` as JSON text, or null if the item is not an object.

    As text, a string containing an object is indistinguishable from an object, so item types are read from a
    variant. The variant cannot supply the text itself because it serialises 1.0 as 1.
    """
    texts = from_json(get_json_object("body", json_path), "array<string>")
    variants = try_variant_get(try_parse_json("body"), json_path, "array<variant>")
    return zip_with(
        texts,
        variants,
        lambda text, variant: when(to_json(variant).startswith("{"), text),
    )


def record_texts() -> Column:
    """Extract the JSON text of each hourly record for the first day in ``body``."""
    return _object_texts("$.days[0].hours")


def _body_checksum() -> Column:
    return sha2("body", 256)


def _body_with_checksum() -> Column:
    """Wrap the body of a successful call and a checksum sentinel in a two-item JSON array.

    Spark's JSON parsers stop after the first value. Finding the sentinel as the second item proves that the body has
    no trailing content. The sentinel is the body's own digest, so a body cannot spoof it.
    """
    wrapped = concat(
        lit("["), "body", lit(',{"timezone":"'), _body_checksum(), lit('"}]')
    )
    return when(~call_failed() & col("body").rlike(r"\A\s*\{"), wrapped)


def _is_object() -> Column:
    return (
        try_variant_get(
            try_parse_json(_body_with_checksum()), "$[1].timezone", "string"
        )
        == _body_checksum()
    )


def _with_decoded_body(responses: DataFrame) -> DataFrame:
    """Add ``is_object``, ``timezone`` and the first day's typed ``hours``.

    Nearly all bodies match the declared schema and are parsed once. The rest fall back to per-record
    parsing, so that one value of the wrong type does not invalidate the others.
    """
    parsed = from_json(
        concat(lit('{"bodies":'), _body_with_checksum(), lit("}")),
        f"bodies array<{_BODY_SCHEMA}>, mismatch string",
        _STRICT_JSON,
    )
    is_valid = col("typed.mismatch").isNull()
    body = get("typed.bodies", 0)
    sentinel = get("typed.bodies", 1)
    fallback_records = transform(
        record_texts(), lambda text: from_json(text, _RECORD_SCHEMA, _STRICT_JSON)
    )
    return responses.select("*", evaluate_once(typed=parsed)).select(
        *responses.columns,
        evaluate_once(
            is_object=when(is_valid, sentinel["timezone"] == _body_checksum())
            .otherwise(_is_object())
            .eqNullSafe(True),
            timezone=when(is_valid, body["timezone"]).otherwise(
                get_json_object("body", "$.timezone")
            ),
            hours=when(is_valid, get(body["days"], 0)["hours"]).otherwise(
                fallback_records
            ),
        ),
    )


def split_range_responses(range_responses: DataFrame) -> DataFrame:
    """Split each date-range response into single-day responses, one per entry in its ``days`` array.

    ``response_id`` becomes a struct of the original ``id``, the zero-based entry index ``day`` and the range's
    ``last_date``. ``request_date`` is the range's first date. A response without entries is kept intact as day -1.
    """
    zone_json = to_json(
        struct(
            coalesce(get_json_object("body", "$.timezone"), lit("")).alias("timezone")
        )
    )
    prefix = concat(regexp_replace(zone_json, r"\}\z", ""), lit(',"days":['))
    with_entries = range_responses.select(
        "*", evaluate_once(entries=when(_is_object(), _object_texts("$.days")))
    )
    # Keep only the JSON prefix, since exploding would copy a long body once per day.
    with_prefix = with_entries.withColumn(
        "body", when(array_size("entries") > 0, prefix).otherwise(col("body"))
    )
    return with_prefix.select(
        "*", posexplode_outer("entries").alias("day", "entry")
    ).selectExpr(
        "struct(response_id AS id, coalesce(day, -1) AS day, last_date) AS response_id",
        "station_id",
        "first_date AS request_date",
        "status",
        "nvl2(day, concat(body, coalesce(entry, 'null'), ']}'), body) AS body",
    )


def parse_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each response into ``timezone`` and ``hours``, or report the ``problem`` that makes it unusable.

    Rows are deduplicated by ``response_id``. ``keep`` lists additional input columns to pass through.
    """
    is_valid_timezone = expr(
        f"timezone IN ({_zone_names()}) AND try_make_timestamp(2000, 1, 1, 0, 0, 0, timezone) IS NOT NULL"
    )
    problem = (
        when(call_failed(), "failed_call")
        .when(~col("is_object"), "bad_json")
        .when(coalesce(array_size("hours"), lit(0)) == 0, "no_hours")
        .when(~is_valid_timezone, "bad_timezone")
    )
    deduplicated = responses.dropDuplicates(["response_id"])
    return (
        _with_decoded_body(deduplicated)
        .select(*RESPONSE_COLUMNS, *keep, "timezone", "hours", problem.alias("problem"))
        .withColumn("hours", when(col("problem").isNull(), col("hours")))
    )


def hourly_records(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one row per hourly record. Values that are not JSON numbers are null."""
    return parsed.select(
        "*", posexplode("hours").alias("position", "record")
    ).selectExpr(
        "response_id",
        "position",
        "station_id",
        "request_date",
        "timezone",
        f"record.{EPOCH_FIELD} AS epoch",
        *(f"record.{name} AS {name}" for name in ELEMENTS),
    )


def timed_records(parsed: DataFrame) -> DataFrame:
    """Return the hourly records with a valid epoch, adding ``local_time`` in the response's time zone."""
    records = hourly_records(parsed).filter(col("epoch").between(*_STORABLE_EPOCHS))
    return records.withColumn("local_time", local_time("epoch", col("timezone")))


def local_records(parsed: DataFrame) -> DataFrame:
    """Return one record per response and local time, keeping the first when an hour repeats at the end of DST."""
    occurrence = row_number().over(
        Window.partitionBy("response_id", "local_time").orderBy("position")
    )
    return (
        timed_records(parsed)
        .withColumn("occurrence", occurrence)
        .filter(col("occurrence") == 1)
        .select(
            *RESPONSE_COLUMNS,
            col("local_time").cast("date").alias("date_value"),
            format_time(col("local_time")).alias("time_value"),
            *ELEMENTS,
        )
    )


def _unpivot_elements(records: DataFrame, value_col: str) -> DataFrame:
    """Unpivot the twelve element columns into ``element`` and ``value_col``, dropping null values."""
    id_cols = [column for column in records.columns if column not in ELEMENTS]
    return records.unpivot(id_cols, list(ELEMENTS), "element", value_col).filter(
        col(value_col).isNotNull()
    )


def local_readings(parsed: DataFrame) -> DataFrame:
    """Return one row per response, local time and ``element`` with a non-null ``value``."""
    readings = _unpivot_elements(local_records(parsed), "value")
    return readings.select(
        *RESPONSE_COLUMNS, "element", "date_value", "time_value", "value"
    )


def deduplicate_readings(
    records: DataFrame, key_col: str, precedence: tuple[str, ...] = ()
) -> DataFrame:
    """Keep the highest-precedence non-null ``value`` per ``key_col``, local time and element.

    Records are ranked by the ``precedence`` columns and then by ``response_id``, all of which stay in the output.
    Deduplicating before unpivoting the elements shuffles twelve times fewer rows.
    """
    return _unpivot_selected_values(
        _select_by_precedence(
            records, (key_col, "date_value", "time_value"), precedence
        )
    )


def _select_by_precedence(
    records: DataFrame, key_cols: tuple[str, ...], precedence: tuple[str, ...]
) -> DataFrame:
    order_by = ", ".join((*precedence, "response_id"))
    candidates = (
        f"if({name} IS NULL, NULL, struct({order_by}, {name} AS value))"
        for name in ELEMENTS
    )
    return records.groupBy(*key_cols).agg(
        *(
            expr(f"max({candidate}) AS {name}")
            for candidate, name in zip(candidates, ELEMENTS)
        )
    )


def _unpivot_selected_values(selected: DataFrame) -> DataFrame:
    key_col, *other_cols = (name for name in selected.columns if name not in ELEMENTS)
    return _unpivot_elements(selected, "winner").select(
        key_col, "element", *other_cols, "winner.*"
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return every response, record and measurement that cannot be stored, with its rejection ``reason``.

    Response-level rejects have position -1, and only measurement-level rejects specify an element.
    """
    has_valid_epoch = col(f"record.{EPOCH_FIELD}").between(*_STORABLE_EPOCHS)
    null_checks = ", ".join(
        f"if(record.{name} IS NULL, '{name}', NULL)" for name in ELEMENTS
    )
    missing_elements = expr(f"split(nullif(concat_ws(',', {null_checks}), ''), ',')")
    return parsed.select(
        "*", posexplode_outer("hours").alias("position", "record")
    ).select(
        "response_id",
        coalesce("position", lit(-1)).alias("position"),
        explode(
            when(has_valid_epoch, missing_elements).otherwise(array(lit("")))
        ).alias("element"),
        "station_id",
        "request_date",
        coalesce(
            "problem", when(has_valid_epoch, "no_value").otherwise("no_epoch")
        ).alias("reason"),
    )


def _with_links(records: DataFrame, stations: DataFrame) -> DataFrame:
    return records.join(stations.select("station_id", "link"), "station_id")


def _weather_site() -> Column:
    return lit(WEATHER_SITE).cast("bigint").alias("site_id")


def as_readings(values: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map each response ``value`` for a weather point and time to the trend table schema."""
    return values.select(
        _weather_site(),
        *POINT_DAY,
        "time_value",
        format_decimal(col("value")).alias("rd_value"),
        col("value").alias("numeric_value"),
        col("response_id").alias("origin_id"),
        *keep,
    )


def point_readings(
    records: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    precedence: tuple[str, ...] = (),
) -> DataFrame:
    """Build trend table rows for the stations' weather points, deduplicated as in :func:`deduplicate_readings`.

    Stations that share a link are deduplicated together. Elements without a point are dropped. Point ids are
    joined to each record before unpivoting, so that individual readings are never shuffled.
    """
    point_ids = array(
        *(F.min(when(col("element") == name, col("point_id"))) for name in ELEMENTS)
    )
    points_by_link = (
        element_points(points).groupBy("link").agg(point_ids.alias("point_ids"))
    )
    joined = records.join(
        stations.select("station_id", "link").join(points_by_link, "link"), "station_id"
    )
    selected = _select_by_precedence(
        joined, ("link", "date_value", "time_value", "point_ids"), precedence
    )
    # Storing each day contiguously lets later aggregations reduce it to one row before their shuffle.
    by_day = selected.repartition("link", "date_value").sortWithinPartitions(
        "link", "date_value", "time_value"
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {index}" for index, name in enumerate(ELEMENTS)
    )
    point_id = expr(f"point_ids[CASE element {when_clauses} END]")
    return as_readings(
        _unpivot_selected_values(by_day)
        .withColumn("point_id", point_id)
        .dropna(subset="point_id")
    )


def point_days(records: DataFrame, stations: DataFrame, points: DataFrame) -> DataFrame:
    """Return the (site, point, date) keys that :func:`point_readings` can produce, without reading any values."""
    link_days = _with_links(records, stations).select("link", "date_value").distinct()
    return link_days.join(element_points(points), "link").select(
        _weather_site(), *POINT_DAY
    )
