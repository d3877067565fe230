"""Detect days without readings and build the service requests to backfill them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from heatledger.codes import REQUEST_ELEMENTS, REQUEST_INCLUDE
from heatledger.functions.clock import timestamp_literal
from heatledger.functions.day_set import DayBitmap
from heatledger.functions.evaluation import evaluate_once
from heatledger.functions.text import format_decimal
from heatledger.operators.joins import fits_broadcast
from heatledger.operators.ordering import with_preceding_total
from heatledger.operators.points import at_weather_site, enabled_stations
from heatledger.settings import RunSettings
from heatledger.sources.workspace import materialize


def filter_to_lookback_window(df: DataFrame, run: RunSettings) -> DataFrame:
    """Return the rows whose date falls within the run's lookback window."""
    return df.filter(col("date_value").between(run.first_date, run.last_date))


def window_dates(calendar: DataFrame, run: RunSettings) -> list[date]:
    """Collect the sorted calendar dates in the lookback window. The window length bounds the result size."""
    return sorted(
        day
        for (day,) in filter_to_lookback_window(calendar, run)
        .select("date_value")
        .collect()
    )


def with_missing_dates(
    df: DataFrame, calendar: DataFrame, readings: DataFrame, run: RunSettings
) -> DataFrame:
    """Add a sorted ``missing_dates`` array covering the lookback window for each row's ``point_id``.

    A day counts as present if the point has any reading for it at the weather site, even one with a null
    value. Every day is missing for a null ``point_id``.
    """
    dates = window_dates(calendar, run)
    bitmap = DayBitmap(dates)
    # Estimate the broadcast size per row as the point id plus one bit per day.
    can_broadcast = fits_broadcast(df, df.count() * (24 + len(dates) // 8))
    recent_readings = filter_to_lookback_window(at_weather_site(readings), run)
    if can_broadcast:
        recent_readings = recent_readings.join(
            broadcast(df.select("point_id")), "point_id", "left_semi"
        )
    present_days = recent_readings.groupBy("point_id").agg(bitmap.seen().alias("seen"))
    # Materializing a large lookup lets AQE split partitions skewed by a shared or null point id.
    lookup = (
        broadcast(present_days)
        if can_broadcast
        else materialize(present_days, "present-days")
    )
    return df.join(lookup, "point_id", "left").select(
        *df.columns, evaluate_once(missing_dates=bitmap.absent("seen"))
    )


def station_gaps(
    stations: DataFrame, calendar: DataFrame, readings: DataFrame, run: RunSettings
) -> DataFrame:
    """Return the enabled stations, each with the ``missing_dates`` of its reference point."""
    return with_missing_dates(enabled_stations(stations), calendar, readings, run)


def missing_days(gaps: DataFrame) -> DataFrame:
    """Explode gaps into one row per station and missing date."""
    return gaps.select(
        "station_id", "point_id", explode("missing_dates").alias("date_value")
    )


def _date_ranges(dates: Column) -> Column:
    """Collapse a sorted date array into maximal contiguous ranges: ``first_date``, ``last_date`` and ``days``."""
    start_dates = F.filter(
        dates, lambda day, index: ~get(dates, index - 1).eqNullSafe(date_sub(day, 1))
    )
    end_dates = F.filter(
        dates, lambda day, index: ~get(dates, index + 1).eqNullSafe(date_add(day, 1))
    )

    def build_range(start: Column, end: Column) -> Column:
        num_days = datediff(end, start) + 1
        return struct(
            start.alias("first_date"), end.alias("last_date"), num_days.alias("days")
        )

    return zip_with(start_dates, end_dates, build_range)


def outages(gaps: DataFrame, run: RunSettings) -> DataFrame:
    """Return each station's missing date ranges. A range that reaches the end of the window is ``ongoing``."""
    ranges = gaps.select("station_id", inline(_date_ranges(col("missing_dates"))))
    return ranges.withColumn("ongoing", col("last_date") == run.last_date)


def _request_fields(*date_cols: str) -> list[Column]:
    """Build the request columns. ``path`` holds the location and one or two dates, or null without coordinates."""
    location = concat(
        format_decimal(col("latitude")), lit(","), format_decimal(col("longitude"))
    )
    path = concat(
        location, *(concat(lit("/"), col(name).cast("string")) for name in date_cols)
    )
    return [
        path.alias("path"),
        lit(REQUEST_INCLUDE).alias("include"),
        lit(REQUEST_ELEMENTS).alias("elements"),
    ]


def range_requests(members: DataFrame) -> DataFrame:
    """Build one request per date range missing from any group member, for the station whose id is the ``group_id``."""
    days = members.select("group_id", explode("missing_dates").alias("day"))
    gaps = days.groupBy(col("group_id").alias("station_id")).agg(
        sort_array(collect_set("day")).alias("dates")
    )
    ranges = gaps.join(members, "station_id").select(
        "*", inline(_date_ranges(col("dates")))
    )
    return ranges.select(
        "station_id",
        "first_date",
        "last_date",
        *_request_fields("first_date", "last_date"),
    )


def build_daily_requests(gaps: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Build one service request per missing day. ``turn`` numbers a station's requests from 0, oldest day first.

    The path is null for a station without coordinates. ``keep`` lists columns of ``gaps`` to pass through.
    """
    days = gaps.select("*", posexplode("missing_dates").alias("turn", "request_date"))
    return days.select(
        "station_id", "request_date", *_request_fields("request_date"), "turn", *keep
    )


def plan_requests(gaps: DataFrame, calls_per_run: int) -> DataFrame:
    """Build all requests, numbered from 1 by station and date and batched into runs of ``calls_per_run``."""
    gaps_with_counts = gaps.withColumn("calls", size("missing_dates"))
    offsets = with_preceding_total(
        gaps_with_counts, "station_id", "calls", "station_offset"
    )
    call_index = col("station_offset") + col("turn")
    return (
        build_daily_requests(offsets, keep=("station_offset",))
        .withColumn("call_number", call_index + 1)
        .withColumn("run_number", floor(call_index / calls_per_run) + 1)
        .drop("turn", "station_offset")
    )


def apply_call_quota(
    requests: DataFrame, responses: DataFrame, max_calls: int
) -> DataFrame:
    """Return all requests, flagging those beyond the ``max_calls`` quota as ``deferred``.

    Stations are scheduled round-robin, oldest dates first, so that one backlog cannot starve the others. The first
    round prioritises the stations that have waited longest for a response. With more stations than calls, each is
    therefore served eventually, even if others fail or never fill their gaps.
    """
    last_served = responses.groupBy("station_id").agg(
        F.max("response_id").alias("served")
    )
    sort_key = expr(
        "struct(turn, if(turn = 0, served, NULL) AS served, request_date, station_id)"
    )
    queued = requests.join(last_served, "station_id", "left").withColumns(
        {"place": sort_key, "calls": lit(1)}
    )
    ranked = with_preceding_total(queued, "place", "calls", "ahead")
    return ranked.select(
        *requests.columns, (col("ahead") >= max_calls).alias("deferred")
    )


def update_last_run(
    stations: DataFrame, missing: DataFrame, run: RunSettings
) -> DataFrame:
    """Return all stations, setting ``last_run`` to the run time and ``stamped`` to true for those with missing days."""
    to_update = missing.select("station_id").distinct().withColumn("stamped", lit(True))
    needs_update = col("stamped").isNotNull()
    last_run = when(needs_update, timestamp_literal(run.as_of)).otherwise(
        col("last_run")
    )
    return stations.join(to_update, "station_id", "left").withColumns(
        {"last_run": last_run, "stamped": needs_update}
    )
