"""Pivots, aggregates and completeness checks across a station's twelve weather elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    cos,
    count_if,
    expr,
    lit,
    radians,
    sin,
    try_divide,
    when,
)

from heatledger.codes import ELEMENTS
from heatledger.functions.clock import clock_hour
from heatledger.operators.gaps import filter_to_lookback_window
from heatledger.operators.joins import join_points
from heatledger.operators.points import (
    at_weather_site,
    element_points,
    enabled_stations,
)
from heatledger.schemas import POINT_DAY, Table
from heatledger.settings import RunSettings

STATION_WEATHER = Table(
    "station_weather",
    f"station_id bigint, date_value date, time_value string, {', '.join(f'{name} double' for name in ELEMENTS)}",
    key=("station_id", "date_value", "time_value"),
)

SLOTS_PER_DAY = 24 * len(ELEMENTS)

# Spark sizes tasks by compressed bytes, but a reading of a dozen bytes can expand to hundreds in memory.
_READINGS_PER_TASK = 500_000


def _get_element_points(stations: DataFrame, points: DataFrame) -> DataFrame:
    """Return the ``point_id`` for each station and ``element``, where one exists."""
    return (
        stations.select("station_id", "link")
        .join(element_points(points), "link")
        .drop("link")
    )


def _element_value_sql(element: str) -> str:
    return f"if(element = '{element}', numeric_value, NULL)"


def pivot_readings(
    stations: DataFrame, points: DataFrame, readings: DataFrame
) -> DataFrame:
    """Pivot to one column per element, with a row for each station and time at which any element has a reading."""
    pivot_cols = (
        expr(f"max({_element_value_sql(name)}) AS {name}") for name in ELEMENTS
    )
    elements = _get_element_points(stations, points)
    weather = at_weather_site(readings)
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        weather.count() // _READINGS_PER_TASK + 1,
    )
    partitioned = join_points(weather, elements).repartition(
        num_partitions, "station_id", "date_value"
    )
    return partitioned.groupBy(*STATION_WEATHER.key).agg(*pivot_cols)


def aggregate_daily_weather(
    stations: DataFrame, points: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute daily temperature statistics, total precipitation, mean humidity and vector-averaged wind.

    Only wind speed and direction need pairing by timestamp; the rest is pre-aggregated by day before the shuffle.
    """
    partial_aggs = {
        "temp": ("min", "max", "sum", "count"),
        "precip": ("sum",),
        "humidity": ("sum", "count"),
        "windspeed": ("max",),
        "winddir": ("max",),
    }
    elements = _get_element_points(stations, points)
    wind_time = when(col("element").isin("windspeed", "winddir"), col("time_value"))
    speed = col("windspeed_max")
    direction = radians("winddir_max")
    return (
        join_points(at_weather_site(readings), elements)
        .groupBy("station_id", "date_value", wind_time)
        .agg(
            *(
                expr(f"{func}({_element_value_sql(name)}) AS {name}_{func}")
                for name in partial_aggs
                for func in partial_aggs[name]
            )
        )
        .groupBy("station_id", "date_value")
        .agg(
            F.min("temp_min").alias("temp_min"),
            F.max("temp_max").alias("temp_max"),
            try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("temp_mean"),
            F.sum("precip_sum").alias("precip_total"),
            try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
                "humidity_mean"
            ),
            avg(speed * sin(direction)).alias("wind_east"),
            avg(speed * cos(direction)).alias("wind_north"),
        )
    )


def find_incomplete_days(
    stations: DataFrame, points: DataFrame, readings: DataFrame, run: RunSettings
) -> DataFrame:
    """Find days that pass gap detection but are missing a value for at least one element and clock hour."""
    hour_bit = when(
        col("numeric_value").isNotNull(),
        call_function("shiftleft", lit(1), clock_hour()),
    )
    point_days = (
        filter_to_lookback_window(at_weather_site(readings), run)
        .groupBy(*POINT_DAY)
        .agg(bit_count(bit_or(hour_bit.otherwise(0))).alias("hours"))
    )
    enabled = enabled_stations(stations)
    elements = _get_element_points(enabled, points)
    station_points = elements.unionByName(
        enabled.select("station_id", "point_id"), allowMissingColumns=True
    )

    is_reference = col("element").isNull()
    hours = when(is_reference, 0).otherwise(col("hours"))
    return (
        point_days.join(station_points, "point_id")
        .groupBy("station_id", "date_value")
        .agg(
            bool_or(is_reference).alias("present"),
            F.sum(hours).cast("int").alias("filled_slots"),
            count_if(hours > 0).cast("int").alias("elements_present"),
            F.max(when(col("element") == "temp", hours).otherwise(0)).alias(
                "temp_hours"
            ),
        )
        .filter(col("present") & (col("filled_slots") < SLOTS_PER_DAY))
        .drop("present")
    )
