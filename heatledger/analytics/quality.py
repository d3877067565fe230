"""Data quality checks for readings: raw value mismatches, out-of-range values, spikes and stuck sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from heatledger.codes import ELEMENT_CLASSES, PLAUSIBLE_RANGES, TEMPERATURE_CLASS
from heatledger.functions.clock import HOUR, from_seconds, format_time, wall_seconds
from heatledger.functions.evaluation import evaluate_once
from heatledger.functions.text import extract_first_number
from heatledger.operators.blocks import (
    block_index,
    assign_overlapping_blocks,
    is_primary_block,
)
from heatledger.operators.joins import join_points
from heatledger.operators.points import at_weather_site
from heatledger.schemas import READINGS

SPIKE_THRESHOLD_DEGREES = 15
SPIKE_WINDOW_SECONDS = 6 * HOUR
MIN_STUCK_READINGS = 6
MIN_STUCK_SECONDS = 3 * HOUR
RAW_VALUE_TOLERANCE = 1e-6

# Compare differences at six-decimal precision, so that 15.000000000000007 does not exceed 15.
_ROUNDING_TOLERANCE = 5e-7


def find_raw_value_mismatches(readings: DataFrame) -> DataFrame:
    """Find readings whose stored numeric value differs from the value parsed from their raw text."""
    parsed = col("parsed_value")
    stored = col("numeric_value")
    finding = (
        when(parsed.isNull() & stored.isNotNull(), "no_number")
        .when(stored.isNull() & parsed.isNotNull(), "lost_value")
        .when(F.abs(parsed - stored) > RAW_VALUE_TOLERANCE, "differs")
    )
    return (
        readings.filter(col("rd_value").isNotNull())
        .select(
            *READINGS.columns,
            evaluate_once(parsed_value=extract_first_number("rd_value")),
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def _in_plausible_range() -> Column:
    cases = " ".join(
        f"WHEN {ELEMENT_CLASSES[element]} THEN numeric_value BETWEEN {low} AND {high}"
        for element, (low, high) in PLAUSIBLE_RANGES.items()
    )
    return expr(f"CASE point_class {cases} END")


def implausible_readings(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Find ``out_of_range`` weather readings and in-range temperatures that form an isolated ``spike``.

    A spike is more than 15 degrees above or below both adjacent readings, each at most six hours away.
    """
    weather_points = points.filter(
        col("point_class").isin(*ELEMENT_CLASSES.values())
    ).select("point_id", "point_class")
    second = col("second")
    value = col("numeric_value")
    in_range = col("in_range")
    candidates = (
        join_points(at_weather_site(readings).filter(value.isNotNull()), weather_points)
        .withColumn("in_range", _in_plausible_range())
        .filter((col("point_class") == TEMPERATURE_CLASS) | ~in_range)
        .select(
            "point_id", "point_class", wall_seconds().alias("second"), value, in_range
        )
    )
    window = Window.partitionBy("point_id", "block", in_range).orderBy(second)
    max_gap = greatest(
        second - lag(second).over(window), lead(second).over(window) - second
    )
    deltas = {
        "over_previous": value - lag(value).over(window),
        "over_next": value - lead(value).over(window),
    }
    deviation = greatest(least(*deltas), -greatest(*deltas))
    has_neighbours = (
        col("over_previous").isNotNull() & col("over_next").isNotNull() & col("close")
    )
    return (
        assign_overlapping_blocks(
            candidates, SPIKE_WINDOW_SECONDS, SPIKE_WINDOW_SECONDS
        )
        .withColumns({"close": max_gap <= SPIKE_WINDOW_SECONDS, **deltas})
        .filter(
            is_primary_block()
            & (
                ~in_range
                | has_neighbours
                & (deviation >= SPIKE_THRESHOLD_DEGREES + _ROUNDING_TOLERANCE)
            )
        )
        .select(
            "point_id",
            from_seconds(second).cast("date").alias("date_value"),
            format_time(from_seconds(second)).alias("time_value"),
            "point_class",
            value,
            when(in_range, "spike").otherwise("out_of_range").alias("finding"),
        )
    )


def _find_runs_per_block(series: DataFrame) -> DataFrame:
    """Find runs of equal values within each block. Single-reading runs are kept only at block boundaries."""
    window = Window.partitionBy("site_id", "point_id", "block").orderBy("second")
    value = col("value")
    is_start = col("opens")
    is_end = col("closes")
    flagged = series.withColumns(
        {
            "row": row_number().over(window),
            "opens": coalesce(value != lag(value).over(window), lit(True)),
            "closes": coalesce(value != lead(value).over(window), lit(True)),
            "ends_block": lead("second").over(window).isNull(),
        }
    )
    run_start_columns = {
        f"first_{name}": when(is_start, col(name)).otherwise(lag(name).over(window))
        for name in ("row", "second")
    }
    return (
        flagged.filter((is_start != is_end) | (col("row") == 1) | col("ends_block"))
        .withColumns(run_start_columns)
        .filter(is_end)
        .select(
            "site_id",
            "point_id",
            "value",
            "first_second",
            col("second").alias("last_second"),
            (col("row") - col("first_row") + 1).alias("readings"),
            (col("first_row") == 1).alias("starts_block"),
            "ends_block",
        )
    )


def find_stuck_runs(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Find runs of constant temperature spanning at least six readings and three hours.

    Runs are detected per block. Only boundary runs (two per week) share a window partition to merge across blocks.
    """
    sensors = points.filter(col("point_class") == TEMPERATURE_CLASS).select("point_id")
    series = (
        join_points(readings, sensors, "left_semi")
        .select(
            "site_id",
            "point_id",
            wall_seconds().alias("second"),
            col("numeric_value").alias("value"),
        )
        .withColumn("block", block_index(col("second")))
    )
    duration = col("last_second") - col("first_second")
    is_stuck = (col("readings") >= MIN_STUCK_READINGS) & (duration >= MIN_STUCK_SECONDS)
    at_boundary = col("starts_block") | col("ends_block")
    merge_window = Window.partitionBy("site_id", "point_id", "inner_run").orderBy(
        "first_second"
    )
    continues_run = col("starts_block") & (
        col("value") == lag("value").over(merge_window)
    )
    return (
        _find_runs_per_block(series)
        .filter(at_boundary | is_stuck)
        .withColumn("inner_run", when(~at_boundary, col("first_second")))
        .withColumn("opens", ~coalesce(continues_run, lit(False)))
        .withColumn("run", count_if("opens").over(merge_window))
        .groupBy("site_id", "point_id", "inner_run", "run")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("readings").alias("readings"),
            F.min("value").alias("stuck_value"),
        )
        .filter(is_stuck)
        .select(
            "site_id",
            "point_id",
            from_seconds("first_second").alias("first_time"),
            from_seconds("last_second").alias("last_time"),
            "readings",
            "stuck_value",
        )
    )
