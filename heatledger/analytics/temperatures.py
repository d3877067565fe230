"""Metrics derived from a station's temperatures, i.e. the readings of its reference point at the weather site.

Stations can share a reference point, so metrics are computed once per point and then joined to the stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    month,
    percentile_approx,
    sequence,
    try_multiply,
    unix_date,
    year,
)

from heatledger.functions.clock import (
    DAY,
    HOUR,
    clock_hour,
    from_seconds,
    month_start,
    seconds_of_day,
    wall_seconds,
)
from heatledger.functions.degrees import (
    cooling_degrees,
    heating_degrees,
    is_plausible_temperature,
)
from heatledger.operators.blocks import (
    block_window,
    assign_overlapping_blocks,
    is_primary_block,
)
from heatledger.operators.joins import join_lookup, filter_by_points
from heatledger.operators.points import at_weather_site
from heatledger.schemas import POINT_DAY

# How long a temperature reading remains valid after it is taken.
MAX_TEMPERATURE_AGE_SECONDS = 6 * HOUR

DESIGN_QUANTILES = {
    "p004": 0.004,
    "p010": 0.01,
    "p500": 0.5,
    "p990": 0.99,
    "p996": 0.996,
}

# Keeps the rank error of an approximate quantile within 1/4000 of the row count.
_QUANTILE_ACCURACY = 4000


def _select_temperature_values(readings: DataFrame) -> DataFrame:
    non_null_readings = at_weather_site(readings).filter(
        col("numeric_value").isNotNull()
    )
    return non_null_readings.select(
        *POINT_DAY, "time_value", col("numeric_value").alias("temp")
    )


def get_temperatures(
    stations: DataFrame, readings: DataFrame, plausible_only: bool = False
) -> DataFrame:
    """Return the stations' ``temp`` readings by point, date and time."""
    temps = filter_by_points(_select_temperature_values(readings), stations)
    return (
        temps.filter(is_plausible_temperature(col("temp"))) if plausible_only else temps
    )


def get_temperature_series(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the stations' ``temp`` readings as a time series keyed by point and wall-clock ``second``."""
    return get_temperatures(stations, readings).select(
        "point_id", wall_seconds().alias("second"), "temp"
    )


def compute_daily_means(temps: DataFrame) -> DataFrame:
    """Compute the unweighted ``mean_temp`` for each point and date."""
    return temps.groupBy(*POINT_DAY).agg(avg("temp").alias("mean_temp"))


def map_points_to_stations(point_metrics: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace ``point_id`` with the ``station_id`` of every station that uses it as its reference point."""
    dimension_cols = [name for name, dtype in point_metrics.dtypes if dtype != "double"]
    joined = join_lookup(
        point_metrics,
        stations.select("station_id", "point_id"),
        on="point_id",
        by=dimension_cols,
    )
    return joined.select(
        *(
            "station_id" if name == "point_id" else name
            for name in point_metrics.columns
        )
    )


def _with_next_reading(series: DataFrame) -> DataFrame:
    """Add ``next_second`` and ``next_temp``. Both may be null if the gap exceeds ``MAX_TEMPERATURE_AGE_SECONDS``."""
    lead_cols = {
        f"next_{name}": lead(name).over(block_window()) for name in ("second", "temp")
    }
    return (
        assign_overlapping_blocks(series, look_ahead=MAX_TEMPERATURE_AGE_SECONDS)
        .withColumns(lead_cols)
        .filter(is_primary_block())
    )


def interpolate_hours(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Linearly interpolate the temperature at each whole hour between consecutive readings at most six hours apart."""
    start = col("second")
    end = col("next_second")
    temp = col("temp")
    first_hour = floor(start / HOUR) + 1
    last_hour = ceil(end / HOUR) - 1
    hour_start = col("hour") * HOUR
    interpolated = (
        _with_next_reading(get_temperature_series(stations, readings))
        .filter(
            (end - start <= MAX_TEMPERATURE_AGE_SECONDS) & (first_hour <= last_hour)
        )
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .select(
            "point_id",
            from_seconds(hour_start).alias("local_time"),
            (
                temp + (col("next_temp") - temp) * (hour_start - start) / (end - start)
            ).alias("temp"),
            (end - start).alias("gap_seconds"),
        )
    )
    return map_points_to_stations(interpolated, stations)


def time_weighted_degree_days(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute daily degree days, weighting each reading by the time until the next one, capped at six hours."""
    start = col("second")
    end = col("until")
    day = col("day")
    duration = col("held")
    daily_degree_days = (
        _with_next_reading(get_temperature_series(stations, readings))
        .withColumn("until", least("next_second", start + MAX_TEMPERATURE_AGE_SECONDS))
        .withColumn(
            "day", explode(sequence(floor(start / DAY), floor((end - 1) / DAY)))
        )
        .withColumn("held", least(end, (day + 1) * DAY) - greatest(start, day * DAY))
        .groupBy("point_id", date_from_unix_date(day.cast("int")).alias("date_value"))
        .agg(
            F.sum(duration).alias("covered_seconds"),
            (F.sum(duration * heating_degrees(col("temp"))) / F.sum(duration)).alias(
                "hdd"
            ),
            (F.sum(duration * cooling_degrees(col("temp"))) / F.sum(duration)).alias(
                "cdd"
            ),
        )
    )
    return map_points_to_stations(daily_degree_days, stations)


def compute_degree_days_by_base(
    stations: DataFrame, readings: DataFrame, min_base: int = 50, max_base: int = 75
) -> DataFrame:
    """Compute monthly heating and cooling degree days for every integer base temperature in an inclusive range."""
    mean_temp = col("mean_temp")
    base = col("base")
    monthly_degree_days = (
        compute_daily_means(get_temperatures(stations, readings))
        .withColumn("month", month_start())
        .repartition("point_id", "month")
        .withColumn("base", explode(sequence(lit(min_base), lit(max_base))))
        .groupBy("point_id", "month", "base")
        .agg(
            count("*").cast("int").alias("days"),
            F.sum(heating_degrees(mean_temp, base)).alias("hdd"),
            F.sum(cooling_degrees(mean_temp, base)).alias("cdd"),
        )
    )
    return map_points_to_stations(monthly_degree_days, stations)


def bin_hours(
    stations: DataFrame, readings: DataFrame, bin_width: int = 5
) -> DataFrame:
    """Count the hours per year in each temperature bin, using the earliest reading of each hour."""
    year_window = Window.partitionBy("point_id", "year")
    cumulative_share = F.sum("hours").over(year_window.orderBy("bin_low")) / F.sum(
        "hours"
    ).over(year_window)
    bins = (
        get_temperatures(stations, readings)
        .groupBy(*POINT_DAY, clock_hour())
        .agg(min_by("temp", seconds_of_day()).alias("temp"))
        .groupBy(
            "point_id",
            year("date_value").alias("year"),
            try_multiply(floor(col("temp") / bin_width), lit(bin_width)).alias(
                "bin_low"
            ),
        )
        .agg(count("*").alias("hours"))
        .withColumn("share_at_or_below", cumulative_share)
    )
    return map_points_to_stations(bins, stations)


def compute_design_temperatures(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate extreme and median temperatures over the full history using mergeable quantile sketches."""
    approx_quantiles = percentile_approx(
        "temp", list(DESIGN_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = (
        col("estimates")[index].alias(name)
        for index, name in enumerate(DESIGN_QUANTILES)
    )
    point_quantiles = (
        get_temperatures(stations, readings)
        .groupBy("point_id")
        .agg(count("*").alias("readings"), approx_quantiles.alias("estimates"))
        .select("point_id", "readings", *quantile_cols)
    )
    return map_points_to_stations(point_quantiles, stations)


def compute_running_degree_days(degree_days: DataFrame) -> DataFrame:
    """Compute year-to-date, rolling 30-day and prior-year-to-date totals for each point and day."""
    # With this key, the same date a year earlier is exactly 1000 lower and a year spans less than 500, so
    # the range frame from -1500 to -1000 covers exactly the prior year to date.
    date_key = (
        year("date_value") * 1000 + month("date_value") * 32 + dayofmonth("date_value")
    )
    date_key_window = Window.partitionBy("point_id").orderBy(date_key)
    date_window = Window.partitionBy("point_id").orderBy(unix_date("date_value"))
    total = F.sum("degree_days")
    return (
        degree_days.filter(col("degree_days").isNotNull())
        .repartition("point_id")
        .select(
            *POINT_DAY,
            "degree_days",
            total.over(
                Window.partitionBy("point_id", year("date_value")).orderBy("date_value")
            ).alias("year_to_date"),
            total.over(date_window.rangeBetween(-29, 0)).alias("last_30_days"),
            total.over(date_key_window.rangeBetween(-1500, -1000)).alias(
                "prior_year_to_date"
            ),
        )
    )
