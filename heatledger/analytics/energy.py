"""Join building meter and sensor readings with weather station data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, last, median, min_by, sqrt

from heatledger.analytics.neighbours import nearest_stations
from heatledger.analytics.temperatures import (
    MAX_TEMPERATURE_AGE_SECONDS,
    compute_daily_means,
    get_temperature_series,
    get_temperatures,
)
from heatledger.codes import ALIAS_TYPE, METER_CLASS, TEMPERATURE_CLASS
from heatledger.functions.clock import (
    clock_hour,
    from_seconds,
    month_start,
    wall_seconds,
)
from heatledger.functions.degrees import cooling_degrees, heating_degrees
from heatledger.operators.blocks import block_index, assign_overlapping_blocks
from heatledger.operators.joins import (
    join_points,
    join_lookup,
    filter_by_points,
    salted_join,
)
from heatledger.schemas import POINT_DAY, READING_KEY
from heatledger.sources.workspace import materialize


def get_building_stations(aliases: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each building's lowest known ``station_id`` and that station's ``source_point_id``."""
    return (
        join_lookup(
            aliases,
            stations.select("station_id", "point_id"),
            on="station_id",
            by=["building_id"],
        )
        .groupBy("building_id")
        .agg(
            F.min("station_id").alias("station_id"),
            min_by("point_id", "station_id").alias("source_point_id"),
        )
    )


def get_candidate_stations(aliases: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each building's ``assigned`` station and that station's nearest neighbours."""
    self_pairs = stations.selectExpr("station_id", "station_id AS neighbour_id")
    candidates = (
        nearest_stations(stations)
        .select("station_id", "neighbour_id")
        .union(self_pairs)
        .join(
            stations.selectExpr("station_id AS neighbour_id", "point_id"),
            "neighbour_id",
        )
    )
    joined = salted_join(
        get_building_stations(aliases, stations),
        candidates,
        on=["station_id"],
        by=["building_id"],
    )
    return joined.selectExpr(
        "building_id",
        "neighbour_id AS station_id",
        "neighbour_id = station_id AS assigned",
        "point_id AS source_point_id",
    )


def _select_meters(points: DataFrame) -> DataFrame:
    return points.filter(col("point_class") == METER_CLASS).select(
        "point_id", "building_id"
    )


def _select_source_points(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr("source_point_id AS point_id")


def _get_temperatures_as_of(lookup_keys: DataFrame, series: DataFrame) -> DataFrame:
    """As-of join each distinct ``(point_id, second)`` to its latest temperature, dropping stale matches."""
    temps = assign_overlapping_blocks(
        series, look_back=MAX_TEMPERATURE_AGE_SECONDS
    ).withColumn("temp_second", col("second"))
    probes = lookup_keys.withColumn("block", block_index(col("second")))
    as_of_window = (
        Window.partitionBy("point_id", "block")
        .orderBy("second", "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        temps.unionByName(probes, allowMissingColumns=True)
        .withColumn("is_probe", col("temp").isNull())
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(as_of_window)
                for name in ("temp", "temp_second")
            }
        )
        .filter(
            col("is_probe")
            & (col("second") - col("temp_second") <= MAX_TEMPERATURE_AGE_SECONDS)
        )
        .select(
            "point_id", "second", from_seconds("temp_second").alias("temp_time"), "temp"
        )
    )


def meter_readings_with_temperature(
    points: DataFrame, aliases: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Enrich each meter reading with the latest temperature at its building's station, up to six hours old.

    The as-of lookup runs once per station and distinct timestamp, regardless of how many meters report at that time.
    """
    meters = materialize(
        _select_meters(points).join(
            get_building_stations(aliases, stations), "building_id", "left"
        ),
        "meters",
    )
    values = readings.select(*READING_KEY, col("numeric_value").alias("energy"))
    meter_readings = join_points(values, meters).withColumn("second", wall_seconds())
    lookup_keys = (
        meter_readings.selectExpr("source_point_id AS point_id", "second")
        .dropna()
        .distinct()
    )
    latest_temps = _get_temperatures_as_of(
        lookup_keys, get_temperature_series(_select_source_points(meters), readings)
    )
    return meter_readings.join(
        latest_temps.withColumnRenamed("point_id", "source_point_id"),
        ["source_point_id", "second"],
        "left",
    ).select(*READING_KEY, "building_id", "energy", "station_id", "temp_time", "temp")


def compute_sensor_bias(
    points: DataFrame, aliases: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute bias, RMSE and median difference between each building's outdoor sensor and its station.

    Only clock hours with data from both are compared. The exact median buffers one value per hour of sensor
    history, regardless of the sampling rate.
    """
    sensor_points = points.filter(
        (col("point_class") == TEMPERATURE_CLASS)
        & ~col("point_type").eqNullSafe(ALIAS_TYPE)
    )
    assignments = sensor_points.select("point_id", "building_id").join(
        get_building_stations(aliases, stations), "building_id"
    )
    sensors = materialize(assignments, "sensors")
    hour = clock_hour().alias("hour")
    hourly_sensor_temps = (
        filter_by_points(readings.filter(col("numeric_value").isNotNull()), sensors)
        .groupBy(*POINT_DAY, hour)
        .agg(avg("numeric_value").alias("sensor_temp"))
    )
    hourly_station_temps = (
        get_temperatures(_select_source_points(sensors), readings)
        .groupBy(col("point_id").alias("source_point_id"), "date_value", hour)
        .agg(avg("temp").alias("station_temp"))
    )
    difference = col("sensor_temp") - col("station_temp")
    return (
        hourly_sensor_temps.join(sensors, "point_id")
        .join(hourly_station_temps, ["source_point_id", "date_value", "hour"])
        .groupBy("point_id", "building_id", "station_id")
        .agg(
            count("*").alias("hours"),
            avg(difference).alias("bias"),
            sqrt(avg(difference * difference)).alias("rmse"),
            median(difference).alias("median_difference"),
        )
    )


def aggregate_daily_energy(
    buildings: DataFrame, points: DataFrame, readings: DataFrame
) -> DataFrame:
    """Sum ``energy`` across all meters for each known building and date."""
    meters = _select_meters(points)
    return (
        filter_by_points(readings.filter(col("numeric_value").isNotNull()), meters)
        .groupBy(*POINT_DAY)
        .agg(F.sum("numeric_value").alias("energy"))
        .join(meters.join(buildings, "building_id", "left_semi"), "point_id")
        .groupBy("building_id", "date_value")
        .agg(F.sum("energy").alias("energy"))
    )


def with_weather(
    energy: DataFrame, assignments: DataFrame, stations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Join daily energy with the mean temperature and degree days of each station assigned to the building.

    Implausible temperatures are excluded, and days with no plausible temperature are dropped.
    """
    daily_means = compute_daily_means(
        get_temperatures(stations, readings, plausible_only=True)
    )
    mean_temp = col("mean_temp")
    return (
        energy.join(assignments, "building_id")
        .join(
            daily_means.withColumnRenamed("point_id", "source_point_id"),
            ["source_point_id", "date_value"],
        )
        .withColumns(
            {"hdd": heating_degrees(mean_temp), "cdd": cooling_degrees(mean_temp)}
        )
    )


def building_days(
    buildings: DataFrame,
    points: DataFrame,
    aliases: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Return each building's daily energy and assigned station's weather, used as input to the baseline models."""
    energy = aggregate_daily_energy(buildings, points, readings)
    daily_usage = with_weather(
        energy, get_building_stations(aliases, stations), stations, readings
    )
    return daily_usage.select(
        "building_id", "date_value", "station_id", "energy", "mean_temp", "hdd", "cdd"
    )


def build_monthly_report(daily_usage: DataFrame, buildings: DataFrame) -> DataFrame:
    """Roll up monthly energy and mean degree days to the ``building``, ``site`` (-1 if unknown) and ``all`` levels."""
    levels = "stack(3, 'building', building_id, 'site', coalesce(site_id, -1), 'all', 0L) AS (level, subject_id)"
    return (
        daily_usage.groupBy("building_id", month_start().alias("month"))
        .agg(
            count("*").alias("days"),
            *(F.sum(name).alias(name) for name in ("energy", "hdd", "cdd")),
        )
        .join(buildings.select("building_id", "site_id"), "building_id")
        .selectExpr("*", levels)
        .groupBy("level", "subject_id", "month")
        .agg(
            F.sum("days").alias("building_days"),
            count("*").alias("buildings"),
            F.sum("energy").alias("energy"),
            (F.sum("hdd") / F.sum("days")).alias("mean_hdd"),
            (F.sum("cdd") / F.sum("days")).alias("mean_cdd"),
        )
    )
