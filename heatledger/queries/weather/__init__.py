"""Station weather queries: records, aggregates, estimates, nearest neighbours and climate zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatledger.analytics import neighbours, temperatures, weather
from heatledger.analytics.call_groups import build_call_groups
from heatledger.models import climate, forecast
from heatledger.operators import gaps
from heatledger.plans.collection import find_gaps
from heatledger.queries.defaults import (
    RUN,
    TRAINING_YEAR,
    after_year,
    in_year,
    new_store,
)
from heatledger.schemas import POINTS, READINGS, STATIONS
from heatledger.settings import RunSettings
from heatledger.sources.store import open_tables
from heatledger.sources.workspace import materialize


def station_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to one row per station and time, with a column per element, and store them by month."""
    store = new_store(spark, data_dir, STATIONS, POINTS, READINGS)
    store.replace_by_month(
        weather.STATION_WEATHER,
        weather.pivot_readings(store.stations, store.points, store.readings),
    )
    store.commit()
    return store.read(weather.STATION_WEATHER)


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily temperature range, rainfall, humidity and mean wind vector."""
    tables = open_tables(spark, data_dir)
    return weather.aggregate_daily_weather(
        tables.stations, tables.points, tables.readings
    )


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing on-the-hour temperatures within short gaps."""
    tables = open_tables(spark, data_dir)
    return temperatures.interpolate_hours(tables.stations, tables.readings)


def temperature_bin_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in each five-degree temperature bin per station and year."""
    tables = open_tables(spark, data_dir)
    return temperatures.bin_hours(tables.stations, tables.readings)


def design_temperatures_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's approximate extreme and median temperatures for HVAC sizing."""
    tables = open_tables(spark, data_dir)
    return temperatures.compute_design_temperatures(tables.stations, tables.readings)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest enabled neighbours within 50 km."""
    return neighbours.nearest_stations(open_tables(spark, data_dir).stations)


def station_call_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components (edges of at most 2 km) that could share one daily API call."""
    return build_call_groups(open_tables(spark, data_dir).stations)


def fill_missing_days_from_neighbours(
    spark: SparkSession, data_dir: str, run: RunSettings = RUN
) -> DataFrame:
    """Impute each missing station-day's mean temperature from nearby stations without calling the API."""
    tables = open_tables(spark, data_dir)
    missing_days = gaps.missing_days(find_gaps(tables, run))
    return neighbours.estimate_missing_days(
        missing_days, tables.stations, tables.readings
    )


def next_day_temperature_forecast(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Train and store a next-day forecast model on data through ``year``, then predict all later days."""
    store = new_store(spark, data_dir, STATIONS, READINGS)
    temps = temperatures.get_temperatures(
        store.stations, store.readings, plausible_only=True
    )
    features = materialize(
        forecast.forecast_days(temps).join(store.stations, "point_id", "left_semi"),
        "forecast-days",
    )
    model = store.replace(
        forecast.FORECAST_MODEL, forecast.train(features.filter(~after_year(year)))
    )
    store.commit()
    return temperatures.map_points_to_stations(
        forecast.predict(features.filter(after_year(year)), model), store.stations
    )


def climate_clusters(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Cluster stations into six climate zones by monthly temperatures in ``year`` and store the centroids."""
    store = new_store(spark, data_dir, STATIONS, READINGS)
    temps = temperatures.get_temperatures(
        store.stations, store.readings.filter(in_year(year)), plausible_only=True
    )
    profiles = temperatures.map_points_to_stations(
        climate.monthly_profiles(temperatures.compute_daily_means(temps)),
        store.stations,
    )
    clustered = climate.cluster_profiles(materialize(profiles, "profiles"))
    store.replace(climate.CLIMATE_CENTRES, climate.cluster_centres(clustered))
    store.commit()
    return clustered.select("station_id", "annual_mean", "cluster", "distance")
