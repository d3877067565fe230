"""Queries that relate building energy use to weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from heatledger.analytics import energy
from heatledger.models import baselines, hourly_load
from heatledger.models.robust import fit_robust
from heatledger.queries.defaults import (
    LOAD_TRAINING_ENDS,
    TRAINING_YEAR,
    after_year,
    in_year,
    new_store,
)
from heatledger.sources.store import open_tables
from heatledger.sources.workspace import materialize


def meter_readings_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each meter reading to the latest outdoor temperature as of its timestamp."""
    tables = open_tables(spark, data_dir)
    return energy.meter_readings_with_temperature(
        tables.points, tables.aliases, tables.stations, tables.readings
    )


def onsite_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias of on-site temperature sensors relative to each building's weather station."""
    tables = open_tables(spark, data_dir)
    return energy.compute_sensor_bias(
        tables.points, tables.aliases, tables.stations, tables.readings
    )


def building_energy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's daily energy use with its station's mean temperature and degree days."""
    tables = open_tables(spark, data_dir)
    return energy.building_days(
        tables.buildings,
        tables.points,
        tables.aliases,
        tables.stations,
        tables.readings,
    )


def monthly_energy_and_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy use and heating and cooling demand by building, site and portfolio."""
    return energy.build_monthly_report(
        building_energy_days(spark, data_dir), open_tables(spark, data_dir).buildings
    )


def energy_degree_day_fit(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Fit each building's degree-day baseline on one year, and store the baselines."""
    store = new_store(spark, data_dir)
    days = building_energy_days(spark, data_dir).filter(in_year(year))
    stored_baselines = store.replace(baselines.BASELINES, baselines.fit(days))
    store.commit()
    return stored_baselines


def weather_adjusted_savings(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Apply one year's stored baselines to later weather, to separate real savings from the effect of a mild season."""
    scoring_days = building_energy_days(spark, data_dir).filter(after_year(year))
    return baselines.monthly_savings(
        scoring_days, energy_degree_day_fit(spark, data_dir, year)
    )


def balance_point_search(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Find the heating and cooling base temperatures that best fit each building's energy use."""
    days = (
        building_energy_days(spark, data_dir)
        .filter(in_year(year))
        .select("building_id", "energy", "mean_temp")
    )
    return baselines.fit_balance_points(materialize(days, "building-days"))


def robust_energy_fit(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Fit degree-day baselines that are robust to outliers in the meter readings."""
    return fit_robust(building_energy_days(spark, data_dir).filter(in_year(year)))


def best_station_for_building(
    spark: SparkSession, data_dir: str, year: int = TRAINING_YEAR
) -> DataFrame:
    """Rank each building's assigned station and its neighbours by how well they explain the building's energy use."""
    tables = open_tables(spark, data_dir)
    readings = tables.readings.filter(in_year(year))
    daily_energy = energy.aggregate_daily_energy(
        tables.buildings, tables.points, readings
    )
    candidates = energy.get_candidate_stations(tables.aliases, tables.stations)
    return baselines.rank_stations(
        energy.with_weather(daily_energy, candidates, tables.stations, readings)
    )


def hourly_load_model(
    spark: SparkSession, data_dir: str, training_ends: date = LOAD_TRAINING_ENDS
) -> DataFrame:
    """Train and store an hourly model per interval meter, and predict hourly load from ``training_ends`` onward."""
    store = new_store(spark, data_dir)
    is_holdout = col("date_value") >= training_ends
    meter_hours = materialize(
        hourly_load.aggregate_meter_hours(
            meter_readings_with_temperature(spark, data_dir)
        ),
        "hours",
    )
    models = store.replace(
        hourly_load.LOAD_MODELS, hourly_load.train(meter_hours.filter(~is_holdout))
    )
    store.commit()
    return hourly_load.predict(meter_hours.filter(is_holdout), models)
