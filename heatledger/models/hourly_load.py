"""Model the hourly energy use of interval meters from time of week and outdoor temperature.

Each meter has an intercept (``level``) for every weekday and weekend hour (``slot``), plus one heating and one
cooling slope. The slopes are fitted to within-slot variation so that temperature effects are not confounded
with daily occupancy patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from heatledger.functions.clock import DAY, HOUR, clock_hour, from_seconds
from heatledger.functions.degrees import (
    cooling_degrees,
    heating_degrees,
    is_plausible_temperature,
)
from heatledger.schemas import POINT_DAY, Table

LOAD_MODELS = Table(
    "load_models",
    "point_id bigint, slot int, level double, heating_slope double, cooling_slope double, baseline_energy double",
    key=("point_id", "slot"),
)

MIN_HOURS_PER_DAY = 20
MIN_TRAINING_HOURS = 168

_SLOTS = 48
_SATURDAY = 5

# Ridge penalty per training hour, in squared degrees. It keeps the slope of a rarely observed term near 0.
_RIDGE_PENALTY = 1.0


def aggregate_meter_hours(meter_readings: DataFrame) -> DataFrame:
    """Aggregate energy and temperature per meter and clock hour, keeping days that have both for nearly all hours."""
    temp, hour = col("temp"), col("hour")
    return (
        meter_readings.filter(
            col("energy").isNotNull() & is_plausible_temperature(temp)
        )
        .repartition(*POINT_DAY)
        .groupBy(*POINT_DAY, clock_hour().alias("hour"))
        .agg(F.sum("energy").alias("actual_energy"), avg(temp).alias("temp"))
        .withColumn("hours", count("*").over(Window.partitionBy(*POINT_DAY)))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .select(
            *POINT_DAY,
            from_seconds(
                unix_date("date_value").cast("bigint") * DAY + hour * HOUR
            ).alias("hour_start"),
            when(weekday("date_value") >= _SATURDAY, hour + 24)
            .otherwise(hour)
            .alias("slot"),
            temp,
            heating_degrees(temp).alias("heating"),
            cooling_degrees(temp).alias("cooling"),
            "actual_energy",
        )
    )


def train(hourly_df: DataFrame) -> DataFrame:
    """Fit each meter with enough training hours, returning one row per slot. Unseen slots use the meter's mean level."""
    covariance_pairs = {
        "hh": ("heating", "heating"),
        "cc": ("cooling", "cooling"),
        "hc": ("heating", "cooling"),
        "he": ("heating", "actual_energy"),
        "ce": ("cooling", "actual_energy"),
    }
    mean_cols = ("actual_energy", "heating", "cooling")
    slot_stats = hourly_df.groupBy("point_id", "slot").agg(
        count("*").alias("hours"),
        *(avg(name).alias(name) for name in mean_cols),
        *(covar_pop(*pair).alias(name) for name, pair in covariance_pairs.items()),
    )
    meter_stats = slot_stats.groupBy("point_id").agg(
        F.sum("hours").alias("hours"),
        map_from_entries(collect_list(struct("slot", struct(*mean_cols)))).alias(
            "slot_means"
        ),
        *(
            (F.sum(col("hours") * col(name)) / F.sum("hours")).alias(name)
            for name in (*mean_cols, *covariance_pairs)
        ),
    )

    hh = col("hh") + _RIDGE_PENALTY
    cc = col("cc") + _RIDGE_PENALTY
    hc = col("hc")
    he = col("he")
    ce = col("ce")
    determinant = hh * cc - hc * hc
    heating_slope = (he * cc - hc * ce) / determinant
    cooling_slope = (ce * hh - hc * he) / determinant
    slot_mean = coalesce(col("slot_means")[col("slot")], struct(*mean_cols))
    level = (
        slot_mean["actual_energy"]
        - heating_slope * slot_mean["heating"]
        - cooling_slope * slot_mean["cooling"]
    )
    coefficients = {
        "level": level,
        "heating_slope": heating_slope,
        "cooling_slope": cooling_slope,
    }
    # Round off floating-point noise caused by summation order so that predictions are reproducible.
    rounded_cols = (
        F.round(value, 6).alias(name) for name, value in coefficients.items()
    )
    return (
        meter_stats.filter(col("hours") >= MIN_TRAINING_HOURS)
        .withColumn("slot", explode(sequence(lit(0), lit(_SLOTS - 1))))
        .select(
            "point_id",
            "slot",
            *rounded_cols,
            col("actual_energy").alias("baseline_energy"),
        )
    )


def predict(hourly_df: DataFrame, models: DataFrame) -> DataFrame:
    """Predict hourly energy for meters that have a model, including each meter's mean as a baseline."""
    predicted = expr("level + heating_slope * heating + cooling_slope * cooling").alias(
        "predicted_energy"
    )
    joined = hourly_df.join(models, list(LOAD_MODELS.key))
    return joined.select(
        "point_id", "hour_start", "temp", "actual_energy", "baseline_energy", predicted
    )
