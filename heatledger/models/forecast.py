"""Forecast the next day's mean temperature from the preceding days.

All stations share one linear model. It predicts the day-over-day change from the differences between the
previous day's temperature and the trailing 2-, 7- and 30-day means, which captures both short-term momentum
and mean reversion.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    unix_date,
)

from heatledger.functions.clock import clock_hour
from heatledger.schemas import POINT_DAY, Table

MIN_HOURS_PER_DAY = 4

_LOOKBACK_DAYS = {"below_2_days": 2, "below_7_days": 7, "below_30_days": 30}
FEATURES = tuple(_LOOKBACK_DAYS)
FORECAST_MODEL = Table(
    "forecast_model", ", ".join(f"{name} double" for name in FEATURES)
)

# Shrinks the weights towards 0 (a persistence forecast) when there is little training data.
_RIDGE_PENALTY = 10.0


def forecast_days(temps: DataFrame) -> DataFrame:
    """Build features per point and day from earlier days only. Both the day and the previous day must have a mean."""
    distinct_hours = bit_count(bit_or(call_function("shiftleft", lit(1), clock_hour())))
    date_window = Window.partitionBy("point_id").orderBy(unix_date("date_value"))
    trailing_means = {
        days: avg("actual_temp").over(date_window.rangeBetween(-days, -1))
        for days in (1, *_LOOKBACK_DAYS.values())
    }
    return (
        temps.groupBy(*POINT_DAY)
        .agg(avg("temp").alias("actual_temp"), distinct_hours.alias("hours"))
        .filter(col("hours") >= MIN_HOURS_PER_DAY)
        .select(
            *POINT_DAY,
            "actual_temp",
            trailing_means[1].alias("previous_temp"),
            *(
                (trailing_means[days] - trailing_means[1]).alias(name)
                for name, days in _LOOKBACK_DAYS.items()
            ),
        )
        .filter(col("previous_temp").isNotNull())
    )


def train(features_df: DataFrame) -> DataFrame:
    """Fit one row of ridge weights. Spark aggregates the normal equations; the driver solves only that 3x4 system."""
    temp_change = col("actual_temp") - col("previous_temp")
    product_sums = (
        F.sum(col(name) * other)
        for name in FEATURES
        for other in (*map(col, FEATURES), temp_change)
    )
    system = np.array(
        [value or 0.0 for value in features_df.select(*product_sums).first()]
    ).reshape(len(FEATURES), -1)
    weights = np.linalg.solve(
        system[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), system[:, -1]
    )
    # Round off floating-point noise caused by summation order so that predictions are reproducible.
    weight_cols = (
        lit(weight).alias(name)
        for name, weight in zip(FEATURES, weights.round(6).tolist())
    )
    return features_df.sparkSession.range(1, numPartitions=1).select(*weight_cols)


def predict(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Return the actual, previous and predicted temperature for each point and day."""
    weights = model.first()
    predicted = sum(
        (weights[name] * col(name) for name in FEATURES), col("previous_temp")
    )
    return features_df.select(
        *POINT_DAY, "actual_temp", "previous_temp", predicted.alias("predicted_temp")
    )
