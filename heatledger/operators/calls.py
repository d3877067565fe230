"""Select the weather service responses that a run accepts and summarise its call outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from heatledger.codes import STATUS_OK
from heatledger.operators.points import enabled_stations

ACCEPTED = "accepted"
FAILED = "failed"
CUT_OFF = "cut_off"
UNANSWERED = "unanswered"
DEFERRED = "deferred"
STATION_DAY = ("station_id", "request_date")


def call_failed() -> Column:
    """Return a condition that is true if a call's status is null or unsuccessful."""
    return ~col("status").eqNullSafe(STATUS_OK)


def latest_attempts(responses: DataFrame) -> DataFrame:
    """Return the id and status of the latest response per station-day, without reading response bodies."""
    return responses.groupBy(*STATION_DAY).agg(
        F.max("response_id").alias("response_id"),
        max_by("status", "response_id").alias("status"),
    )


def day_outcomes(missing_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each missing day to its latest response and classify its ``outcome``.

    Each station's days are processed oldest first, stopping at the first failed call: earlier days are
    ``accepted``, that day is ``failed`` and later ones are ``cut_off``. A day without any response is
    ``unanswered`` and does not stop processing.
    """
    has_response = col("response_id").isNotNull()
    request_date = col("request_date")
    first_failure = F.min(when(has_response & call_failed(), request_date)).over(
        Window.partitionBy("station_id")
    )
    outcome = (
        when(~has_response, UNANSWERED)
        .when(request_date == first_failure, FAILED)
        .when(request_date > first_failure, CUT_OFF)
        .otherwise(ACCEPTED)
    )
    return (
        missing_days.select("station_id", col("date_value").alias("request_date"))
        .join(latest_attempts(responses), list(STATION_DAY), "left")
        .withColumn("outcome", outcome)
    )


def with_deferrals(outcomes: DataFrame, deferred_requests: DataFrame) -> DataFrame:
    """Mark days that were not requested as ``deferred``, unless an earlier response is accepted."""
    is_deferred = col("waits") & (col("outcome") != ACCEPTED)
    deferred_days = deferred_requests.select(
        *STATION_DAY, lit(True).alias("waits")
    ).distinct()
    joined = outcomes.join(deferred_days, list(STATION_DAY), "left")
    return joined.withColumn(
        "outcome", when(is_deferred, DEFERRED).otherwise(col("outcome"))
    ).drop("waits")


def accepted_responses(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the successful responses whose outcome is ``accepted``."""
    accepted_ids = outcomes.filter(col("outcome") == ACCEPTED).select("response_id")
    return responses.filter(~call_failed()).join(
        accepted_ids, "response_id", "left_semi"
    )


def summarise_calls(stations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate call outcomes per enabled station. ``run_failed`` is true if any station had a failed call."""
    outcome = col("outcome")
    is_failed = outcome == FAILED
    counts = outcomes.groupBy("station_id").agg(
        count("*").alias("missing"),
        count_if(outcome == ACCEPTED).alias("accepted"),
        count_if(outcome.isin(ACCEPTED, FAILED)).alias("calls"),
        F.max(when(is_failed, col("request_date"))).alias("failed_date"),
        F.max(when(is_failed, col("status"))).alias("failed_status"),
    )
    return (
        enabled_stations(stations)
        .select("station_id")
        .join(counts, "station_id", "left")
        .fillna(0, ["missing", "accepted", "calls"])
        .withColumn("run_failed", outcomes.select(count_if(is_failed) > 0).scalar())
    )
