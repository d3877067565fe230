"""Sessionize each point's readings by arrival time to track when it is reporting and when it is inactive.

Spark's built-in session windows require a watermark, which would drop late rows, and process each point in
a single task. Instead, arrivals are pre-aggregated into time buckets, which are merged with stored sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.clock import seconds_between, to_seconds
from heatledger.schemas import SESSIONS
from heatledger.sources.store import Store
from heatledger.sources.workspace import materialize
from heatledger.streaming.runner import start_job

SESSION_GAP = timedelta(hours=2)


def arrival_spans(arrivals: DataFrame) -> DataFrame:
    """Aggregate arrivals into one interval per point and time bucket.

    Buckets are ``SESSION_GAP`` wide, so a point's arrivals within a bucket always belong to the same session.
    """
    time_bucket = floor(to_seconds(col("received_at")) / SESSION_GAP.total_seconds())
    return (
        arrivals.groupBy("point_id", time_bucket.alias("slot"))
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("updates"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each point's intervals into sessions where they overlap or are at most ``SESSION_GAP`` apart."""
    point_window = Window.partitionBy("point_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        point_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = make_dt_interval(secs=lit(int(SESSION_GAP.total_seconds())))
    is_session_start = coalesce(
        col("started_at") > max_previous_end + max_gap, lit(True)
    )
    return (
        spans.withColumn("opens_session", is_session_start)
        .withColumn("session", count_if("opens_session").over(point_window))
        .groupBy("point_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("updates").alias("updates"),
        )
        .withColumn(
            "silent_seconds",
            seconds_between(col("ended_at"), lead("started_at").over(point_window)),
        )
        .drop("session")
    )


def _extend_sessions(store: Store, arrivals: DataFrame) -> None:
    """Merge a batch into the stored sessions that it can affect, and write only those that change."""
    spans = materialize(arrival_spans(arrivals), "arrival-spans")
    starts = spans.groupBy("point_id").agg(F.min("started_at").alias("first_arrival"))
    # A session is unaffected if the next session started before the point's earliest new arrival.
    is_unaffected = seconds_between(col("ended_at"), col("first_arrival")) > col(
        "silent_seconds"
    )
    stored = (
        store.read(SESSIONS)
        .join(starts, "point_id")
        .filter(~is_unaffected.eqNullSafe(True))
        .drop("first_arrival")
    )
    merged = merge_spans(stored.drop("silent_seconds").unionByName(spans))
    changelog = merged.withColumn("change", lit(1)).unionByName(
        stored.withColumn("change", lit(-1))
    )
    net_changes = (
        changelog.groupBy(*SESSIONS.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    net_changes = materialize(net_changes, "session-changes")
    store.rewrite(
        SESSIONS, net_changes.filter("change > 0").drop("change"), units=net_changes
    )


def start_reporting_sessions(
    store: Store, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each point's sessions, including open ones. A late row may merge two sessions."""
    arrivals = (
        updates.filter(col("point_id").isNotNull())
        .select("update_id", "point_id", "received_at")
        .dropDuplicates(["update_id"])
    )
    return start_job(store, "reporting_sessions", arrivals, _extend_sessions, every)
