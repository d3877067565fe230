"""Weather service monitoring: revised values, schema drift, irregular days and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    from_json,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    to_json,
    when,
)

from heatledger.codes import ELEMENTS, EPOCH_FIELD
from heatledger.functions.clock import to_seconds
from heatledger.operators.calls import STATION_DAY, call_failed
from heatledger.operators.ordering import with_preceding_value
from heatledger.operators.responses import (
    RESPONSE_COLUMNS,
    local_records,
    parse_responses,
    record_texts,
    timed_records,
)
from heatledger.sources.workspace import materialize

# Maps the first character of a JSON value to its type. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def find_revisions(responses: DataFrame) -> DataFrame:
    """Find readings that changed since the previous response with readings for the same station-day.

    Response bodies are parsed only for station-days with more than one successful call.
    """
    successful = responses.filter(~call_failed())
    refetched = successful.groupBy(*STATION_DAY).agg(
        (F.min("response_id") < F.max("response_id")).alias("again")
    )
    candidates = successful.join(
        refetched.filter("again"), list(STATION_DAY), "left_semi"
    )
    records = materialize(
        local_records(parse_responses(candidates)).dropna("all", subset=ELEMENTS),
        "records",
    )

    ids = records.select(*RESPONSE_COLUMNS).distinct()
    response_id = col("response_id")
    pairs = with_preceding_value(
        ids, STATION_DAY, response_id, response_id, "previous_response_id"
    ).dropna()

    def select_version(id_column: str, alias: str) -> DataFrame:
        values = struct(*ELEMENTS).alias(alias)
        return records.select(
            response_id.alias(id_column), "date_value", "time_value", values
        ).join(pairs, id_column)

    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in ELEMENTS)
    return (
        select_version("previous_response_id", "old")
        .join(
            select_version("response_id", "new"),
            [*pairs.columns, "date_value", "time_value"],
            "full_outer",
        )
        .selectExpr(
            "*",
            f"stack({len(ELEMENTS)}, {stack_args}) AS (element, old_value, new_value)",
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "response_id",
            "previous_response_id",
            *STATION_DAY,
            "element",
            "date_value",
            "time_value",
            "old_value",
            "new_value",
        )
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile field names and JSON types in the hourly records of valid responses, flagging which are expected."""
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair)
    )
    first_character = substring(coalesce(to_json("value"), lit("null")), 1, 1)
    json_type = coalesce(type_map[first_character], lit("number"))
    return (
        parse_responses(responses, keep=("fetched_at", "body"))
        .filter(col("problem").isNull())
        .select("response_id", "fetched_at", explode(record_texts()).alias("record"))
        .select(
            "*",
            explode(from_json("record", "map<string, variant>")).alias(
                "field", "value"
            ),
        )
        .groupBy("response_id", "fetched_at", "field", json_type.alias("kind"))
        .count()
        .groupBy("field", "kind")
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
        )
        .withColumn(
            "expected",
            (col("kind") == "number") & col("field").isin(EPOCH_FIELD, *ELEMENTS),
        )
    )


def find_irregular_days(responses: DataFrame) -> DataFrame:
    """Find responses that do not consist of 24 distinct hours on the requested date at a constant UTC offset."""
    utc_offset = to_seconds(col("local_time")) - col("epoch")
    metrics = {
        "records": count("*"),
        "dropped": count("*") - count_distinct("local_time"),
        "spilled": count_if(col("local_time").cast("date") != col("request_date")),
        "shift_minutes": (max_by(utc_offset, "epoch") - min_by(utc_offset, "epoch"))
        / 60,
    }
    return (
        timed_records(parse_responses(responses))
        .groupBy(*RESPONSE_COLUMNS, "timezone")
        .agg(*(metric.cast("int").alias(name) for name, metric in metrics.items()))
        .filter("records != 24 OR dropped != 0 OR spilled != 0 OR shift_minutes != 0")
    )


def find_failure_episodes(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive failed calls per station by grouping failures on the next successful call."""
    calls = responses.select(
        *RESPONSE_COLUMNS, "fetched_at", call_failed().alias("failed")
    ).distinct()
    success = when(~col("failed"), struct("response_id", "fetched_at"))
    return (
        with_preceding_value(
            calls, ["station_id"], -col("response_id"), success, "recovery"
        )
        .filter("failed")
        .groupBy("station_id", "recovery")
        .agg(
            F.min("response_id").alias("first_response_id"),
            count("*").alias("calls"),
            count_distinct("request_date").alias("days"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
        .withColumn("recovered_at", col("recovery.fetched_at"))
        .drop("recovery")
    )
