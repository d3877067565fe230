"""Format chat logs with tool calls as canonical JSON transcripts.

Logs list tool results in arrival order, so results may be late, early or duplicated. Calls and results are hash-joined
on conversation and call id, and each result is placed directly after the message that made the call. A call may depend
on calls in the same message or in earlier ones. Topologically sorting the calls within each message therefore orders
the whole conversation, and no task needs to load all of it.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    nvl2,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from heatledger.llm.json_values import (
    Schema,
    to_canonical_json,
    check_schema,
    parse,
    iter_violations,
)
from heatledger.operators.joins import join_lookup
from heatledger.sources.workspace import materialize, materialize_lookup

TOOL_CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
MESSAGES_PER_TURN = 64

_VALIDATED_CALL_TYPE = pa.struct(
    dict.fromkeys(("id", "name", "arguments"), pa.string())
    | dict.fromkeys(("depends_on", "problems"), pa.list_(pa.string()))
)
_CALL_KEY = ["conv_id", "call_id"]


def format_transcripts(
    messages: DataFrame, tool_schemas: Mapping[str, Schema], turns_per_part: int = 1000
) -> DataFrame:
    """Link, order, validate and serialise conversations, reporting problems without dropping invalid messages.

    Duplicate rows are removed, and distinct messages within a turn are ordered by hash. A message with a null
    conversation id or turn cannot be ordered and becomes a separate transcript. The same applies if its turn has more
    than ``MESSAGES_PER_TURN`` messages, which suggests a placeholder turn number. A null role or text is serialised as
    null. Other columns are ignored.

    Args:
        messages: ``conv_id``, ``turn``, ``role`` and ``text``; optionally ``tool_calls`` of type ``TOOL_CALLS_SCHEMA``,
            with arguments as JSON strings, and the ``tool_call_id`` that a message with role ``tool`` responds to.
        tool_schemas: The JSON Schema of each tool's arguments, keyed by tool name.
        turns_per_part: Conversations are split into parts spanning this many turn numbers to bound the row size.
            A result is always in the same part as its call.

    Returns:
        ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``n_linked`` (calls with a result), ``problems`` (sorted
        structs of ``turn``, ``call_id`` and ``problem``), ``valid`` (no problems found) and ``transcript``.
    """
    messages = _normalise_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    has_calls = size("tool_calls") > 0
    call_messages = materialize(
        messages.filter(has_calls).withColumn(
            "tool_calls", _validate_calls(tool_schemas)
        ),
        "calling",
    )
    calls = call_messages.select(
        "conv_id", "place", posexplode("tool_calls").alias("rank", "call")
    ).select(
        "conv_id",
        col("place").withField("rank", col("rank") + 1).alias("place"),
        col("call.id").alias("call_id"),
        "call.depends_on",
        "call.problems",
    )
    results = messages.filter(is_result)

    # Find the first call and result per id. Materializing leaves one row per hot key and lets a skewed join be split.
    occurrences = calls.selectExpr(*_CALL_KEY, "place AS called").unionByName(
        results.selectExpr(*_CALL_KEY, "place AS answered"), allowMissingColumns=True
    )
    first_seen = occurrences.groupBy(*_CALL_KEY).agg(
        F.min("called").alias("called"), F.min("answered").alias("answered")
    )
    first_seen = materialize(first_seen, "call-ids").hint("shuffle_hash")

    is_linked = col("called").isNotNull() & (col("answered") == col("place"))
    result_messages = results.join(first_seen, _CALL_KEY, "left").withColumns(
        {
            "place": when(is_linked, col("called")).otherwise(col("place")),
            "problem": when(col("called").isNull(), "orphan_result").when(
                ~is_linked, "repeated_result"
            ),
        }
    )
    link_problem = (
        when(col("call_id").isNull(), "missing_call_id")
        .when(col("called") != col("place"), "repeated_call_id")
        .when(col("answered").isNull(), "missing_result")
    )
    call_problems = calls.join(first_seen, _CALL_KEY, "left").select(
        *_CALL_KEY,
        "place",
        explode(array_compact(array_append("problems", link_problem))).alias("problem"),
    )
    dependencies = calls.select(
        "conv_id",
        "place",
        col("call_id").alias("own_id"),
        explode("depends_on").alias("call_id"),
    )
    dependency_problems = (
        dependencies.join(first_seen, _CALL_KEY, "left")
        .filter("called IS NULL OR (called.turn, called.tie) > (place.turn, place.tie)")
        .withColumn(
            "problem",
            nvl2("called", lit("later_dependency"), lit("unknown_dependency")),
        )
        .selectExpr("conv_id", "own_id AS call_id", "place", "problem")
    )

    all_messages = _union(
        messages.filter(~is_result & ~has_calls).drop("tool_calls"),
        call_messages,
        result_messages.drop("tool_calls"),
    )
    all_messages = all_messages.withColumn(
        "message", struct("place", "role", "text", "call_id", "tool_calls")
    )
    events = _flag_orphan_messages(
        _union(all_messages, call_problems, dependency_problems), messages
    )
    return _assemble_transcripts(events, turns_per_part)


def _union(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Normalise column types and add the sort key ``place``: turn, tie-breaker hash and rank 0. Calls rank from 1."""
    is_result = col("role").eqNullSafe("tool")
    calls, call_id = (
        col(name) if name in messages.columns else lit(None)
        for name in ("tool_calls", "tool_call_id")
    )
    normalised = messages.select(
        "conv_id",
        col("turn").cast("long"),
        *(make_valid_utf8(name).alias(name) for name in ("role", "text")),
        coalesce(
            when(~is_result, calls.cast(TOOL_CALLS_SCHEMA)),
            array().cast(TOOL_CALLS_SCHEMA),
        ).alias("tool_calls"),
        when(is_result, call_id.cast("string")).alias("call_id"),
    )
    tie_breaker = xxhash64(
        isnull("role"), "role", isnull("text"), "text", "tool_calls", "call_id"
    )
    return normalised.withColumn(
        "place", struct("turn", tie_breaker.alias("tie"), lit(0).alias("rank"))
    ).drop("turn")


def topological_sort(calls: Sequence[Mapping[str, Any]]) -> tuple[list[int], list[int]]:
    """Sort one message's calls in dependency order with Kahn's algorithm, breaking ties by input order.

    Returns the sorted call indices, and the indices of calls that are in or downstream of a cycle.
    """
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {index_by_id[dep_id] for dep_id in call["depends_on"] if dep_id in index_by_id}
        for call in calls
    ]
    dependants = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep_index in deps:
            dependants[dep_index].append(index)
    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependants[order[-1]]:
            pending_deps[index].remove(order[-1])
            if not pending_deps[index]:
                heapq.heappush(ready, index)
    return order, [index for index, deps in enumerate(pending_deps) if deps]


def _validate_call(
    call: Mapping[str, Any], tool_schemas: Mapping[str, Schema]
) -> dict[str, Any]:
    """Return the call with canonical arguments and its validation problems. Malformed JSON is left unchanged."""
    name = call.get("name")
    arguments = call.get("arguments") or "{}"
    problems = [] if name in tool_schemas else ["unknown_tool"]
    try:
        parsed = parse(arguments)
        arguments = to_canonical_json(parsed)
        problems += [
            f"invalid_arguments: {violation}"
            for violation in iter_violations(parsed, tool_schemas.get(name, True))
        ]
    except (ValueError, RecursionError):
        problems.append("malformed_arguments")
    depends_on = sorted(set(call.get("depends_on") or ()) - {None})
    return {
        "id": call.get("id"),
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
        "problems": problems,
    }


def _validate_calls(tool_schemas: Mapping[str, Schema]) -> Column:
    tool_schemas = parse(json.dumps(dict(tool_schemas)))
    for schema in tool_schemas.values():
        check_schema(schema)

    def validate_and_sort(
        raw_calls: list[dict[str, Any] | None],
    ) -> list[dict[str, Any]]:
        calls = [_validate_call(call or {}, tool_schemas) for call in raw_calls]
        order, cyclic = topological_sort(calls)
        for index in cyclic:
            calls[index]["problems"].append("cyclic_dependency")
        return [calls[index] for index in order + cyclic]

    @arrow_udf(TOOL_CALLS_SCHEMA.removesuffix(">>") + ", problems array<string>>>")
    def validate_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [validate_and_sort(raw_calls) for raw_calls in batch.to_pylist()],
            pa.list_(_VALIDATED_CALL_TYPE),
        )

    return validate_batch("tool_calls")


def _to_json_dict(message: Mapping[str, Any]) -> dict[str, Any]:
    calls = [
        {
            "id": call["id"],
            "type": "function",
            "function": {"name": call["name"], "arguments": call["arguments"]},
        }
        | ({"depends_on": call["depends_on"]} if call["depends_on"] else {})
        for call in message["tool_calls"] or ()
    ]
    fields = {"role": message["role"], "content": message["text"]}
    if message["role"] == "tool":
        return fields | {"tool_call_id": message["call_id"]}
    return fields | {"tool_calls": calls} if calls else fields


def _flag_orphan_messages(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``stray``, a grouping key that isolates messages that cannot be ordered in a conversation; otherwise null."""
    turn_key = xxhash64("conv_id", "place.turn")
    turn_sizes = messages.groupBy(turn_key.alias("slot")).agg(
        count_distinct("place.tie").alias("crowd")
    )
    oversized_turns = materialize_lookup(
        turn_sizes.filter(col("crowd") > MESSAGES_PER_TURN), "crowded-turns"
    )
    is_orphan = (
        col("conv_id").isNull() | col("place.turn").isNull() | col("crowd").isNotNull()
    )
    joined = join_lookup(
        events.withColumn("slot", turn_key),
        oversized_turns,
        on="slot",
        by=["place"],
        how="left",
    )
    return joined.withColumn("stray", when(is_orphan, col("place").dropFields("rank")))


def _assemble_transcripts(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Aggregate events, each holding a ``message``, a ``problem`` or both, into one row per conversation part."""

    @arrow_udf("string")
    def serialise(parts: pa.Array) -> pa.Array:
        return pa.array(
            [
                to_canonical_json({"messages": list(map(_to_json_dict, part.as_py()))})
                for part in parts
            ],
            pa.string(),
        )

    problem = when(
        col("problem").isNotNull(), struct("place.turn", "call_id", "problem")
    )
    parts = events.groupBy(
        "conv_id",
        floor(col("place.turn") / turns_per_part).alias("part"),
        "stray",
    ).agg(
        sort_array(collect_set("message")).alias("messages"),
        sort_array(collect_set(problem)).alias("problems"),
    )
    return parts.select(
        "conv_id",
        "part",
        size("messages").cast("long").alias("n_messages"),
        size(flatten(array_compact("messages.tool_calls")))
        .cast("long")
        .alias("n_calls"),
        size(array_remove("messages.place.rank", 0)).cast("long").alias("n_linked"),
        "problems",
        (size("problems") == 0).alias("valid"),
        serialise("messages").alias("transcript"),
    )
