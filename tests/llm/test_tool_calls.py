"""Tests for tool call formatting and validation. All chat turns are synthetic."""

import json
import random

import pytest

from heatledger.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse,
    iter_violations,
)
from heatledger.llm.tool_calls import (
    TOOL_CALLS_SCHEMA,
    topological_sort,
    format_transcripts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.rows import collect_tuples

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "pattern": "^[A-Z]", "maxLength": 8},
        "days": {"type": "integer", "minimum": 1},
        "units": {
            "type": "array",
            "items": {"anyOf": [{"enum": ["C", "F", 1]}, {"type": "null"}]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "any": True}


def calls(turn, *tool_calls, conv=1):
    return conv, turn, "assistant", None, list(tool_calls), None


def call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def result(turn, call_id, text="done", conv=1):
    return conv, turn, "tool", text, None, call_id


def make_message(turn, text, role="user", conv=1):
    return conv, turn, role, text, None, None


def test_results_follow_calls_in_dependency_order_as_canonical_json(spark, as_if_large):
    rows = [
        result(0, "b", "early"),
        make_message(1, "Wetter in Köln?\x1f"),
        calls(
            2,
            call("b", "a"),
            call(
                "a", name="weather", arguments='{ "days": 2.0, "city": "K\\u00f6ln" }'
            ),
        ),
        make_message(3, "Well?"),
        result(4, "a", "late"),
    ]
    transcripts_df = format_transcripts(
        documents(spark, rows * 2, MESSAGES_SCHEMA), TOOLS
    )
    expected_json = (
        r'{"messages":[{"content":"Wetter in Köln?\u001f","role":"user"},'
        r'{"content":null,"role":"assistant","tool_calls":['
        r'{"function":{"arguments":"{\"city\":\"Köln\",\"days\":2}","name":"weather"},"id":"a","type":"function"},'
        r'{"depends_on":["a"],"function":{"arguments":"{}","name":"any"},"id":"b","type":"function"}]},'
        r'{"content":"late","role":"tool","tool_call_id":"a"},{"content":"early","role":"tool","tool_call_id":"b"},'
        r'{"content":"Well?","role":"user"}]}'
    )
    assert collect_tuples(transcripts_df) == [(1, 0, 5, 2, 2, [], True, expected_json)]
    assert (
        "ShuffledHashJoin"
        in transcripts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_reports_all_validation_errors_without_dropping_messages(spark):
    rows = [
        calls(0, call("a", "b"), call("b", "a"), call("c", "nowhere", "f")),
        calls(1, call("d", name="nothing"), call("e", arguments="{"), call("a"), None),
        calls(2, call("f", "d", name="weather", arguments='{"days": 0}')),
        *(result(3, call_id) for call_id in "abcde"),
        result(4, "a", "again"),
        result(5, None),
        result(6, "f", conv=2),
    ]
    first, second = (
        format_transcripts(documents(spark, rows, MESSAGES_SCHEMA), TOOLS)
        .orderBy("conv_id")
        .collect()
    )
    assert list(map(tuple, first.problems)) == [
        (0, "a", "cyclic_dependency"),
        (0, "b", "cyclic_dependency"),
        (0, "c", "later_dependency"),
        (0, "c", "unknown_dependency"),
        (1, None, "missing_call_id"),
        (1, None, "unknown_tool"),
        (1, "a", "repeated_call_id"),
        (1, "d", "unknown_tool"),
        (1, "e", "malformed_arguments"),
        (2, "f", "invalid_arguments: $.city required"),
        (2, "f", "invalid_arguments: $.days minimum"),
        (2, "f", "missing_result"),
        (4, "a", "repeated_result"),
        (5, None, "orphan_result"),
    ]
    assert (first.n_messages, first.n_calls, first.n_linked, first.valid) == (
        10,
        8,
        5,
        False,
    )
    assert list(map(tuple, second.problems)) == [(6, "f", "orphan_result")]


def test_splitting_long_conversation_keeps_results_with_their_calls(spark):
    rows = [
        *(make_message(turn, str(turn)) for turn in range(1, 25)),
        calls(0, call("a")),
        result(29, "a"),
    ]
    parts_df = format_transcripts(
        documents(spark, rows, MESSAGES_SCHEMA), TOOLS, turns_per_part=10
    )
    assert collect_tuples(parts_df, "part", "n_messages", "n_linked", "valid") == [
        (0, 11, 1, True),
        (1, 10, 0, True),
        (2, 5, 0, True),
    ]


def test_skewed_turn_is_not_aggregated_into_one_row(spark):
    rows = [
        *(make_message(0, str(index)) for index in range(100)),
        *[make_message(1, "again")] * 100,
        make_message(2, "end"),
    ]
    transcripts_df = format_transcripts(documents(spark, rows, MESSAGES_SCHEMA), TOOLS)
    assert collect_tuples(transcripts_df, "n_messages") == [(1,)] * 100 + [(2,)]


def test_edge_case_chats_without_tool_calls_round_trip(spark):
    rows = [(1, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, 0, "user", "a"),
        (None, 0, "user", "b"),
        (2, None, "user", "c"),
        (3, 0, "user", "d"),
        (3, 0, "user", "e"),
    ]
    chats_df = with_clashing_columns(
        documents(spark, rows, "conv_id long, turn int, role string, text string"),
        "place",
        "part",
    )
    transcripts = collect_tuples(
        format_transcripts(chats_df, {}), "conv_id", "transcript"
    )
    contents = [
        [message["content"] for message in json.loads(text)["messages"]]
        for _, text in transcripts
    ]
    assert contents[:4] == [["a"], ["b"], list(EDGE_CASE_TEXTS), ["c"]] and sorted(
        contents[4]
    ) == ["d", "e"]
    assert (
        collect_tuples(
            format_transcripts(chats_df.repartition(5), {}), "conv_id", "transcript"
        )
        == transcripts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        format_transcripts(documents(spark, [], MESSAGES_SCHEMA), TOOLS).collect() == []
    )


def test_topological_sort_always_picks_first_ready_call():
    rng = random.Random(0)
    for _ in range(300):
        tool_calls = [
            {"id": i, "depends_on": rng.sample(range(12), rng.randrange(3))}
            for i in range(8)
        ]
        order, dependencies = [], [
            {dep for dep in tool_call["depends_on"] if dep < 8}
            for tool_call in tool_calls
        ]
        while ready := [
            i for i in range(8) if i not in order and dependencies[i] <= set(order)
        ]:
            order.append(ready[0])
        assert topological_sort(tool_calls) == (
            order,
            sorted(set(range(8)) - set(order)),
        )


@pytest.mark.parametrize(
    ("text", "faults"),
    [
        ('{"city": "Oslo", "days": 1e0, "units": ["C", null, 1.0]}', []),
        (
            '{"city": "oslo and more", "days": true}',
            ["$.city pattern", "$.city maxLength", "$.days type"],
        ),
        (
            '{"city": "Oslo", "units": [true, "K"], "x": 1}',
            ["$.units[0] anyOf", "$.units[1] anyOf", "$.x not allowed"],
        ),
        ("[]", ["$ type"]),
    ],
)
def test_schema_violations(text, faults):
    assert list(iter_violations(parse(text), WEATHER_TOOL_SCHEMA)) == faults


@pytest.mark.parametrize(
    "text", ['{"a": 1, "a": 2}', "NaN", "1e999", r'"\ud800"', "{} x"]
)
def test_rejects_values_without_canonical_form(text):
    with pytest.raises(ValueError):
        to_canonical_json(parse(text))


ROUTE_TOOL_SCHEMA = {
    "$defs": {
        "stop": {
            "properties": {
                "at": {
                    "prefixItems": [{"maximum": 90}, {"maximum": 180}],
                    "items": False,
                },
                "next": {"$ref": "#/$defs/stop"},
            },
            "minProperties": 1,
        }
    },
    "properties": {
        "start": {"allOf": [{"$ref": "#/$defs/stop"}, {"required": ["at"]}]},
        "fare": {"multipleOf": 0.01, "not": {"const": 0}},
        "seats": {"oneOf": [{"type": "integer"}, {"minimum": 10}]},
        "tags": {"uniqueItems": True},
    },
}


@pytest.mark.parametrize(
    ("text", "faults"),
    [
        (
            '{"start": {"at": [1, 170], "next": {"at": []}}, "fare": 19.99, "seats": 2, "tags": [1, true]}',
            [],
        ),
        (
            '{"start": {"at": [91, 91, 0]}}',
            ["$.start.at[0] maximum", "$.start.at[2] not allowed"],
        ),
        (
            '{"start": {"next": {"next": {}}}}',
            ["$.start.next.next minProperties", "$.start.at required"],
        ),
        ('{"fare": 0.005, "seats": 12}', ["$.fare multipleOf", "$.seats oneOf"]),
        ('{"tags": [1, 1.0]}', ["$.tags uniqueItems"]),
        ('{"fare": 0.0, "seats": 2.5}', ["$.fare not", "$.seats oneOf"]),
    ],
)
def test_schema_references_and_composition(text, faults):
    check_schema(ROUTE_TOOL_SCHEMA)
    assert list(iter_violations(parse(text), ROUTE_TOOL_SCHEMA)) == faults


@pytest.mark.parametrize(
    ("inner", "reason"),
    [
        ({"oneOf": [{"if": {}}]}, "keywords: if"),
        ({"type": "str"}, "types: str"),
        ({"pattern": "("}, "pattern"),
        ({"items": [{}]}, "no schema"),
        ({"$ref": "#/$defs/absent"}, "at nothing"),
        ({"$ref": "https://example.org/schema"}, "no pointer"),
    ],
)
def test_rejects_invalid_or_unsupported_schema(inner, reason):
    with pytest.raises(ValueError, match=reason):
        check_schema({"properties": {"a": inner}})
