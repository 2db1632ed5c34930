"""Tests for tool call formatting. All chat turns, tools and results are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from matchmart.llm.json_schema import violations
from matchmart.llm.tool_calls import format_chats, build_transcripts
from tests.llm.support import with_clashing_columns
from tests.support import make_df, values

MESSAGES_SCHEMA = """conv_id long, turn long, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"""
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, None]},
        "stops": {
            "type": ["array", "null"],
            "items": {"required": ["at"], "type": "object"},
        },
    },
}
ARGUMENT_CASES = {
    '{"city": "Oslo", "days": 7.0, "unit": null, "stops": null}': [],
    '{"days": 0, "unit": "1"}': ["enum:$.unit", "minimum:$.days", "required:$.city"],
    '{"city": 5, "days": 7.5}': ["maximum:$.days", "type:$.city", "type:$.days"],
    '{"city": "O", "days": "3", "x": 1}': [
        "minLength:$.city",
        "type:$.days",
        "unexpected:$.x",
    ],
    '{"city": "Oslo", "stops": [{"at": 1}, {}, 2]}': [
        "required:$.stops[1].at",
        "type:$.stops[2]",
    ],
    '{"city": "Llanfairpwll"}': ["maxLength:$.city"],
    "[true]": ["type:$"],
}


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id, text):
    return conv_id, turn, "tool", text, None, call_id


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("weather", json.dumps(TOOL_SCHEMA)),
        ("any", None),
        ("any", None),
        (None, "{}"),
    ]
    return make_df(spark, "name string, parameters string", rows)


@pytest.fixture(scope="module")
def formatted(spark, tools):
    rows = [
        (1, 0, "user", 'Is it "warm"?\n', None, None),
        make_tool_call_message(
            1,
            1,
            ("c", "any", '["${b}", "${a}"]'),
            ("b", "any", '{"z": 1.50, "a": {"y": "${a}", "x": null}}'),
            ("a", "weather", '{ "days" : 2,\n"city": "Bod\\u00f8" }'),
            ("d", "any", "{}"),
        ),
        *(
            result(1, turn, call_id, call_id.upper())
            for turn, call_id in enumerate("dcba", 2)
        ),
        make_tool_call_message(
            2,
            0,
            ("a", "any", '"${b}"'),
            ("b", "any", '"${a}"'),
            ("c", "any", '"${later}"'),
        ),
        make_tool_call_message(
            2,
            1,
            ("later", "nope", "{oops"),
            ("c", "any", '"${a}"'),
            (None, "weather", "{}"),
        ),
        *(result(2, 2, call_id, "ok") for call_id in ("a", "b", "c")),
        result(2, 3, "a", "again"),
        result(2, 4, "d", "stray"),
        result(2, 5, None, None),
        make_tool_call_message(None, None, ("a", "any", "1")),
        result(None, None, "a", "x" * 100_000),
        (3, 0, None, None, [], None),
    ]
    messages_df = with_clashing_columns(
        spark.createDataFrame(rows * 2, MESSAGES_SCHEMA)
    )
    return spark.createDataFrame(format_chats(messages_df, tools).toArrow())


def test_validates_nested_arguments_against_schema(spark):
    df = make_df(spark, "text string", [(text,) for text in ARGUMENT_CASES])
    violations_col = violations(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(TOOL_SCHEMA)))
    )
    assert (
        dict(df.select("text", F.sort_array(violations_col)).collect())
        == ARGUMENT_CASES
    )


def test_orders_calls_by_dependency_and_emits_canonical_json(formatted):
    calls = [
        {"id": "a", "name": "weather", "arguments": {"city": "Bodø", "days": 2}},
        {"id": "d", "name": "any", "arguments": {}},
        {
            "id": "b",
            "name": "any",
            "arguments": {"z": 1.5, "a": {"y": "${a}", "x": None}},
        },
        {"id": "c", "name": "any", "arguments": ["${b}", "${a}"]},
    ]
    chat = [{"role": "user", "content": 'Is it "warm"?\n'}]
    chat += [{"role": "assistant", "tool_calls": calls}]
    chat += [
        {
            "role": "tool",
            "tool_call_id": c["id"],
            "name": c["name"],
            "content": c["id"].upper(),
        }
        for c in calls
    ]
    expected_json = json.dumps(
        chat, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert values(build_transcripts(formatted).filter("conv_id = 1")) == [
        (1, 0, True, expected_json)
    ]


def test_reports_all_validation_errors_without_dropping_messages(formatted):
    turn_1_errors = [
        "c duplicate_id",
        "later invalid_json",
        "later missing_result",
        "later unknown_tool",
    ]
    assert values(
        formatted.filter("conv_id = 2"), "turn", "n_calls", "problems", "valid"
    ) == [
        (0, 3, ["a cycle", "b cycle", "c unmet_reference:later"], False),
        (1, 3, [*turn_1_errors, "missing_id", "required:$.city"], False),
        (3, 0, ["a duplicate_result"], False),
        (4, 0, ["d orphan_result"], False),
        (5, 0, ["orphan_result"], False),
    ]


def test_null_keys_and_fields_are_valid(formatted):
    ((is_valid, json_text),) = values(
        formatted.filter("conv_id IS NULL"), "valid", "json"
    )
    assert is_valid and len(json.loads(json_text)[1]["content"]) == 100_000
    assert values(formatted.filter("conv_id = 3"), "valid", "json") == [(True, "[{}]")]


def test_hash_collisions_do_not_merge_distinct_messages(spark, tools):
    """Hashing skips nulls, so the first two rows have the same hash."""
    rows = [(1, 0, "user", None, None, None), (1, 0, None, "user", None, None)]
    messages_df = spark.createDataFrame(
        [*rows, rows[0], (1, 1, "user", "Hi", None, None)], MESSAGES_SCHEMA
    )
    assert values(format_chats(messages_df, tools), "turn", "json") == [
        (0, '[{"content":"user"}]'),
        (0, '[{"role":"user"}]'),
        (1, '[{"content":"Hi","role":"user"}]'),
    ]


def test_splits_long_conversations_into_parts(formatted):
    assert values(build_transcripts(formatted, 4).filter("conv_id = 2"), "part") == [
        (0,),
        (1,),
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, tools):
    empty_df = format_chats(spark.createDataFrame([], MESSAGES_SCHEMA), tools)
    plan = empty_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan and empty_df.isEmpty()
