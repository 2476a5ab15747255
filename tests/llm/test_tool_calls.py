"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json
import random

import pytest

from shoptrail.llm.json_values import (
    canonical,
    read_object,
    require_supported_schema,
    iter_violations,
)
from shoptrail.llm.tool_calls import (
    format_chats,
    link_messages,
    sort_calls_topologically,
)
from tests.llm.support import generate_text, table, add_conflicting_columns
from tests.support import to_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOOLS = {
    "any": True,
    "stock": {
        "type": "object",
        "properties": {
            "sku": {"type": "string", "pattern": "^[A-Z]+$", "maxLength": 4},
            "count": {"type": ["integer", "null"], "minimum": 1},
            "sizes": {"type": "array", "items": {"enum": [1, "xl"]}, "minItems": 1},
            "price": {
                "anyOf": [{"type": "number", "exclusiveMinimum": 0}, {"enum": ["free"]}]
            },
        },
        "required": ["sku"],
        "additionalProperties": False,
    },
}


def call(call_id, *depends_on, name="any", arguments=None):
    payload = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(payload, indent=1)}</tool_call>"


def result(call_id, content=None):
    return json.dumps({"tool_call_id": call_id, "content": content})


def summarize_messages(messages):
    """Summarize tool calls as `id?`, tool results as `id!`, and other messages as their content."""
    return [
        (
            f"{m['tool_call']['id']}?"
            if "tool_call" in m
            else f"{m['tool_call_id']}!" if "tool_call_id" in m else m["content"]
        )
        for m in json.loads(messages)
    ]


@pytest.mark.parametrize(
    ("arguments", "faults"),
    [
        ('{"sku": "AB", "count": 2.0, "sizes": [1, "xl"], "price": "free"}', []),
        ('{"sku": "AB", "count": null, "price": 0.5}', []),
        ('{"count": 0}', ["$: required", "$.count: minimum"]),
        (
            '{"sku": "abcde", "x": 1}',
            ["$.sku: maxLength", "$.sku: pattern", "$.x: not allowed"],
        ),
        (
            '{"sku": "A", "count": true, "sizes": [true]}',
            ["$.count: type", "$.sizes[0]: enum"],
        ),
        (
            '{"sku": "A", "sizes": [], "price": 0}',
            ["$.sizes: minItems", "$.price: anyOf"],
        ),
    ],
)
def test_arguments_are_validated_against_schema(arguments, faults):
    assert list(iter_violations(read_object(arguments), TOOLS["stock"])) == faults


def test_unsupported_schema_is_rejected():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"items": {"oneOf": []}}}})


def test_equivalent_json_has_same_canonical_form():
    variants = [
        '{ "b": [1.0, 25e-1], "a": "\\u00e9\\n" }',
        '{"a":"é\\u000a","b":[1,2.50]}',
    ]
    assert {canonical(read_object(text)) for text in variants} == {
        '{"a":"é\\n","b":[1,2.5]}'
    }
    invalid = [
        "",
        "[]",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a": "\\ud800"}',
        '{"a":' * 99_999,
    ]
    assert not any(map(read_object, invalid))


def test_random_dependencies_are_sorted_topologically():
    rng = random.Random(0)
    calls = [
        {"id": n, "depends_on": rng.sample(range(n), min(n, 3))} for n in range(200)
    ]
    positions = {
        call["id"]: n
        for n, call in enumerate(sort_calls_topologically(rng.sample(calls, 200)))
    }
    assert len(positions) == 200
    assert all(
        positions[dep_id] < positions[call["id"]]
        for call in calls
        for dep_id in call["depends_on"]
    )


def test_calls_are_linked_ordered_and_validated(spark):
    chats = {
        1: (
            ["hello", "Wait. " + call("c", "a", "b") + call("b", "a") + call("a")]
            + [result("b"), result("c"), result("a"), call("d", "c"), result("d")],
            ["hello", "Wait.", "a?", "a!", "b?", "b!", "c?", "c!", "d?", "d!"],
            "",
        ),
        2: ([result("a"), call("b")], ["a!", "b?"], "missing_result; orphan_result"),
        3: (
            [call("a"), call("a"), result("a", 1), result("a", 2)],
            ["a?", "a!", "a?", "a!"],
            "duplicate_call; duplicate_result",
        ),
        4: (
            [call("a", "b") + call("b", "a") + call("c")],
            ["c?", "a?", "b?"],
            "missing_result; unmet_dependency",
        ),
        5: (
            [call("a", "b"), result("a"), call("b"), result("b")],
            ["a?", "a!", "b?", "b!"],
            "unmet_dependency",
        ),
        6: ([call("a", "nowhere"), result("a")], ["a?", "a!"], "unmet_dependency"),
        7: (
            [call("a", name="new") + call("b", name="stock"), result("a"), result("b")],
            ["a?", "a!", "b?", "b!"],
            "invalid_arguments $: required; unknown_tool",
        ),
        None: (
            ['<tool_call>{"id": 1}</tool_call><tool_call>{', '{"tool_call_id": 5}'],
            ['<tool_call>{"id": 1}</tool_call><tool_call>{', '{"tool_call_id": 5}'],
            "malformed_call; malformed_result",
        ),
    }
    rows = [
        (conv_id, turn, "tool" if text.startswith("{") else "assistant", text)
        for conv_id, (texts, _, _) in chats.items()
        for turn, text in enumerate(texts)
    ]
    records = format_chats(table(spark, rows * 2, TURN_SCHEMA), TOOLS).collect()
    assert {
        record.conv_id: (summarize_messages(record.messages), record.issues)
        for record in records
    } == {conv_id: chat[1:] for conv_id, chat in chats.items()}
    assert all(
        record.messages == canonical(json.loads(record.messages)) for record in records
    )


def test_messages_are_canonical_json(spark):
    rows = [
        (
            1,
            0,
            "assistant",
            call("é", name="stock", arguments='{"sku": "A", "count": 2.0}'),
        ),
        (1, 1, "tool", result("é", {"z": 1, "a": [True]})),
        (1, 2, "user", call("quoted")),
    ]
    messages_df = link_messages(table(spark, rows, TURN_SCHEMA), TOOLS).orderBy(
        "position"
    )
    assert to_tuples(messages_df.select("kind", "message", "issues")) == [
        (
            "call",
            '{"role":"assistant","tool_call":{"arguments":{"count":2,"sku":"A"},"depends_on":[],'
            '"id":"é","name":"stock"}}',
            (),
        ),
        (
            "result",
            '{"content":{"a":[true],"z":1},"role":"tool","tool_call_id":"é","tool_name":"stock"}',
            (),
        ),
        ("text", canonical({"content": call("quoted"), "role": "user"}), ()),
    ]


def test_edge_case_and_large_conversations_round_trip_in_bounded_records(spark):
    rows = [(1, turn, "user", f"text {turn}") for turn in range(-5, 100)]
    rows += [(2, turn % 2, "user", f"tie {turn}") for turn in range(300)]
    rows += [
        (3, None, "user", "last"),
        (3, 0, None, None),
        (3, 1, "user", '"\\\x00\n🍵'),
    ]
    rows += [(3, 2, "assistant", generate_text(0, 100_000)), (3, 3, "assistant", " ")]
    turns_df = add_conflicting_columns(
        table(spark, rows, TURN_SCHEMA), "position", "kind", "tie", "part", "messages"
    )
    records = format_chats(turns_df, TOOLS, record_turns=10).collect()
    assert max(record.n_messages for record in records) <= 40

    records.sort(key=lambda r: (r.conv_id, r.first_turn is None, r.first_turn, r.part))
    actual = [
        (r.conv_id, m["role"], m["content"])
        for r in records
        for m in json.loads(r.messages)
    ]
    turn_by_message = {
        (conv_id, role, text or ""): turn for conv_id, turn, role, text in rows
    }
    assert len(actual) == len(turn_by_message) and set(actual) == set(turn_by_message)
    assert actual == sorted(
        actual, key=lambda m: (m[0], turn_by_message[m] is None, turn_by_message[m])
    )


def test_empty_input_returns_no_records(spark):
    assert format_chats(table(spark, [], TURN_SCHEMA), TOOLS).collect() == []
