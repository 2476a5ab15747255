"""Format chats as canonical JSON, with each tool call linked to its result.

An assistant turn may contain any number of calls, and a turn with role `tool` contains one result:

    <tool_call>{"id": "b", "name": "total", "arguments": {}, "depends_on": ["a"]}</tool_call>
    {"tool_call_id": "b", "content": 12}

Calls and results are hash-joined on conversation id and call id. The output is in topological
order: turns keep their order, calls within a turn come after their dependencies, and a result
directly follows its call. A message's position depends only on its own turn and on the join, so a
whole conversation never has to be collected in one task.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    left,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.batches import split_batches
from shoptrail.llm.frames import Batches, broadcast_if_small, map_batches, text_or_empty
from shoptrail.llm.json_values import (
    Schema,
    canonical,
    read_object,
    require_supported_schema,
    iter_violations,
)
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

EVENT_SCHEMA = (
    "conv_id long, turn long, tie long, step int, kind string, call_id string, name string, "
    "depends_on array<string>, issues array<string>, body string"
)
_TOOL_CALL_PATTERN = re.compile(r"<tool_call>(.*?)(?:</tool_call>|\Z)", re.DOTALL)


def link_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse `conv_id`, `turn`, `role` and `text` into messages, given each tool's JSON Schema.

    Returns `conv_id`, `position` (the sort key), `kind` (text, call or result), the canonical JSON
    `message` and its `issues`. Invalid messages are retained in place and flagged with
    `malformed_call`, `malformed_result`, `unknown_tool`, `invalid_arguments`, `duplicate_call`,
    `duplicate_result`, `missing_result`, `orphan_result`, or `unmet_dependency` when a call's
    dependency is missing, in a later turn or circular.

    A null text is treated as empty, a null role stays null, and a null `conv_id` is a valid key.
    Null turns sort last, and ties on turn number are broken by a content hash. Duplicate rows
    produce identical messages. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    return _link_events(_extract_events(turns, tools))


def format_chats(
    turns: DataFrame, tools: Mapping[str, Schema], record_turns: int = 1024
) -> DataFrame:
    """Serialise each conversation's `link_messages` output as one JSON array, `messages`.

    Also returns `conv_id`, `first_turn`, `part`, `n_messages`, `n_calls` and the distinct `issues`.
    Identical rows are deduplicated. A conversation is split into one record per bucket of
    `record_turns` turn numbers, and skewed buckets are split further. To order its records, sort by
    `first_turn` (nulls last), then `part`.
    """
    events = _extract_events(turns, tools)

    def turn_bucket(turn_col: str) -> Column:
        return floor(col(turn_col) / record_turns).alias("span")

    n_parts = ceil(count("*") / (4 * record_turns)).alias("parts")
    skewed_buckets = (
        events.groupBy("conv_id", turn_bucket("turn"))
        .agg(n_parts)
        .where(col("parts") > 1)
    )
    skewed_buckets = broadcast_if_small(materialize(skewed_buckets, "crowded_spans"))
    messages = _link_events(events).withColumn("span", turn_bucket("position.turn"))
    turn_if_skewed = when(col("parts") > 1, col("position.turn"))
    part = coalesce(floor(col("position.tie") / 2.0**63 * col("parts")), lit(0))
    sorted_entries = sort_array(
        collect_set(struct("position", "kind", "message", "issues"))
    )
    records = (
        join_lookup(messages, skewed_buckets, ["conv_id", "span"], "left")
        .groupBy("conv_id", "span", turn_if_skewed, part.alias("part"))
        .agg(sorted_entries.alias("entries"))
    )
    issues = sort_array(array_distinct(flatten("entries.issues")))
    return records.select(
        "conv_id",
        col("entries")[0].position.turn.alias("first_turn"),
        "part",
        size("entries").alias("n_messages"),
        size(F.filter("entries.kind", lambda kind: kind == "call")).alias("n_calls"),
        array_join(issues, "; ").alias("issues"),
        concat(lit("["), array_join("entries.message", ","), lit("]")).alias(
            "messages"
        ),
    )


def sort_calls_topologically(calls: list[dict]) -> list[dict]:
    """Sort with Kahn's algorithm, breaking ties by input order. Calls blocked by cycles go last."""
    index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    in_degrees, dependents = [], defaultdict(list)
    for i, call in enumerate(calls):
        dependencies = {
            index_by_id[dep] for dep in call["depends_on"] if dep in index_by_id
        }
        in_degrees.append(len(dependencies))
        for dep in dependencies:
            dependents[dep].append(i)

    ready = [i for i, degree in enumerate(in_degrees) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for dependent in dependents[order[-1]]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [i for i, degree in enumerate(in_degrees) if degree]
    return [calls[i] for i in order + blocked]


def _extract_events(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    for schema in tools.values():
        require_supported_schema(schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(EVENT_SCHEMA))

    def parse_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            events = [
                {"issues": [], **row, "step": step, **event}
                for row in batch.to_pylist()
                for step, event in enumerate(
                    _parse_turn(row["role"], row["text"], tools)
                )
            ]
            yield pa.RecordBatch.from_pylist(events, arrow_schema)

    role = make_valid_utf8(col("role").cast("string"))
    normalized_turns = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        shiftrightunsigned(xxhash64(role, text_or_empty()), 1).alias("tie"),
        role.alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return materialize(
        map_batches(normalized_turns, parse_batches, EVENT_SCHEMA), "chat_events"
    )


def _parse_turn(
    role: str | None, text: str, tools: Mapping[str, Schema]
) -> Iterator[dict]:
    def build_text_event(content: str, issues: list[str]) -> dict:
        body = canonical({"content": content, "role": role})
        return {"kind": "text", "issues": issues, "body": body}

    if role == "tool":
        result = read_object(text) or {}
        if isinstance(call_id := result.get("tool_call_id"), str):
            body = {
                "content": result.get("content"),
                "role": role,
                "tool_call_id": call_id,
            }
            yield {"kind": "result", "call_id": call_id, "body": canonical(body)}
        else:
            yield build_text_event(text, ["malformed_result"])
    elif role == "assistant" and _TOOL_CALL_PATTERN.search(text):
        calls = []

        def extract_call(match: re.Match) -> str:
            calls.append(_parse_call(match[1]))
            return "" if calls[-1] else match[0]

        if remaining_text := _TOOL_CALL_PATTERN.sub(extract_call, text).strip():
            yield build_text_event(
                remaining_text, [] if all(calls) else ["malformed_call"]
            )
        for call in sort_calls_topologically(list(filter(None, calls))):
            yield _build_call_event(call, tools)
    else:
        yield build_text_event(text, [])


def _parse_call(text: str) -> dict | None:
    payload = read_object(text) or {}
    arguments = payload.get("arguments", {})
    dependencies = payload.get("depends_on", [])
    if isinstance(arguments, str):
        arguments = read_object(arguments)
    if not (isinstance(arguments, dict) and isinstance(dependencies, list)):
        return None
    if not all(
        isinstance(value, str)
        for value in [payload.get("id"), payload.get("name"), *dependencies]
    ):
        return None
    return {
        "id": payload["id"],
        "name": payload["name"],
        "arguments": arguments,
        "depends_on": sorted(set(dependencies)),
    }


def _build_call_event(call: dict, tools: Mapping[str, Schema]) -> dict:
    issues = ["unknown_tool"]
    if call["name"] in tools:
        violations = iter_violations(call["arguments"], tools[call["name"]])
        issues = [f"invalid_arguments {violation}" for violation in violations]
    return {
        "kind": "call",
        "call_id": call["id"],
        "name": canonical(call["name"]),
        "depends_on": call["depends_on"],
        "issues": issues,
        "body": canonical({"role": "assistant", "tool_call": call}),
    }


def _link_events(events: DataFrame) -> DataFrame:
    events = events.withColumn(
        "position",
        struct(col("turn").isNull().alias("unnumbered"), "turn", "tie", "step"),
    )
    position = col("position")
    call = col("call")
    result = col("result")
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    join_keys = ["conv_id", "call_id"]
    tool_events = events.where(is_call | is_result)
    # Keep one row per join key so reused call ids cannot cause fan-out or inflate the hash table.
    first_occurrences = tool_events.groupBy(*join_keys).agg(
        F.min(when(is_call, struct("position", col("name").alias("tool")))).alias(
            "call"
        ),
        F.min(when(is_result, position)).alias("result"),
    )
    first_occurrences = materialize(first_occurrences, "call_identifiers").hint(
        "shuffle_hash"
    )

    dependencies = events.select(
        "conv_id", "position", explode("depends_on").alias("call_id")
    )
    unmet_dependencies = (
        join_lookup(dependencies, first_occurrences, join_keys, "left")
        .where(call.isNull() | (call.position >= position))
        .select("conv_id", "position", lit(True).alias("unmet"))
        .distinct()
    )
    is_matched_result = is_result & call.isNotNull() & (position == result)
    issue_conditions = {
        "duplicate_call": is_call & (position != call.position),
        "duplicate_result": is_result & (position != result),
        "missing_result": is_call & result.isNull(),
        "orphan_result": is_result & call.isNull(),
        "unmet_dependency": col("unmet"),
    }
    link_issues = array_compact(
        array(*(when(condition, name) for name, condition in issue_conditions.items()))
    )
    # "tool_name" sorts after a result's other keys, so appending it keeps the JSON canonical.
    body_prefix = left("body", length("body") - 1)
    body_with_tool_name = concat(body_prefix, lit(',"tool_name":'), call.tool, lit("}"))
    joined = join_lookup(tool_events, first_occurrences, join_keys)
    linked = join_lookup(
        joined, unmet_dependencies, ["conv_id", "position"], "left"
    ).select(
        "conv_id",
        when(is_matched_result, call.position)
        .otherwise(position)
        .withField("answers", is_matched_result)
        .alias("position"),
        "kind",
        when(is_matched_result, body_with_tool_name)
        .otherwise(col("body"))
        .alias("message"),
        concat("issues", link_issues).alias("issues"),
    )
    text_events = events.where(col("kind") == "text")
    text_position = position.withField("answers", lit(False))
    return linked.union(
        text_events.select("conv_id", text_position, "kind", "body", "issues")
    )
