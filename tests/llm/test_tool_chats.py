"""Tool chats with hand-written steps. All turns and calls are made up for the test."""

import json

from fleetscope.llm.tool_chats import format_tool_chats

TOOLS = {"search": {"query": ("string", True), "limit": ("number", False)}, "sum": {"items": ("array", True), "exact": ("boolean", False)}}
SCHEMA = "conv_id long, turn long, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string, json string"


def steps(spark, rows):
    found = format_tool_chats(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), TOOLS)
    return [tuple(r) for r in found.orderBy("conv_id", "turn", "place", "json").collect()]


def test_calls_are_ordered_validated_and_linked(spark):
    calls = [("b", "sum", '{"items": ["${a}", 2.50], "exact": true}'), ("a", "search", '{"query":"é \\"q\\"","limit" : 3}')]
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, calls, None),
        (1, 2, "tool", "five", None, "b"),
        (1, 3, "tool", "two", None, "a"),
        (1, 4, "tool", "again", None, "a"),
    ]
    found = steps(spark, rows)
    assert [(r[3], r[4], r[6]) for r in found] == [
        ("message", None, []), ("call", "a", []), ("call", "b", []), ("result", "b", []), ("result", "a", []), ("result", "a", ["not the first result"]),
    ]
    assert found[1][5] == '{"arguments":{"limit":3,"query":"é \\"q\\""},"id":"a","name":"search"}'
    assert found[0][5] == '{"content":"hi","role":"user"}' and found[3][5] == '{"content":"five","id":"b","role":"tool"}'
    assert all(json.dumps(json.loads(r[5]), sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r[5].replace("2.50", "2.5") for r in found)


def test_problems(spark):
    calls = [
        ("a", "search", '{"limit": "3", "page": 1}'), ("b", "fly", "{}"), ("c", "search", "{oops"), (None, "sum", '{"items": []}'),
        ("d", "sum", '{"items": ["${e}"]}'), ("e", "sum", '{"items": ["${d}"]}'), ("f", "sum", None), ("g", "search", "[1]"), ("g", "search", '{"query": "x"}'),
    ]
    rows = [(1, 5, "assistant", None, calls, None), (1, 3, "tool", "early", None, "a"), (1, 6, "tool", "stray", None, "z"), (1, 7, "tool", None, None, None), (None, None, None, None, None, None)]
    found = steps(spark, rows)
    by_id = {}
    for r in found:
        by_id.setdefault((r[3], r[4]), []).append(r[6])
    assert by_id[("call", "a")] == [["missing argument query", "unknown argument page", "wrong type of argument limit"]]
    assert by_id[("call", "b")] == [["unknown tool", "no result"]]
    assert by_id[("call", "c")] == [["arguments are not a JSON object", "no result"]]
    assert by_id[("call", None)] == [["no id", "no result"]]
    assert by_id[("call", "d")] == by_id[("call", "e")] == [["needs its own result", "no result"]]
    assert by_id[("call", "f")] == [["missing argument items", "no result"]]
    assert sorted(by_id[("call", "g")]) == [["arguments are not a JSON object", "repeated id", "no result"], ["repeated id", "no result"]]
    assert by_id[("result", "a")] == [["came before its call"]] and by_id[("result", "z")] == [["no call"]]
    assert len(found) == len(calls) + 4


def test_no_messages(spark):
    assert steps(spark, []) == []
