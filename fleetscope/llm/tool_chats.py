"""Chats with tool calls: link calls and results, order and validate them, and write canonical JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: For each tool its parameters, each with a type (string, number, boolean, array or object) and whether it is required.
Tools = Mapping[str, Mapping[str, tuple[str, bool]]]

#: Calls of one message, each with the calls of that message whose results its arguments name as ${id}.
NEEDS = r"""transform(calls, c -> struct(c.id, c.name, c.arguments, array_intersect(
    regexp_extract_all(c.arguments, '\\$\\{([^}]+)\\}', 1), transform(calls, o -> o.id)) AS needs))"""
#: Ids in topological order: each round adds the calls whose needs are met, until all that can be are.
ORDER = """aggregate(sequence(0, size(filter(calls, c -> size(c.needs) > 0))), CAST(array() AS array<string>),
    (done, i) -> concat(done, array_distinct(transform(filter(calls,
        c -> NOT array_contains(done, c.id) AND size(array_except(c.needs, done)) = 0), c -> c.id))))"""


def _json_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    number = name.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT|INT)")
    by_start = F.when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object").otherwise(F.lower(name))
    return F.when(number, "number").otherwise(by_start)


def _argument_problems(tools: Tools) -> Column:
    """What is wrong with a call's arguments, as texts in order of the parameters' names."""
    kind = "map<string, struct<type: string, required: boolean>>"
    catalogue = [x for tool, parameters in tools.items() for x in (F.lit(tool), _literal_map(parameters).cast(kind))]
    schema = (F.create_map(*catalogue) if catalogue else F.create_map().cast(f"map<string, {kind}>"))[F.col("name")]
    missing = F.transform(F.filter(F.map_entries(schema), lambda p: p["value"]["required"] & ~F.map_contains_key("given", p["key"])), lambda p: F.concat(F.lit("missing argument "), p["key"]))
    wrong = F.transform(
        F.filter(F.map_entries("given"), lambda g: F.map_contains_key(schema, g["key"]) & (schema[g["key"]]["type"] != _json_type(g["value"]))),
        lambda g: F.concat(F.lit("wrong type of argument "), g["key"]),
    )
    unknown = F.transform(F.filter(F.map_keys("given"), lambda k: ~F.map_contains_key(schema, k)), lambda k: F.concat(F.lit("unknown argument "), k))
    return (
        F.when(schema.isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(F.concat(missing, wrong, unknown)))
    )


def _literal_map(parameters: Mapping[str, tuple[str, bool]]) -> Column:
    return F.create_map(*(x for p, (kind, required) in parameters.items() for x in (F.lit(p), F.struct(F.lit(kind).alias("type"), F.lit(required).alias("required")))))


def format_tool_chats(messages: DataFrame, tools: Tools) -> DataFrame:
    """Steps of all chats: conv_id, turn, place, kind, call_id, json and problems.

    ``messages`` has conv_id, turn, role, text, tool_calls (array of id, name and arguments as JSON text) and
    tool_call_id (the call that a message answers). A message with text or without calls is a step of kind
    message or result, and each of its calls is a step of kind call. ORDER BY conv_id, turn, place puts a
    chat in order: calls follow those of the same message that they need, and a result never comes before its call.

    ``json`` has sorted keys, no spaces and no nulls; arguments that are not a JSON object stay text. ``problems`` names
    arguments that break the tool's schema, calls in a cycle, without an id, with a repeated id or without a
    result, and results without a call or beyond the first. No row is dropped: ids repeated in a chat keep all
    their steps, and null ids link to nothing.
    """
    base = messages.select("conv_id", "turn", "role", "text", F.coalesce("tool_calls", F.array().cast(messages.schema["tool_calls"].dataType)).alias("calls"), "tool_call_id")
    calls = (
        base.where(F.size("calls") > 0)
        .select("conv_id", "turn", F.expr("transform(calls, c -> struct(coalesce(c.id, '') AS id, c.name AS name, coalesce(c.arguments, '{}') AS arguments)) AS calls"))
        .withColumn("calls", F.expr(NEEDS))
        .select("conv_id", "turn", F.expr(ORDER).alias("done"), F.explode("calls").alias("c"))
        .select("conv_id", "turn", F.array_position("done", F.col("c.id")).alias("place"), F.nullif("c.id", F.lit("")).alias("call_id"), "c.name", "c.arguments")
        .withColumns({"value": F.try_parse_json("arguments")})
        .withColumn("given", F.when(F.schema_of_variant("value").startswith("OBJECT"), F.from_json("arguments", "map<string, variant>")))
    )
    texts = base.where("text IS NOT NULL OR size(calls) = 0 OR tool_call_id IS NOT NULL").drop("calls").withColumnRenamed("tool_call_id", "call_id")
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False)) | F.col("call_id").isNotNull()
    results = texts.where(is_result)

    # One row per id on the far side of each join, so that an id repeated many times does not multiply.
    of_call = calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.count("*").alias("n_calls"), F.min("turn").alias("call_turn"))
    of_result = results.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.count("*").alias("n_results"), F.min("turn").alias("first_turn"))

    note = lambda when, text: F.when(when, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    arguments = F.when(F.col("given").isNotNull(), F.to_json(F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name")))
    call_steps = (
        calls.join(of_call, ["conv_id", "call_id"], "left")
        .join(of_result, ["conv_id", "call_id"], "left")
        .select(
            "conv_id",
            "turn",
            F.when(F.col("place") == 0, 1_000_000).otherwise(F.col("place")).alias("place"),
            F.lit("call").alias("kind"),
            "call_id",
            F.coalesce(arguments, F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name"))).alias("json"),
            F.concat(
                _argument_problems(tools),
                note(F.col("place") == 0, "needs its own result"),
                note(F.col("call_id").isNull(), "no id"),
                note(F.col("n_calls") > 1, "repeated id"),
                note(F.col("n_results").isNull(), "no result"),
            ).alias("problems"),
        )
    )
    content = F.to_json(F.struct(F.col("text").alias("content"), F.col("call_id").alias("id"), "role"))
    result_steps = (
        results.join(of_call, ["conv_id", "call_id"], "left")
        .join(of_result, ["conv_id", "call_id"], "left")
        .select(
            "conv_id",
            F.greatest("turn", "call_turn").alias("turn"),
            F.lit(2_000_000).cast("long").alias("place"),
            F.lit("result").alias("kind"),
            "call_id",
            content.alias("json"),
            F.concat(note(F.col("call_turn").isNull(), "no call"), note(F.col("turn") > F.col("first_turn"), "not the first result"), note(F.col("turn") < F.col("call_turn"), "came before its call")).alias("problems"),
        )
    )
    message_steps = texts.where(~is_result).select("conv_id", "turn", F.lit(0).cast("long").alias("place"), F.lit("message").alias("kind"), "call_id", content.alias("json"), F.array().cast("array<string>").alias("problems"))
    return message_steps.unionByName(call_steps).unionByName(result_steps)
