"""Chats with tool calls as canonical JSON, one message a row.

Logs of chats with tools are seldom in order: results arrive late or in another order
than the calls, refer to calls that do not exist, or never come. Here results are joined
to their calls by identifier, and each is placed right behind the message that made its
call. Where a call needs the result of another call in the same message, that one goes
first. Arguments are checked against the tools' schemas, and messages are written with
sorted keys and no spaces, so that equal messages have equal text.

Rows carry their place (``turn``, ``step``) rather than being gathered by conversation,
so a very long conversation is no heavier than many short ones. Everything here is
DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# JSON Schema types as Spark names the type of a parsed value.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL\(.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID"}

# Keywords of JSON Schema that describe a value without restricting it.
NOTES = {"title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly", "format", "$schema", "$id", "$comment"}

CALLS = "array<struct<id: string, name: string, arguments: string, needs: array<string>>>"


def in_order(calls: Column) -> Column:
    """The calls of one message with each behind those it needs; calls in a circle stay last, as they were."""
    def step(state: Column, _: Column) -> Column:
        rest = state["rest"]

        def waits(call: Column) -> Column:
            return F.exists(F.coalesce(call["needs"], F.array().cast("array<string>")), lambda n: F.exists(
                rest, lambda other: F.coalesce(other["id"] == n, F.lit(False))))

        ready = F.filter(rest, lambda c: ~waits(c))
        return F.struct(F.concat(state["done"], ready).alias("done"), F.filter(rest, waits).alias("rest"))

    start = F.struct(F.slice(calls, 1, 0).alias("done"), calls.alias("rest"))
    rounds = F.slice(F.sequence(F.lit(0), F.size(calls)), 2, F.size(calls))
    ordered = F.aggregate(rounds, start, step, lambda s: F.concat(s["done"], s["rest"]))
    return F.when(F.exists(calls, lambda c: F.size(c["needs"]) > 0), ordered).otherwise(calls)


def fits(value: Column, schema: dict | bool) -> Column:
    """Whether a variant fits a JSON Schema, with all it holds.

    Schemas with keywords that are not checked here, such as references, raise a ValueError.
    """
    if isinstance(schema, bool):
        return F.lit(schema)
    kind = F.schema_of_variant(value)

    def is_a(*types: str) -> Column:
        return kind.rlike(f"^(?:{'|'.join(TYPES[t] for t in types)})$")

    def same(other: object) -> Column:
        return F.to_json(value) == F.to_json(F.parse_json(F.lit(json.dumps(other))))

    def any_of(checks: list[Column]) -> Column:
        return reduce(Column.__or__, checks, F.lit(False))

    number, string = value.try_cast("double"), value.try_cast("string")
    items, members = value.try_cast("array<variant>"), value.try_cast("map<string,variant>")
    properties = schema.get("properties", {})
    others = F.map_filter(members, lambda k, _: ~k.isin(*properties) if properties else F.lit(True))
    limits = {
        "minimum": ("number", lambda x: number >= x), "maximum": ("number", lambda x: number <= x),
        "exclusiveMinimum": ("number", lambda x: number > x), "exclusiveMaximum": ("number", lambda x: number < x),
        "minLength": ("string", lambda x: F.length(string) >= x), "maxLength": ("string", lambda x: F.length(string) <= x),
        "pattern": ("string", lambda x: F.regexp_like(string, F.lit(x))),
        "minItems": ("array", lambda x: F.size(items) >= x), "maxItems": ("array", lambda x: F.size(items) <= x),
        "items": ("array", lambda x: F.forall(items, lambda v: fits(v, x))),
        "required": ("object", lambda x: reduce(Column.__and__, [F.map_contains_key(members, F.lit(k)) for k in x], F.lit(True))),
        "properties": ("object", lambda x: reduce(Column.__and__, [
            ~F.map_contains_key(members, F.lit(k)) | fits(F.try_element_at(members, F.lit(k)), p) for k, p in x.items()], F.lit(True))),
        "additionalProperties": ("object", lambda x: F.forall(F.map_values(others), lambda v: fits(v, x))),
    }
    whole = {
        "type": lambda x: is_a(*([x] if isinstance(x, str) else x)),
        "enum": lambda x: any_of([same(e) for e in x]),
        "const": same,
        "anyOf": lambda x: any_of([fits(value, s) for s in x]),
        "allOf": lambda x: reduce(Column.__and__, [fits(value, s) for s in x]),
    }
    if unknown := schema.keys() - NOTES - limits.keys() - whole.keys():
        raise ValueError(f"JSON Schema keywords that can't be checked: {', '.join(sorted(unknown))}")
    rules = [whole[k](x) for k, x in schema.items() if k in whole]
    # A limit holds for values of its own type only.
    rules += [~is_a(limits[k][0]) | limits[k][1](x) for k, x in schema.items() if k in limits]
    return F.coalesce(reduce(Column.__and__, rules, F.lit(True)), F.lit(False))


def valid_arguments(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """Whether arguments are a JSON object that fits the tool's schema.

    Calls of tools that are not listed are not valid.
    """
    given = F.try_parse_json(arguments)
    verdict = F.lit(False)
    for tool, schema in tools.items():
        verdict = F.when(name == tool, fits(given, {"type": "object"}) & fits(given, schema)).otherwise(verdict)
    return F.coalesce(verdict, F.lit(False))


def parsed_or_text(arguments: Column) -> Column:
    """JSON text as the value it holds; other text as a string."""
    text = F.variant_get(F.parse_json(F.to_json(F.struct(arguments.alias("text")))), "$.text", "variant")
    return F.coalesce(F.try_parse_json(arguments), text)


def format_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """(conv_id, turn, step, json, problem) for every message, and for every call without a result.

    ``messages`` has conv_id, turn, role, text, tool_calls (of type ``CALLS``) and
    tool_call_id, which is set on results. A message is step 0 of its turn; the first result of
    its n-th call is step n. All other results stay at their own turn, right before its message,
    with steps below 0. So no two rows share a place, unless messages share a turn.

    ``problem`` is null or one of ``invalid arguments`` (in the message's calls), ``no such
    call`` (of a result), ``repeated result`` (of a call that has an earlier one) and ``no
    result`` (a call whose result is missing; it has no json). Null texts count as empty
    and null roles as ``user``; repeated messages stay repeated, but a call with a repeated
    identifier counts once. Arguments that are not valid JSON stay in the message as a string.
    Other columns are ignored.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                           in_order(F.col("tool_calls").cast(CALLS)).alias("calls"), "tool_call_id")
    said = rows.filter("tool_call_id is null")
    shown = F.transform("calls", lambda c: F.struct(
        parsed_or_text(c["arguments"]).alias("arguments"), c["id"].alias("id"), c["name"].alias("name")))
    wrong = F.exists("calls", lambda c: ~valid_arguments(c["name"], c["arguments"], tools))
    spoken = said.select("conv_id", "turn", F.lit(0).alias("step"), F.to_json(F.struct(
        F.col("text").alias("content"), "role", F.when(F.size("calls") > 0, shown).alias("tool_calls"))).alias("json"),
        F.when(wrong, "invalid arguments").alias("problem"))

    calls = said.select("conv_id", "turn", F.posexplode("calls").alias("at", "call")) \
        .groupBy("conv_id", F.col("call.id").alias("call_id")) \
        .agg(F.min(F.struct("turn", (F.col("at") + 1).alias("step"))).alias("place"))
    results = rows.filter("tool_call_id is not null").withColumnRenamed("tool_call_id", "call_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy("turn", "text"))
    linked = results.withColumn("copy", copy).join(calls, ["conv_id", "call_id"], "full")
    no_call, no_result = F.col("place").isNull(), F.col("copy").isNull()
    alone = no_call | F.coalesce(F.col("copy") > 1, F.lit(False))
    answer = F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))
    linked = linked.select(
        "conv_id", F.when(alone, F.col("turn")).otherwise(F.col("place.turn")).alias("turn"), "place.step", "call_id", "copy", alone.alias("alone"),
        F.when(~no_result, F.to_json(answer)).alias("json"),
        F.when(no_result, "no result").when(no_call, "no such call").when(alone, "repeated result").alias("problem"))
    before = Window.partitionBy("conv_id", "turn", "alone").orderBy(F.desc("call_id"), F.desc("copy"))
    step = F.when(F.col("alone"), -F.row_number().over(before)).otherwise(F.col("step"))
    return spoken.union(linked.select("conv_id", "turn", step.alias("step"), "json", "problem"))
