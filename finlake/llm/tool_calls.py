"""Linking tool calls with their results and writing them as canonical JSON.

Each call finds its result by identifier, its arguments are checked against the
tool's schema, and a call that uses the result of another comes after it. Every
step is a join or an aggregate, so that one conversation may hold any share of
all calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finlake.llm.tables import broadcast_if_small, cut_lineage

#: Types of a parameter, with the SQL types that its values may have.
VALUE_TYPES = {
    "integer": "BIGINT",
    "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}
#: Tools whose schemas are broadcast; more are joined by a shuffle.
BROADCAST_TOOLS = 10_000

KEY = ["conv_id", "call_id"]


def order_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) for calls (conv_id, call_id, uses) of distinct keys.

    `uses` names the call whose result this one takes, or is null. The level is
    the number of calls in a row that must come before; it is null for calls
    that wait for one another in a circle. A call of which nothing is known
    keeps none waiting. Each round looks twice as far back as the one before,
    so that a chain of a million calls takes twenty.
    """
    there = calls.select("conv_id", F.col("call_id").alias("uses"), F.lit(1).alias("level"))
    linked = calls.select(*KEY, "uses").join(there, ["conv_id", "uses"], "left")
    waiting = cut_lineage(linked.select(*KEY, F.when(F.col("level") == 1, F.col("uses")).alias("uses"), F.coalesce("level", F.lit(0)).cast("bigint").alias("level")))
    reach, total = 1, waiting.count()
    while reach <= total and not waiting.where("uses IS NOT NULL").isEmpty():
        before = waiting.select("conv_id", F.col("call_id").alias("uses"), F.col("uses").alias("further"), F.col("level").alias("more"))
        joined = waiting.join(before, ["conv_id", "uses"], "left")
        waiting = cut_lineage(joined.select(*KEY, F.col("further").alias("uses"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
        reach *= 2
    return waiting.select(*KEY, F.when(F.col("uses").isNull(), F.col("level")).alias("level"))


def argument_errors(arguments: Column, types: Column, required: Column) -> Column:
    """What is wrong with a call's arguments (variant), by its tool's parameter types and required names."""
    fields = arguments.cast("map<string,variant>")
    accepted = F.create_map(*(F.lit(x) for name, kinds in VALUE_TYPES.items() for x in (name, f"^({kinds})$")))
    fits = lambda entry: F.coalesce(F.regexp_like(F.schema_of_variant(entry["value"]), accepted[types[entry["key"]]]), F.lit(True))
    missing = F.transform(F.array_except(required, F.map_keys(fields)), lambda name: F.concat(F.lit("missing "), name))
    unknown = F.transform(F.array_except(F.map_keys(fields), F.map_keys(types)), lambda name: F.concat(F.lit("unknown "), name))
    mistyped = F.transform(F.filter(F.map_entries(fields), lambda entry: ~fits(entry)), lambda entry: F.concat(F.lit("wrong type of "), entry["key"]))
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))
    return (
        F.when(types.isNull(), F.array(F.lit("unknown tool")))
        .when(~is_object, F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(F.concat(missing, unknown, mistyped)))
    )


def link_tool_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per tool call: (conv_id, call_id, turn, level, errors, record).

    messages: (conv_id, turn, text, tool_calls, tool_call_id). tool_calls is an
    array of (id, name, arguments, uses) and tool_call_id names the call that
    the message answers; either may be null. parameters: (tool, parameter,
    type, required), a row for each parameter of each tool.

    level and turn give an order in which every call follows those it uses.
    record is canonical JSON: keys sorted, no white space, numbers in shortest
    form; arguments or results that are no JSON stand in it as strings. errors
    lists what is wrong, and is empty for a sound call. Of calls or results that
    share an identifier within a conversation the first by turn counts; a call
    or result without an identifier or conversation is left out. A result
    without a call has a row with that error.
    """
    called = messages.select("conv_id", "turn", F.explode("tool_calls").alias("call")).select(
        "conv_id", F.col("call.id").alias("call_id"), F.struct("turn", "call.name", "call.arguments", "call.uses").alias("call")
    )
    calls = called.dropna(subset=KEY).groupBy(*KEY).agg(F.min("call").alias("call"))
    calls = cut_lineage(calls.select(*KEY, "call.*", F.try_parse_json("call.arguments").alias("parsed")))
    answered = messages.select("conv_id", F.col("tool_call_id").alias("call_id"), F.struct("turn", "text").alias("result"))
    results = answered.dropna(subset=KEY).groupBy(*KEY).agg(F.min("result").alias("result"))

    named = parameters.dropna(subset=["tool", "parameter"]).dropDuplicates(["tool", "parameter"])
    tools = named.groupBy("tool").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", F.coalesce("type", F.lit(""))))).alias("types"),
        F.collect_list(F.when(F.col("required"), F.col("parameter"))).alias("required"),
    )
    schemas = broadcast_if_small(tools.withColumnRenamed("tool", "name"), BROADCAST_TOOLS)

    levels = order_calls(calls)
    linked = calls.join(schemas, "name", "left").join(levels, KEY, "left").join(results, KEY, "full_outer")
    problems = F.concat(
        F.when(F.col("turn").isNull() & F.col("name").isNull(), F.array(F.lit("no call"))).otherwise(argument_errors(F.col("parsed"), F.col("types"), F.col("required"))),
        F.when(F.col("result").isNull(), F.array(F.lit("no result"))).when(F.col("result.turn") < F.col("turn"), F.array(F.lit("result before call"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("name").isNotNull() & F.col("level").isNull(), F.array(F.lit("circular use"))).otherwise(F.array().cast("array<string>")),
    )
    return linked.select(*KEY, F.coalesce("turn", "result.turn").alias("turn"), "level", problems.alias("errors"), _record().alias("record"))


def _record() -> Column:
    """The call and its result as one JSON object."""
    quoted = lambda text: F.expr(f"CAST({text} AS VARIANT)")
    return F.to_json(
        F.struct(
            F.coalesce("parsed", quoted("arguments")).alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.coalesce(F.try_parse_json("result.text"), quoted("result.text")).alias("result"),
            "uses",
        )
    )
