"""Tool calls of chat logs as training messages: linked, ordered, validated and canonical.

All steps are joins, aggregates and built-in functions.  Messages carry their place as
columns instead of being gathered by conversation, so one endless conversation is spread
over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.session import saved

KEY = ["conv_id", "call_id"]
#: Type names of tool schemas, and the Spark types that JSON values of that type parse to.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID",
}


def steps(calls: DataFrame) -> DataFrame:
    """Place of every call in its conversation's order of dependence: `step`.

    A call comes after all calls whose results it uses (`uses`, ids in the same
    conversation; unknown ids don't matter).  A log normally has calls after what they use:
    then (turn, call_id) is such an order, and every step is 0, however long its chains are.

    Conversations with a call before one that it uses are ordered in rounds: each takes out
    the calls that wait for nothing, so there are as many rounds as the longest of their
    chains has calls, and `step` is the round.  Calls that wait for each other in a circle,
    and those that wait for them, have no step.
    """
    named = calls.select(*KEY).distinct()
    places = calls.groupBy(*KEY).agg(F.min(F.struct("turn", "call_id")).alias("place"))
    waits = calls.select(*KEY, "turn", F.explode("uses").alias("used")).distinct()
    waits = waits.join(places.select("conv_id", F.col("call_id").alias("used"), "place"), ["conv_id", "used"])
    waits = waits.withColumn("early", F.struct("turn", "call_id") <= F.col("place")).transform(saved)
    mixed = waits.where("early").select("conv_id").distinct()
    waits = waits.join(mixed, "conv_id", "left_semi").select(*KEY, "used").transform(saved)
    rounds, left, number = [], waits.count(), 0
    while left:
        number += 1
        blocked = waits.select(*KEY).distinct()
        rounds.append(blocked.withColumn("step", F.lit(number)))
        waits = waits.join(blocked.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi").transform(saved)
        now = waits.count()
        if now == left:
            rounds.append(waits.select(*KEY).distinct().withColumn("step", F.lit(None).cast("int")))
            break
        left = now
    if not rounds:
        return named.withColumn("step", F.lit(0))
    waited = rounds[0]
    for more in rounds[1:]:
        waited = waited.unionByName(more)
    waited = waited.groupBy(*KEY).agg(F.when(~F.bool_or(F.col("step").isNull()), F.max("step")).alias("step"), F.lit(True).alias("waited"))
    return named.join(waited, KEY, "left").select(*KEY, F.when(F.col("waited"), F.col("step")).otherwise(0).alias("step"))


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments (map of variants), by parameter name."""

    def fault(p: Column) -> Column:
        value = F.element_at(arguments, p["name"])
        right = F.lit(False)
        for name, pattern in TYPES.items():
            right |= (p["type"] == name) & F.schema_of_variant(value).rlike(f"^{pattern}$")
        return (
            F.when(~F.map_contains_key(arguments, p["name"]), F.when(p["required"], F.concat(F.lit("missing: "), p["name"])))
            .when(~F.coalesce(right, F.lit(False)), F.concat(F.lit("not of type "), p["type"], F.lit(": "), p["name"]))
        )

    names = F.transform(parameters, lambda p: p["name"])
    extra = F.transform(F.array_except(F.map_keys(arguments), names), lambda n: F.concat(F.lit("unknown: "), n))
    return F.concat(F.array_compact(F.transform(parameters, fault)), extra)


def _by_id(rows: DataFrame, *names: str) -> tuple[DataFrame, DataFrame]:
    """The first row of every id, and the rows that can't be linked, with their `fault`.

    Exact repeats of a row with an id are one row.  Different rows under a used id, and all
    rows without an id, are kept as they are.
    """
    rows = rows.select(*KEY, "turn", *names)
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    content = F.struct("turn", *names)
    first = rows.where(has_id).groupBy(*KEY).agg(F.min(content).alias("_first"), F.count("*").alias("_times")).transform(saved)
    repeated = rows.where(has_id).join(first.where("_times > 1").select(*KEY, "_first"), KEY)
    others = repeated.where(~content.eqNullSafe(F.col("_first"))).select(rows.columns).distinct()
    loose = others.withColumn("fault", F.lit("repeated id")).unionByName(rows.where(~has_id).withColumn("fault", F.lit("no id")))
    return first.select(*KEY, "_first.*"), loose


def tool_messages(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call and one per result, in an order in which a model can read them.

    `calls`: conv_id, call_id, turn, name, arguments (JSON text), uses (array of call ids).
    `results`: conv_id, call_id, turn, content.  `tools`: name and parameters, an array of
    (name, type, required) with JSON type names.

    Columns: conv_id, step, call_id, part (0 call, 1 result), turn, problems (empty: the
    call is valid), message.  Order by (step, turn of the call, call_id, part) within a
    conversation: every result follows its call, and every call the results it uses.
    Messages are canonical JSON: sorted keys, no white space, so equal calls are equal text.
    Arguments that aren't a JSON object stay in the message as the text they were, and null
    fields are written as null.

    An id links its first call with its first result.  Exact repeats of these are left out;
    other calls and results under the same id, and all with a null conv_id or call_id, are
    messages of their own with step null and the problem "repeated id" or "no id".  So are
    results without a call.  Calls of unknown tools, arguments that aren't a JSON object,
    and circular uses are named in `problems`.
    """
    calls, loose_calls = _by_id(calls, "name", "arguments", "uses")
    results, loose_results = _by_id(results, "content")
    schemas = tools.dropDuplicates(["name"]).select("name", "parameters")

    placed = calls.join(steps(calls), KEY, "left").join(
        results.select(*KEY, F.lit(True).alias("has_result"), F.col("turn").alias("answered"), "content"), KEY, "left")
    placed = placed.unionByName(loose_calls, allowMissingColumns=True).join(schemas, "name", "left").withColumn(
        "parsed", F.try_parse_json("arguments")).withColumn("given", F.try_variant_get("parsed", "$", "map<string,variant>"))
    problems = F.concat(
        F.when(F.col("fault").isNotNull(), F.array("fault")).when(F.col("step").isNull(), F.array(F.lit("circular uses"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("has_result").isNull(), F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(_problems(F.col("given"), F.col("parameters"))),
    )
    arguments = F.when(F.col("given").isNotNull(), F.col("parsed")).otherwise(F.col("arguments").cast("variant"))
    message = lambda *fields: F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    call = message(arguments.alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role"))
    answer = lambda content: message(content.alias("content"), F.col("call_id").alias("id"), F.lit("tool").alias("role"))
    part = lambda number, turn, message: F.struct(F.lit(number).alias("part"), turn.alias("turn"), message.alias("message"))
    parts = F.array(part(0, F.col("turn"), call), F.when(F.col("has_result"), part(1, F.col("answered"), answer(F.col("content")))))
    linked = placed.select(
        "conv_id", "step", F.col("turn").alias("call_turn"), "call_id", problems.alias("problems"), F.explode(F.array_compact(parts)).alias("p")
    ).select("conv_id", "step", "call_turn", "call_id", "p.part", "p.turn", "problems", "p.message")
    stray = results.join(calls.select(*KEY), KEY, "left_anti").withColumn("fault", F.lit("no call")).unionByName(loose_results).select(
        "conv_id", F.lit(None).cast("int").alias("step"), F.lit(None).cast(calls.schema["turn"].dataType).alias("call_turn"), "call_id",
        F.lit(1).alias("part"), "turn", F.array("fault").alias("problems"), answer(F.col("content")).alias("message"))
    return linked.unionByName(stray)
