"""Links tool calls of conversations with their results and writes them as canonical JSON. Built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import saved

#: JSON types and how Spark names what it finds in a variant.
JSON_TYPES = {"integer": "BIGINT|DECIMAL\\(\\d+, *0\\)", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "string": "STRING",
              "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that need no other, else one more than the highest they need.

    ``calls`` has ``needs``, the ids of calls whose results it uses; ids that the conversation
    lacks do not count. Calls in a circle of needs get no row. Each round settles one level of all
    conversations together, so there are as many rounds as the longest chain has calls.
    """
    ids = calls.select("conv_id", "call_id")
    needs = calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
    needs = saved(needs.join(ids.withColumnRenamed("call_id", "need"), ["conv_id", "need"]), "needs")
    left, out, level = saved(ids, "calls-left"), None, 0
    while True:
        waiting = needs.select("conv_id", "call_id").distinct()
        ready = saved(left.join(waiting, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(level)), "calls-ready")
        out = ready if out is None else out.union(ready)
        if ready.isEmpty() or needs.isEmpty():
            return out
        done = ready.drop("level")
        left = saved(left.join(done, ["conv_id", "call_id"], "left_anti"), "calls-left")
        needs = saved(needs.join(done.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_anti"), "needs")
        level += 1


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in words; ``parameters`` lists ``name, type, required``."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kinds = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.filter(parameters, lambda p: F.map_contains_key(given, p["name"]) & ~F.regexp_like(
        F.schema_of_variant(given[p["name"]]), F.concat(F.lit("^("), F.element_at(kinds, p["type"]), F.lit(")$"))))
    extra = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))
    errors = F.concat(missing, F.transform(wrong, lambda p: F.concat(p["name"], F.lit(" is not of type "), p["type"])),
                      F.transform(extra, lambda n: F.concat(F.lit("unknown "), n)))
    return F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(
        given.isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(F.array_sort(errors))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, with its result, its place in the order of needs, its errors and its canonical JSON.

    ``calls`` has ``conv_id, call_id, position, tool, arguments`` (JSON text), ``results`` has ``conv_id,
    call_id, position, content`` and ``schemas`` has ``tool, name, type, required``. An argument
    that holds ``{{id}}`` uses the result of the call with that id. Within a conversation, ordering by
    ``level, position`` puts every call after those it needs; a call in a circle of needs has a null level.

    Of calls, or results, that share conversation and id the first position counts, so repeated
    deliveries are linked once. Rows without a conversation or id cannot be linked and are left out. Canonical JSON has
    sorted keys and no spaces; arguments that cannot be parsed are null there and named in ``errors``.
    """
    first = lambda df, *rest: df.filter("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("position", *rest)).alias("_first")).select("conv_id", "call_id", "_first.*")
    calls = saved(first(calls, "tool", "arguments").withColumn(
        "needs", F.coalesce(F.regexp_extract_all("arguments", F.lit(r"\{\{([^{}]+)\}\}"), F.lit(1)), F.array().cast("array<string>"))), "calls")
    tools = schemas.filter("tool is not null and name is not null").distinct().groupBy("tool").agg(
        F.collect_list(F.struct("name", F.coalesce("type", F.lit("string")).alias("type"), F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    answers = first(results, "content").select("conv_id", "call_id", F.col("content").alias("result"), F.lit(True).alias("answered"))
    linked = calls.join(answers.hint("shuffle_hash"), ["conv_id", "call_id"], "left").join(call_levels(calls), ["conv_id", "call_id"], "left")
    linked = linked.join(tools, "tool", "left").withColumn("parsed", F.try_parse_json("arguments"))
    record = F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("result").alias("result"))
    return linked.select(
        "conv_id", "call_id", "level", "position", "tool", F.coalesce("answered", F.lit(False)).alias("answered"),
        argument_errors(F.col("parsed"), F.col("parameters")).alias("errors"), F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))
