"""Linking of tool calls with their results in chat logs, with built-in functions only.

Calls and results meet in a hash join on the conversation and the call's identifier, so a very
long conversation is spread over many tasks. A call may name an earlier call whose result it
uses; depths in this forest, found by pointer doubling, order the calls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.session import checkpoint_dir

# JSON types of arguments, and how schema_of_variant names them.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY<.*", "object": "OBJECT<.*"}
CALL = ["conv_id", "call_id"]


@dataclass(frozen=True)
class Parameter:
    kind: str  # one of TYPES
    required: bool = True


def call_depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, depth: 0 for a call that uses no other, else one more than the call it
    uses. Null marks calls in or behind a circle. Expects conv_id, call_id (unique) and after."""
    checkpoint_dir(calls.sparkSession)
    known = calls.select("conv_id", "call_id")
    parents = known.select("conv_id", F.col("call_id").alias("after")).withColumn("there", F.lit(True))
    state = calls.select("conv_id", "call_id", "after").join(parents, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("there"), F.col("after")).alias("up")).withColumn(
        "depth", F.col("up").isNotNull().cast("long")).checkpoint()
    open_calls = None
    while True:
        # Each round doubles the distance to `up`. A round that finishes no call leaves only circles.
        left = state.where("up is not null").count()
        if left in (0, open_calls):
            break
        open_calls = left
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = state.where("up is not null").join(above.hint("shuffle_hash"), ["conv_id", "up"]).select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        state = state.where("up is null").select("conv_id", "call_id", "up", "depth").union(moved).checkpoint()
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def argument_problems(tools: Mapping[str, Mapping[str, Parameter]], name: Column, text: Column, parsed: Column) -> Column:
    """What is wrong with the arguments, as an array of texts: no such tool, no JSON object, a
    missing, unknown or mistyped argument. A JSON null counts as missing."""
    checks = [F.when(name.isNull() | ~name.isin(*tools), F.lit("unknown tool")),
              F.when(parsed.isNull() | ~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("no JSON object"))]
    extra = F.array().cast("array<string>")
    for tool, parameters in tools.items():
        own = (name == tool) & parsed.isNotNull()
        for key, p in parameters.items():
            kind = F.schema_of_variant(F.try_variant_get(parsed, f"$['{key}']", "variant"))
            absent = kind.isNull() | (kind == "VOID")
            if p.required:
                checks.append(F.when(own & absent, F.lit(f"missing {key}")))
            checks.append(F.when(own & ~absent & ~kind.rlike(f"^({TYPES[p.kind]})$"), F.lit(f"{key} is no {p.kind}")))
        keys = F.coalesce(F.json_object_keys(text), F.array().cast("array<string>"))
        unknown = F.array_except(keys, F.array(*map(F.lit, parameters)).cast("array<string>"))
        extra = F.when(own, F.transform(F.array_sort(unknown), lambda k: F.concat(F.lit("unknown "), k))).otherwise(extra)
    return F.concat(F.array_compact(F.array(*checks)), extra)


def _numbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that have both ids, identical ones as one with their number n. k counts the rows
    of an id from 1, by turn."""
    merged = rows.where("conv_id is not null and call_id is not null").groupBy(*CALL, "turn", *columns).agg(
        F.count(F.lit(1)).alias("n"))
    return merged.withColumn("k", F.row_number().over(Window.partitionBy(*CALL).orderBy("turn", *columns)))


def _used_calls(asked: DataFrame) -> DataFrame:
    """conv_id, call_id, k and used: which call of the id in `after` a call uses, where several
    have that id. It is the last one up to the same turn; a call that names its own id uses
    one of an earlier turn."""
    shared = asked.where("k = 2").select("conv_id", F.col("call_id").alias("id"))
    there = asked.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(1).alias("place"), F.col("k").alias("there"),
                         F.lit(None).cast("string").alias("call_id"), F.lit(None).cast("int").alias("k"))
    users = asked.where("after is not null").select(
        "conv_id", F.col("after").alias("id"), "turn", F.when(F.col("after") == F.col("call_id"), 0).otherwise(2).alias("place"),
        F.lit(None).cast("int").alias("there"), "call_id", "k")
    so_far = Window.partitionBy("conv_id", "id").orderBy("turn", "place", "there").rowsBetween(Window.unboundedPreceding, 0)
    return there.union(users).join(shared, ["conv_id", "id"], "left_semi").withColumn(
        "used", F.last("there", ignorenulls=True).over(so_far)).where("k is not null").select(*CALL, "k", "used")


def _answers(asked: DataFrame, results: DataFrame) -> DataFrame:
    """The results with both ids and the number k of the call that each answers: the last call of
    its id up to its turn, unless a result between them did so already; then k is null."""
    merged = results.where("conv_id is not null and call_id is not null").groupBy(*CALL, "turn", "content").agg(
        F.count(F.lit(1)).alias("answers"), F.lit(1).alias("place"))
    events = merged.unionByName(asked.select(*CALL, "turn", "k", F.lit(0).alias("place")), allowMissingColumns=True)
    before = Window.partitionBy(*CALL).orderBy("turn", "place", "k", "content")
    return events.withColumn("k", F.lag("k").over(before)).where("place = 1").select(
        *CALL, "k", F.col("turn").alias("answer_turn"), "answers", "content", F.lit(True).alias("answered"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping[str, Parameter]]) -> DataFrame:
    """One row for each call, and for each result of a call that isn't there.

    calls: conv_id, turn, call_id, after (a call whose result this one uses, or null), name,
    arguments (JSON). results: conv_id, turn, call_id, content. Other columns are ignored.
    Returns conv_id, depth, turn, call_id, status, problems and message. In the order of
    depth, turn and call_id, each call follows the one it uses. `status` is ok, invalid
    (see problems), unanswered, unasked (a result alone) or circular. `message` is
    canonical JSON: keys sorted, no white space.

    Identical calls or results count as one, and problems says "repeated". Where others share
    an id, a result answers the last call of its id before it, so a missing result moves no
    other. A second result of one call is unasked. Rows without a conversation or call id can't
    be linked, and each stays as a row of its own."""
    asked = _numbered(calls, ["after", "name", "arguments"]).withColumn("asked", F.lit(True)).checkpoint()
    answered = _answers(asked, results)
    one = lambda name, k: F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("id"), k.alias("k")))
    depths = call_depths(asked.join(_used_calls(asked), [*CALL, "k"], "left").select(
        "conv_id", one("call_id", F.col("k")).alias("call_id"), one("after", F.coalesce("used", F.lit(1))).alias("after"))).select(
        "conv_id", F.col("call_id.id").alias("call_id"), F.col("call_id.k").alias("k"), "depth")
    placed = asked.join(depths.hint("shuffle_hash"), [*CALL, "k"], "left")
    loose = lambda rows: rows.where("conv_id is null or call_id is null")
    both = placed.join(answered.hint("shuffle_hash"), [*CALL, "k"], "full").unionByName(
        loose(calls).select(*CALL, "turn", "after", "name", "arguments", F.lit(True).alias("asked")), allowMissingColumns=True).unionByName(
        loose(results).select(*CALL, F.col("turn").alias("answer_turn"), "content", F.lit(True).alias("answered")), allowMissingColumns=True)
    parsed = F.try_parse_json("arguments")
    found = both.select(
        *CALL, F.coalesce("turn", "answer_turn").alias("turn"), "depth", "asked", "answered", "after", "name", "content", parsed.alias("parsed"),
        F.concat(
            F.when(F.col("asked"), argument_problems(tools, F.col("name"), F.col("arguments"), parsed)).otherwise(F.array().cast("array<string>")),
            F.when((F.col("n") > 1) | (F.col("answers") > 1), F.array(F.lit("repeated"))).otherwise(F.array().cast("array<string>")),
        ).alias("problems"))
    status = (F.when(F.col("asked").isNull(), "unasked").when(F.col("depth").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "circular")
              .when(F.size("problems") > 0, "invalid").when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")),
                        {"ignoreNullFields": "false"})
    return found.select("conv_id", "depth", "turn", "call_id", status.alias("status"), "problems", message.alias("message"))
