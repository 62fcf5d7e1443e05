"""Tool calls of conversations linked with their results, checked and ordered.

Calls and results meet by identifier in a hash join.  A call comes after all
calls whose results its arguments refer to, its arguments are checked against
the schema of its tool, and every call with its result becomes one line of
canonical JSON: sorted keys, no spare white space.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.sinks import materialize

KEY = ["conv_id", "call_id"]


def _problems(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Problems of each call's arguments by name: missing, unknown or of another type."""
    wanted = calls.select(*KEY, "tool").join(schemas, "tool").select(*KEY, "parameter", "type", "required")
    given = (
        calls.select(*KEY, F.explode(F.map_entries(F.try_variant_get("parsed", "$", "map<string,variant>"))).alias("e"))
        .select(*KEY, F.col("e.key").alias("parameter"), F.schema_of_variant("e.value").alias("given"))
    )
    kind = (
        F.when(F.col("given") == "BIGINT", "integer").when(F.col("given").rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(F.col("given") == "STRING", "string").when(F.col("given") == "BOOLEAN", "boolean")
        .when(F.col("given").startswith("ARRAY"), "array").when(F.col("given").startswith("OBJECT"), "object").otherwise("null")
    )
    fits = (kind == F.col("type")) | ((F.col("type") == "number") & (kind == "integer"))
    problem = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown "), "parameter"))
        .when(F.col("given").isNull(), F.when(F.col("required"), F.concat(F.lit("missing "), "parameter")))
        .when(~fits, F.concat(F.lit("not "), "type", F.lit(" "), "parameter"))
    )
    return (
        wanted.join(given, [*KEY, "parameter"], "full").select(*KEY, problem.alias("problem")).where("problem IS NOT NULL")
        .groupBy(*KEY).agg(F.sort_array(F.collect_set("problem")).alias("problems"))
    )


def _levels(calls: DataFrame, references: DataFrame) -> DataFrame:
    """Length of the longest chain of references below each call; calls in or behind a circle have none.

    Every round settles the calls that refer to settled ones only, so there
    are as many rounds as the longest chain has calls.
    """
    edges = references.join(calls.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"]).distinct()
    open_edges = materialize(edges)
    settled = materialize(calls.join(open_edges, KEY, "left_anti").select(*KEY, F.lit(0).alias("level")))
    level, newest = 0, settled
    while not newest.isEmpty() and not open_edges.isEmpty():
        done = newest.select("conv_id", F.col("call_id").alias("needs"))
        rest = materialize(open_edges.join(done, ["conv_id", "needs"], "left_anti"))
        level += 1
        newest = materialize(
            open_edges.select(*KEY).distinct().join(rest, KEY, "left_anti").select(*KEY, F.lit(level).alias("level"))
        )
        settled, open_edges = settled.union(newest), rest
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its place in the conversation, its problems and its canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``tool`` and JSON text
    in ``arguments``; an argument ``{"$ref": id}`` stands for the result of
    another call.  ``results`` has ``conv_id``, ``call_id``, ``turn`` and
    ``content``.  ``schemas`` has ``tool``, ``parameter``, ``type`` (a JSON
    type name) and ``required``.

    Of repeated calls or results with one identifier the first turn counts,
    then the smallest text.  Calls without an identifier or conversation are
    left out.  A call without a result has a null ``content``; unreadable
    arguments, unknown tools and circular references are problems.  Other
    columns are ignored.
    """
    calls = materialize(
        calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*KEY)
        .agg(F.min(F.struct("turn", "tool", "arguments")).alias("c")).select(*KEY, "c.*")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("parsed", F.when(F.schema_of_variant("parsed").startswith("OBJECT"), F.col("parsed")))
    )
    answers = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("r")).select(*KEY, "r.content")
    references = (
        calls.select(*KEY, F.explode(F.map_values(F.try_variant_get("parsed", "$", "map<string,variant>"))).alias("v"))
        .select(*KEY, F.try_variant_get("v", "$['$ref']", "string").alias("needs")).where("needs IS NOT NULL")
    )
    known = schemas.select("tool").distinct().withColumn("known", F.lit(True))
    none = F.array().cast("array<string>")
    linked = (
        calls.join(answers, KEY, "left").join(_levels(calls, references), KEY, "left").join(_problems(calls, schemas), KEY, "left")
        .join(known, "tool", "left")
        .withColumn("problems", F.concat(
            F.when(F.col("parsed").isNull(), F.array(F.lit("unreadable arguments"))).otherwise(none),
            F.when(F.col("known").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.coalesce("problems", none)),
            F.when(F.col("level").isNull(), F.array(F.lit("circular reference"))).otherwise(none),
        ))
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("level").asc_nulls_last(), "turn", "call_id")
    line = F.concat(
        F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), F.lit("null")),
        F.lit(',"id":'), _quoted("call_id"),
        F.lit(',"result":'), F.coalesce(_quoted("content"), F.lit("null")),
        F.lit(',"tool":'), F.coalesce(_quoted("tool"), F.lit("null")), F.lit("}"),
    )
    return linked.select(
        "conv_id", F.row_number().over(order).alias("position"), "call_id", "tool", "turn", "level",
        F.col("content").isNotNull().alias("answered"), (F.size("problems") == 0).alias("valid"), "problems",
        line.alias("message"),
    )


def _quoted(name: str):
    """A text column as a JSON string."""
    inner = F.to_json(F.struct(F.col(name).cast("string").alias("v")))
    return F.when(F.col(name).isNotNull(), F.substring(inner, F.lit(6), F.length(inner) - 6))
