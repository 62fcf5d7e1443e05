"""Comparison of two published report runs, file against file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.publish import REPORTS, read_csv_report


def _as_text_rows(published: DataFrame, report: str, side: str) -> DataFrame:
    text = F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in published.columns])
    return published.select(F.lit(report).alias("report"), F.lit(side).alias("side"), text.alias("row"))


def compare_runs(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Rows that two run folders share, and those that only one of them has, per report.

    Rows are compared as published: order does not matter, null equals the
    empty text, other text compares exactly, and each row pairs with at most
    one equal row of the other run.  All reports have a line, also empty ones.
    A report whose columns differ between the runs raises ``ValueError``.
    Both folders are only read.
    """
    sides = []
    for report in REPORTS:
        before, after = (read_csv_report(spark, f"{folder}/{report}") for folder in (first, second))
        if before.columns != after.columns:
            raise ValueError(f"{report}: columns differ, {before.columns} and {after.columns}")
        sides += [_as_text_rows(before, report, "first"), _as_text_rows(after, report, "second")]
    rows = reduce(DataFrame.unionAll, sides)
    copies = rows.groupBy("report", "row").agg(
        F.count_if(F.col("side") == "first").alias("before"), F.count_if(F.col("side") == "second").alias("after")
    )
    both = F.least("before", "after")
    counted = copies.groupBy("report").agg(
        F.sum(both).alias("unchanged_rows"), F.sum(F.col("before") - both).alias("removed_rows"),
        F.sum(F.col("after") - both).alias("added_rows"),
    )
    names = spark.createDataFrame([(r,) for r in REPORTS], "report string")
    return names.join(counted, "report", "left").na.fill(0)
