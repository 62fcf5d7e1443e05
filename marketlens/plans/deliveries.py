"""Taking in a late delivery of purchases.

Systems send rows again, so a delivery is compared with the history before
its rows are added.  Purchases have no row id: a delivered row counts as sent
again when the history holds a row that equals it in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import money, month_start
from marketlens.operators.cleaning import clean_purchases
from marketlens.operators.matching import possible_matches
from marketlens.plans.publish import publish_reports
from marketlens.plans.quality import same_rows
from marketlens.sources.readers import read_purchases
from marketlens.sources.schemas import PURCHASE_COLUMNS
from marketlens.sources.sinks import materialize, write_table


def with_resent(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """The delivery with the column ``resent``: whether the history holds an equal row.

    The history is first cut down to rows that may equal a delivered one, so
    that only a small part of it is shuffled.
    """
    candidates = possible_matches(history, delivery, PURCHASE_COLUMNS)
    known = candidates.select(PURCHASE_COLUMNS).distinct().withColumn("_known", F.lit(True)).alias("h")
    marked = delivery.alias("d").join(known, same_rows("d", "h", PURCHASE_COLUMNS), "left")
    return marked.select("d.*", F.col("_known").isNotNull().alias("resent"))


def new_rows(history: DataFrame, delivery: DataFrame, shift_hours: int = 0) -> DataFrame:
    """The delivered rows that the history lacks, with their times moved by some hours."""
    moved = F.col("purchase_date") + F.make_dt_interval(hours=F.lit(shift_hours))
    return with_resent(history, delivery).where("NOT resent").drop("resent").withColumn("purchase_date", moved)


def take_in_delivery(
    history: DataFrame, delivery: DataFrame, merchants: DataFrame, path: str, reports_root: str, run_id: str | None = None
) -> DataFrame:
    """Store the history with the delivery's new rows at ``path``, publish the reports from it, and
    return what happened per month.

    ``path`` must not be where the history lies, which stays as it is.  The
    result has one row per month of a purchase in either table, undated ones
    as month null: ``history_rows``, ``resent_rows``, ``added_rows`` and the
    ``revenue`` of history and added rows.  Taking in the same delivery again
    adds nothing.
    """
    spark = history.sparkSession
    marked = materialize(with_resent(history, delivery))
    write_table(history.unionByName(marked.where("NOT resent").drop("resent")), path)
    extended = read_purchases(spark, path)
    # Cleaning keeps each row in its place, so the reports read the stored history itself.
    publish_reports(extended, merchants, reports_root, run_id, fact=clean_purchases(extended, merchants))
    month = month_start("purchase_date").alias("month")
    stored = extended.groupBy(month).agg(F.count(F.lit(1)).alias("rows"), F.sum("purchase_amount").alias("revenue"))
    delivered = marked.groupBy(month).agg(F.count_if("resent").alias("resent"), F.count_if(~F.col("resent")).alias("added"))
    none = F.lit(0).cast("bigint")
    both = stored.select("month", "rows", "revenue", none.alias("resent"), none.alias("added")).unionByName(
        delivered.select("month", none.alias("rows"), F.lit(None).cast("decimal(28,2)").alias("revenue"), "resent", "added")
    )
    return both.groupBy("month").agg(
        (F.sum("rows") - F.sum("added")).alias("history_rows"), F.sum("resent").alias("resent_rows"),
        F.sum("added").alias("added_rows"), money(F.sum("revenue")).alias("revenue"),
    )
