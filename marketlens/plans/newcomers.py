"""What merchants that open during the period earn month by month."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import money, month_start, ratio
from marketlens.operators.ranking import dominant_value
from marketlens.sources.sinks import materialize


def newcomer_revenue_curve(purchases: DataFrame) -> DataFrame:
    """Revenue of newcomers per city and month since their start.

    A newcomer is a merchant without purchases in the first month of the
    data; ids that differ only in the case of a-z or in spaces at the ends are
    one merchant.  It belongs to the city where most of its purchases are, and
    its months run from 1 to the end of the data.  ``newcomers`` counts all that reach a
    month, with sales or without, ``selling`` those with a purchase in it.

    Purchases are reduced to merchants, months and cities first.  How many
    newcomers reach a month follows from how many started when, so months
    without sales are never made per merchant.
    """
    merchant = F.translate(F.btrim("merchant_id", F.lit(" ")), ascii_lowercase, ascii_uppercase)
    monthly = materialize(
        purchases.where("merchant_id IS NOT NULL AND purchase_date IS NOT NULL")
        .groupBy(merchant.alias("merchant"), month_start("purchase_date").alias("month"), "city_id")
        .agg(F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    )
    period = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    first, last = F.lit(period.first).cast("date"), F.lit(period.last).cast("date")
    starts = monthly.groupBy("merchant").agg(F.min("month").alias("start")).where(F.col("start") > first)
    per_city = monthly.where("city_id IS NOT NULL").groupBy("merchant", "city_id").agg(F.sum("rows").alias("rows"))
    newcomers = materialize(starts.join(dominant_value(per_city, ["merchant"], "city_id", "rows"), "merchant").drop("rows"))

    reached = newcomers.groupBy("city_id", "start").agg(F.count(F.lit(1)).alias("newcomers"))
    months = F.months_between(last, "start").cast("int") + 1
    reached = (
        reached.select("city_id", "newcomers", F.explode(F.sequence(F.lit(1), months)).alias("month_no"))
        .groupBy("city_id", "month_no").agg(F.sum("newcomers").alias("newcomers"))
    )
    sales = (
        monthly.groupBy("merchant", "month").agg(F.sum("revenue").alias("revenue")).join(newcomers, "merchant")
        .groupBy("city_id", (F.months_between("month", "start").cast("int") + 1).alias("month_no"))
        .agg(F.count(F.lit(1)).alias("selling"), F.sum("revenue").alias("revenue"))
    )
    return (
        reached.join(sales, ["city_id", "month_no"], "left")
        .withColumns({"selling": F.coalesce("selling", F.lit(0)), "revenue": money(F.coalesce("revenue", F.lit(0)))})
        .select("city_id", "month_no", "newcomers", "selling", "revenue", ratio("revenue", "newcomers").alias("revenue_per_newcomer"))
    )
