"""Growth of categories within cities between two quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import filled_category
from marketlens.sources.sinks import materialize


def city_category_growth(purchases: DataFrame) -> DataFrame:
    """Revenue per city and category in the first and the last full quarter.

    A quarter is full when each of its months has a purchase anywhere; with
    fewer than two such quarters the result is empty.  ``growth_pct`` is null
    without a positive first revenue, ``share_change`` (the category's share
    of the city's revenue, in percentage points) without a positive revenue
    of the city in both quarters.
    """
    quarter = F.date_trunc("quarter", "purchase_date").cast("date")
    monthly = materialize(
        purchases.filter(F.col("purchase_date").isNotNull())
        .groupBy(
            quarter.alias("quarter"), F.month("purchase_date").alias("month"), "city_id",
            filled_category("category").alias("category"),
        )
        .agg(F.sum("purchase_amount").alias("revenue"))
    )
    full = monthly.groupBy("quarter").agg(F.countDistinct("month").alias("months")).filter("months = 3")
    ends = full.agg(F.min("quarter").alias("first_quarter"), F.max("quarter").alias("last_quarter")).first()
    first, last = (F.lit(day).cast("date") for day in (ends.first_quarter, ends.last_quarter))

    def revenue(day):
        return F.coalesce(F.sum(F.when(F.col("quarter") == day, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")

    groups = (
        monthly.filter(F.col("quarter").isin(first, last) & (first < last))
        .groupBy("city_id", "category").agg(revenue(first).alias("first_revenue"), revenue(last).alias("last_revenue"))
    )
    before, after = F.col("first_revenue").cast("double"), F.col("last_revenue").cast("double")
    city = Window.partitionBy("city_id")
    city_before, city_after = (F.sum(name).over(city).cast("double") for name in ("first_revenue", "last_revenue"))
    return groups.select(
        "city_id", "category", first.alias("first_quarter"), last.alias("last_quarter"), "first_revenue", "last_revenue",
        F.when(before > 0, (after - before) / before * 100).alias("growth_pct"),
        F.when((city_before > 0) & (city_after > 0), after / city_after * 100 - before / city_before * 100).alias("share_change"),
    )
