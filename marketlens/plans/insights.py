"""Decision summaries built on the reports: seasonal extremes, the affinity
rate of the busiest merchants, the installment decision and a market-entry
shortlist.  Each reduces a small aggregated table to a few rows."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import UNKNOWN_ID, WITH_INSTALLMENTS, format_thousands, month_label, percent
from marketlens.operators.cleaning import with_buckets
from marketlens.operators.ranking import top_k
from marketlens.sources.sinks import materialize
from marketlens.plans.reports import (
    AFFINITY_MATCH,
    DEFAULT_RATE,
    MARGIN,
    UNPAID_SHARE,
    city_category_affinity,
    kpi_sets,
)

# Opening windows that the advice chooses from, as first hour and closing hour.
ADVISED_WINDOWS = ((8, 22), (9, 21), (10, 20))


def seasonal_extremes(purchases: DataFrame) -> DataFrame:
    """Peak and slowest month by revenue, ties to the earliest month, with
    the uplift from slowest to peak; no row when no month has revenue."""
    months = (
        with_buckets(purchases)
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("purchase_amount").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    peak = F.min(F.struct((-F.col("revenue")).alias("k"), F.col("month"), F.col("revenue")))
    slow = F.min(F.struct(F.col("revenue").alias("k"), F.col("month"), F.col("revenue")))
    extremes = months.agg(peak.alias("p"), slow.alias("s")).filter(F.col("p").isNotNull())
    uplift = percent(F.col("p.revenue") - F.col("s.revenue"), "s.revenue", 1)
    return extremes.select(
        F.col("p.month").alias("peak_month"),
        month_label("p.month").alias("peak_label"),
        F.col("p.revenue").alias("peak_revenue"),
        F.col("s.month").alias("slow_month"),
        month_label("s.month").alias("slow_label"),
        F.col("s.revenue").alias("slow_revenue"),
        uplift.alias("uplift_pct"),
    )


def affinity_rate(affinity: DataFrame) -> DataFrame:
    """One row: compared merchants, how many match their main city's
    dominant category, and the share (null when none were compared)."""
    counts = affinity.agg(
        F.count(F.lit(1)).alias("merchants"),
        F.count_if(F.col("correlation") == AFFINITY_MATCH).alias("matching"),
    )
    return counts.select(
        "merchants", "matching", percent("matching", "merchants", 1).alias("match_pct")
    )


def busiest_merchant_affinity_rate(purchases: DataFrame, k: int = 20) -> DataFrame:
    """:func:`affinity_rate` of the ``k`` busiest merchant ids."""
    return affinity_rate(city_category_affinity(purchases, k))


def installment_summary(
    purchases: DataFrame,
    margin: float = MARGIN,
    default_rate: float = DEFAULT_RATE,
    unpaid_share: float = UNPAID_SHARE,
) -> DataFrame:
    """One row deciding on installment payments: their share of rows, the
    net profit they add, the default loss as a share of gross profit, and
    ``accept`` when that net profit is positive."""
    flag = F.col("installments") > 1
    sums = purchases.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(flag).alias("_inst"),
        F.sum(F.when(flag, F.col("purchase_amount"))).alias("_rev"),
    )
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("double")
    gross = revenue * margin
    loss = gross * default_rate * unpaid_share
    out = sums.select(
        percent("_inst", "_rows", 1).alias("installment_share_pct"),
        (gross - loss).alias("added_net_profit"),
        percent(loss, gross, 2).alias("loss_share_pct"),
    )
    return out.withColumn("accept", F.col("added_net_profit") > 0)


def market_shortlist(purchases: DataFrame, n_cities: int = 3, n_categories: int = 2) -> DataFrame:
    """The ``n_cities`` cities and ``n_categories`` categories with most
    revenue, ranked within their kind; ties by value ascending.

    Both rankings come from one grouping-sets aggregate (by city and by
    category), so purchases are scanned once.
    """
    fact = with_buckets(purchases)
    totals = materialize(
        fact.groupingSets([["city_id"], ["category"]], "city_id", "category").agg(
            F.sum("purchase_amount").alias("revenue"),
            F.count(F.lit(1)).alias("transactions"),
            F.grouping_id().alias("_set"),
        )
    )
    cities = totals.filter((F.col("_set") == 1) & F.col("city_id").isNotNull())
    categories = totals.filter(F.col("_set") == 2)
    city_picks = top_k(
        cities, [F.col("revenue").desc_nulls_last(), F.col("city_id").asc()], n_cities
    ).select(
        F.lit("city").alias("kind"),
        F.col("rank").cast("int").alias("rank"),
        F.col("city_id").cast("string").alias("value"),
        "revenue",
        "transactions",
    )
    category_picks = top_k(
        categories, [F.col("revenue").desc_nulls_last(), F.col("category").asc()], n_categories
    ).select(
        F.lit("category").alias("kind"),
        F.col("rank").cast("int").alias("rank"),
        F.col("category").alias("value"),
        "revenue",
        "transactions",
    )
    return city_picks.unionByName(category_picks)


def _picks(candidates: DataFrame, label: Column, order: list[Column], areas: list[str]) -> DataFrame:
    """The best candidates with an amount, one for each of ``areas`` in turn."""
    best = top_k(candidates.where("revenue IS NOT NULL"), order, len(areas))
    area = F.element_at(F.array(*[F.lit(a) for a in areas]), F.col("rank").cast("int"))
    return best.select(area.alias("area"), label.alias("recommendation"), F.col("revenue").alias("amount"))


def entry_recommendations(
    purchases: DataFrame,
    windows: tuple[tuple[int, int], ...] = ADVISED_WINDOWS,
    margin: float = MARGIN,
    default_rate: float = DEFAULT_RATE,
    unpaid_share: float = UNPAID_SHARE,
) -> DataFrame:
    """The advice to a new merchant: one row per area with the pick and the money behind it.

    Areas are the first and second city and category by revenue, the month
    with most revenue, the opening window with most revenue in all and per
    open hour, and whether installments leave a profit after expected
    defaults.  An area without any amount keeps its row with both columns
    null.  Ties go to the smaller id or text, the earlier month and the
    shorter window.

    All figures come from one aggregate over purchases.
    """
    revenue = F.col("revenue")
    fact = purchases.where("purchase_amount IS NOT NULL").withColumn("category", F.coalesce("category", F.lit("")))
    sets = kpi_sets(fact)
    cities = sets["city_category"].where(F.col("city_id") != UNKNOWN_ID).groupBy("city_id").agg(F.sum("revenue").alias("revenue"))
    # Revenue of each window and, on a common scale without fractions, per open hour.
    scale = lcm(*(end - begin for begin, end in windows))
    hours = sets["hour"].agg(*[
        F.sum(F.when((F.col("hour") >= begin) & (F.col("hour") < end), revenue)).alias(f"{begin}-{end}") for begin, end in windows
    ])
    rows = F.array(*[
        F.struct(
            F.lit(f"{begin}-{end}").alias("window"), F.lit(end - begin).alias("open"), F.col(f"`{begin}-{end}`").alias("revenue"),
            (F.col(f"`{begin}-{end}`") * F.lit(scale // (end - begin))).alias("per_hour"),
        ) for begin, end in windows
    ])
    hours = hours.select(F.inline(rows))
    kept = Decimal(str(margin)) * (1 - Decimal(str(default_rate)) * Decimal(str(unpaid_share)))
    profit = (
        sets["installment_type"].where(F.col("installment_type") == WITH_INSTALLMENTS)
        .select((revenue.cast("decimal(26,2)") * F.lit(kept)).alias("revenue"))
    )
    found = [
        _picks(cities, F.concat(F.lit("City "), F.col("city_id")), [revenue.desc(), F.col("city_id")], ["Primary City", "Secondary City"]),
        _picks(
            sets["category"].where("category <> ''"), F.concat(F.lit("Category "), F.col("category")),
            [revenue.desc(), F.col("category")], ["Primary Category", "Secondary Category"],
        ),
        _picks(sets["month"].where("month IS NOT NULL"), month_label("month"), [revenue.desc(), F.col("month")], ["Seasonal Strategy"]),
        _picks(hours, F.col("window"), [revenue.desc(), F.col("open")], ["Operating Hours (Max Revenue)"]),
        _picks(hours, F.col("window"), [F.col("per_hour").desc(), F.col("open")], ["Operating Hours (Efficient)"]),
        _picks(profit, F.when(revenue > 0, "Accept").otherwise("Reject"), [revenue.desc()], ["Installments"]),
    ]
    texts = reduce(DataFrame.unionAll, [format_thousands(f, "amount", decimals=2) for f in found])
    areas = [
        "Primary City", "Secondary City", "Primary Category", "Secondary Category", "Seasonal Strategy",
        "Operating Hours (Max Revenue)", "Operating Hours (Efficient)", "Installments",
    ]
    every = purchases.sparkSession.createDataFrame([(a,) for a in areas], "area string")
    return every.join(texts, "area", "left").select("area", "recommendation", "amount")
