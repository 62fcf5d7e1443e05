"""Merchant views: main city and category, busiest merchants, revenue to
date, market entry over time and comparison with the local market.

Each starts by reducing purchases to small (merchant, key) groups with a
partial aggregate, so the merchant holding a large share of all rows costs
one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import money, percent, ratio
from marketlens.operators.aggregates import rollup_measures, sales_measures
from marketlens.operators.cleaning import attach_names, merchant_dimension, with_buckets
from marketlens.operators.ranking import dominant_value, top_k
from marketlens.sources.sinks import materialize


def merchant_top_category(purchases: DataFrame) -> DataFrame:
    """Per merchant id (null id included): rows, the category with most rows
    (ties to the smaller category), its rows and the number of categories."""
    pairs = with_buckets(purchases).groupBy("merchant_id", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    merchant = Window.partitionBy("merchant_id")
    ranked = pairs.select(
        "*",
        F.sum("n").over(merchant).alias("transactions"),
        F.count(F.lit(1)).over(merchant).alias("category_count"),
        F.row_number().over(merchant.orderBy(F.col("n").desc(), F.col("category").asc())).alias("_pick"),
    )
    return ranked.filter(F.col("_pick") == 1).select(
        "merchant_id",
        "transactions",
        F.col("category").alias("top_category"),
        F.col("n").alias("top_category_sales"),
        "category_count",
    )


def merchant_top_city(purchases: DataFrame) -> DataFrame:
    """Per merchant id: rows, the city with most rows (null city a
    candidate; ties to the smaller id, null last), its rows and the number of
    non-null cities."""
    pairs = purchases.groupBy("merchant_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
    merchant = Window.partitionBy("merchant_id")
    order = merchant.orderBy(F.col("n").desc(), F.col("city_id").asc_nulls_last())
    ranked = pairs.select(
        "*",
        F.sum("n").over(merchant).alias("transactions"),
        F.count("city_id").over(merchant).alias("city_count"),
        F.row_number().over(order).alias("_pick"),
    )
    return ranked.filter(F.col("_pick") == 1).select(
        "merchant_id",
        "transactions",
        F.col("city_id").alias("top_city"),
        F.col("n").alias("top_city_sales"),
        "city_count",
    )


def top_k_merchants(purchases: DataFrame, merchants: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchant ids with most rows (null id competes for a slot),
    with name, rows and revenue; names are attached to the ``k`` rows only."""
    totals = purchases.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("purchase_amount").alias("revenue")
    )
    best = top_k(totals, [F.col("transactions").desc(), F.col("merchant_id").asc_nulls_last()], k)
    named = attach_names(best, merchant_dimension(merchants), name_col="merchant")
    return named.select("rank", "merchant_id", "merchant", "transactions", "revenue").orderBy("rank")


def merchant_monthly_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue and rows per (merchant, month) with the merchant's revenue to
    date; the null-month row gets no running total."""
    monthly = with_buckets(purchases).groupBy("merchant_id", "month").agg(
        F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )
    to_date = Window.partitionBy("merchant_id").orderBy(F.col("month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dated = F.when(F.col("month").isNotNull(), F.col("revenue"))
    running = F.when(F.col("month").isNotNull(), money(F.sum(dated).over(to_date)))
    return monthly.select(
        "merchant_id", "month", "revenue", "transactions", running.alias("revenue_to_date")
    )


def new_merchants_by_month(purchases: DataFrame) -> DataFrame:
    """Active and first-seen merchant ids per month, with the revenue the
    new ids bring in their first month."""
    rows = with_buckets(purchases).filter(
        F.col("merchant_id").isNotNull() & F.col("month").isNotNull()
    )
    per_month = rows.groupBy("merchant_id", "month").agg(F.sum("purchase_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("merchant_id"))
    flagged = per_month.withColumn("_new", F.col("month") == first)
    return flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_merchants"),
        F.count_if("_new").alias("new_merchants"),
        money(F.sum(F.when(F.col("_new"), F.col("revenue")))).alias("new_merchant_revenue"),
    )


def merchant_vs_market(purchases: DataFrame) -> DataFrame:
    """Each identified merchant against its main city: its revenue, average
    ticket and share there versus the city's average ticket."""
    pairs = materialize(purchases.groupBy("merchant_id", "city_id").agg(*sales_measures()))
    main = dominant_value(
        pairs.filter(F.col("merchant_id").isNotNull()),
        ["merchant_id"],
        "city_id",
        "transactions",
        carry=("revenue", "amounts"),
    ).filter(F.col("city_id").isNotNull())
    cities = (
        pairs.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(*rollup_measures())
        .select(
            "city_id",
            F.col("revenue").alias("city_revenue"),
            ratio("revenue", "amounts").alias("city_avg_ticket"),
        )
    )
    joined = main.join(cities, "city_id")
    merchant_ticket = ratio("revenue", "amounts")
    return joined.select(
        "merchant_id",
        F.col("city_id").alias("top_city"),
        F.col("revenue").alias("merchant_revenue"),
        merchant_ticket.alias("merchant_avg_ticket"),
        "city_avg_ticket",
        ratio(merchant_ticket, "city_avg_ticket").alias("ticket_ratio"),
        percent("revenue", "city_revenue", None).alias("revenue_share_pct"),
    )


def merchant_churn_by_month(purchases: DataFrame) -> DataFrame:
    """Per month with dated, identified purchases: active merchant ids and
    those of them with no purchase in the following calendar month.  The
    last month has a null churn count, since its next month is not seen."""
    active = materialize(
        with_buckets(purchases)
        .filter(F.col("merchant_id").isNotNull() & F.col("month").isNotNull())
        .select("merchant_id", "month")
        .distinct()
    )
    next_month = active.select("merchant_id", F.add_months("month", -1).alias("month"))
    stayed = active.join(next_month.withColumn("_stays", F.lit(True)), ["merchant_id", "month"], "left")
    last = active.agg(F.max("month")).scalar()
    per_month = stayed.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_merchants"),
        F.count_if(F.col("_stays").isNull()).alias("_gone"),
    )
    return per_month.select(
        "month",
        "active_merchants",
        F.when(F.col("month") < last, F.col("_gone")).alias("churned_merchants"),
    )


# Months after the first purchase at which retention is measured.
RETENTION_OFFSETS = (1, 3, 6)


def merchant_retention_cohorts(purchases: DataFrame, offsets=RETENTION_OFFSETS) -> DataFrame:
    """Merchants grouped by the month of their first purchase (cohort), with
    how many of them buy again exactly ``k`` months later for each offset
    ``k`` and that share; null when the month ``k`` after the cohort lies
    beyond the last month with sales.

    Purchases are reduced to distinct (merchant, month) pairs first; each
    pair is tagged with its distance from the merchant's first month by a
    window over that merchant's few months.
    """
    active = materialize(
        with_buckets(purchases)
        .filter(F.col("merchant_id").isNotNull() & F.col("month").isNotNull())
        .select("merchant_id", "month")
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("merchant_id"))
    aged = active.select(
        F.col("merchant_id"),
        first.alias("cohort_month"),
        F.months_between("month", first).cast("int").alias("_age"),
    )
    last = active.agg(F.max("month")).scalar()
    counts = aged.groupBy("cohort_month").agg(
        F.count_if(F.col("_age") == 0).alias("merchants"),
        *[F.count_if(F.col("_age") == k).alias(f"_n{k}") for k in offsets],
    )
    columns = ["cohort_month", "merchants"]
    for k in offsets:
        seen = F.add_months("cohort_month", k) <= last
        columns.append(F.when(seen, F.col(f"_n{k}")).alias(f"active_after_{k}"))
        columns.append(F.when(seen, percent(f"_n{k}", "merchants", 1)).alias(f"retention_{k}_pct"))
    return counts.select(*columns)
