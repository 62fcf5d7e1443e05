"""Market views by city, state, category, month and hour.

All start with one partial-plus-final aggregate over purchases; shares of a
parent total use a window over the already aggregated rows (never over raw
purchases) or a one-row scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    money,
    month_label,
    percent,
    ratio,
)
from marketlens.operators.aggregates import (
    kpi_summary,
    rollup_measures,
    sales_measures,
    with_avg_ticket,
)
from marketlens.operators.cleaning import with_buckets
from marketlens.operators.ranking import rank_within_split, top_n_per_group
from marketlens.sources.sinks import materialize
from marketlens.plans.reports import (
    UNPAID_SHARE,
    installment_segments,
    month_city_merchant_sales,
    named_groups,
    sales_order,
    with_profit,
)

# Scenario grid of installment_profit_scenarios: margins and default rates.
SCENARIO_MARGINS = (0.20, 0.25, 0.30)
SCENARIO_DEFAULT_RATES = (0.10, 0.229)


def dataset_overview(purchases: DataFrame) -> DataFrame:
    """Exactly one row: transactions, revenue, first and last purchase."""
    return purchases.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("purchase_amount").alias("revenue"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )


def city_dominant_category(purchases: DataFrame) -> DataFrame:
    """Per city (null city included), its row count and the category with
    most rows (ties to the smaller category) with its count and share."""
    pairs = with_buckets(purchases).groupBy("city_id", "category").agg(F.count(F.lit(1)).alias("n"))
    city = Window.partitionBy("city_id")
    ranked = pairs.withColumn("transactions", F.sum("n").over(city)).withColumn(
        "_pick", F.row_number().over(city.orderBy(F.col("n").desc(), F.col("category").asc()))
    )
    return ranked.filter(F.col("_pick") == 1).select(
        "city_id",
        "transactions",
        F.col("category").alias("dominant_category"),
        F.col("n").alias("dominant_sales"),
        percent("n", "transactions", 1).alias("dominant_share_pct"),
    )


def city_category_matrix(purchases: DataFrame) -> DataFrame:
    """KPIs per (city, category) with the pair's share of the city's rows."""
    kpis = kpi_summary(with_buckets(purchases), ["city_id", "category"])
    city_rows = F.sum("transactions").over(Window.partitionBy("city_id"))
    return kpis.select(
        "city_id",
        "category",
        "revenue",
        "transactions",
        "avg_ticket",
        percent("transactions", city_rows, 2).alias("share_pct"),
    )


def city_month_kpis(purchases: DataFrame) -> DataFrame:
    """KPIs per (city, calendar month); null city or month form groups."""
    kpis = kpi_summary(with_buckets(purchases), ["city_id", "month"])
    return kpis.select(
        "city_id", "month", month_label("month").alias("month_label"), "revenue", "transactions", "avg_ticket"
    )


def category_month_kpis(purchases: DataFrame) -> DataFrame:
    """KPIs per (filled category, calendar month)."""
    kpis = kpi_summary(with_buckets(purchases), ["category", "month"])
    return kpis.select(
        "category", "month", month_label("month").alias("month_label"), "revenue", "transactions", "avg_ticket"
    )


def state_performance(purchases: DataFrame) -> DataFrame:
    """KPIs per state with its number of active cities and merchants.

    Purchases are first reduced to (state, city, merchant) groups, so the
    distinct counts run on groups rather than on purchases.
    """
    groups = purchases.groupBy("state_id", "city_id", "merchant_id").agg(*sales_measures())
    per_state = groups.groupBy("state_id").agg(
        *rollup_measures(),
        F.count_distinct("city_id").alias("cities"),
        F.count_distinct("merchant_id").alias("merchants"),
    )
    return with_avg_ticket(per_state).select(
        "state_id", "revenue", "transactions", "avg_ticket", "cities", "merchants"
    )


def city_competition(purchases: DataFrame) -> DataFrame:
    """Per non-null city: rows, revenue, active merchants, revenue per
    merchant and the busiest merchant's share of the city's rows.

    Reducing to (city, merchant) pairs first makes ``merchants`` a plain
    count of non-null ids and the busiest merchant a ``max``.
    """
    pairs = (
        purchases.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "merchant_id")
        .agg(F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("n"))
    )
    cities = pairs.groupBy("city_id").agg(
        F.sum("n").alias("transactions"),
        money(F.sum("revenue")).alias("revenue"),
        F.count("merchant_id").alias("merchants"),
        F.max(F.when(F.col("merchant_id").isNotNull(), F.col("n"))).alias("_top"),
    )
    return cities.select(
        "city_id",
        "transactions",
        "revenue",
        "merchants",
        ratio("revenue", "merchants").alias("revenue_per_merchant"),
        percent("_top", "transactions", 2).alias("top_merchant_share_pct"),
    )


def monthly_growth(purchases: DataFrame) -> DataFrame:
    """Revenue per month and growth over the calendar month just before.

    The previous month is found by joining the monthly series to itself
    shifted one month, so a gap month yields a null previous revenue.
    """
    months = materialize(
        with_buckets(purchases)
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )
    previous = months.select(
        F.add_months("month", 1).alias("month"), F.col("revenue").alias("previous_revenue")
    )
    joined = months.join(previous, "month", "left")
    growth = percent(F.col("revenue") - F.col("previous_revenue"), "previous_revenue", 1)
    return joined.select(
        "month", "revenue", "transactions", "previous_revenue", growth.alias("growth_pct")
    )


def hours_of_day(spark: SparkSession) -> DataFrame:
    """The 24 hours of the day, 0 to 23, as an ``hour`` column."""
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def hourly_revenue(purchases: DataFrame) -> DataFrame:
    """revenue and transactions per hour, null hour included."""
    return with_buckets(purchases).groupBy("hour").agg(
        F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )


def hourly_revenue_share(purchases: DataFrame) -> DataFrame:
    """All 24 hours with revenue, share of the total and running share.

    The total, null-hour rows included, is a one-row scalar subquery; the
    running share is a window over the 24 hourly rows.
    """
    hourly = materialize(hourly_revenue(purchases))
    total = hourly.agg(F.sum("revenue")).scalar()
    zero = F.lit(0).cast("decimal(28,2)")
    full = hours_of_day(purchases.sparkSession).join(
        hourly.filter(F.col("hour").isNotNull()), "hour", "left"
    ).select(
        "hour",
        F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
    )
    running = F.sum("revenue").over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return full.select(
        "hour",
        "revenue",
        "transactions",
        percent("revenue", total, None).alias("share_pct"),
        percent(running, total, None).alias("cumulative_share_pct"),
    )


def top_hours_by_city(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` hours by revenue in each non-null city (null hours left out)."""
    per_hour = (
        with_buckets(purchases)
        .filter(F.col("city_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("city_id", "hour")
        .agg(F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
    )
    ranked = top_n_per_group(
        per_hour, ["city_id"], [F.col("revenue").desc_nulls_last(), F.col("hour").asc()], n
    )
    return ranked.select("city_id", "rank", "hour", "revenue", "transactions")


def installment_mix_by_category(purchases: DataFrame) -> DataFrame:
    """Rows and revenue per (category, installments as stored) with the
    share of the category's rows."""
    mix = with_buckets(purchases).groupBy("category", "installments").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("purchase_amount").alias("revenue")
    )
    category_rows = F.sum("transactions").over(Window.partitionBy("category"))
    return mix.select(
        "category",
        "installments",
        "transactions",
        "revenue",
        percent("transactions", category_rows, 2).alias("share_pct"),
    )


def category_share_by_city(purchases: DataFrame) -> DataFrame:
    """One wide row per non-null city with rows per category A, B, C and
    everything else, and the A, B, C shares; one conditional aggregate."""
    category = F.col("category")
    counts = (
        purchases.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(category == "A").alias("a_transactions"),
            F.count_if(category == "B").alias("b_transactions"),
            F.count_if(category == "C").alias("c_transactions"),
        )
    )
    other = F.col("_rows") - F.col("a_transactions") - F.col("b_transactions") - F.col("c_transactions")
    return counts.select(
        "city_id",
        "a_transactions",
        "b_transactions",
        "c_transactions",
        other.alias("other_transactions"),
        percent("a_transactions", "_rows", 1).alias("a_share_pct"),
        percent("b_transactions", "_rows", 1).alias("b_share_pct"),
        percent("c_transactions", "_rows", 1).alias("c_share_pct"),
    )


def installment_profit_scenarios(
    purchases: DataFrame,
    margins=SCENARIO_MARGINS,
    default_rates=SCENARIO_DEFAULT_RATES,
    unpaid_share: float = UNPAID_SHARE,
) -> DataFrame:
    """The installment profit model under a grid of margins and default rates.

    The grid is generated on the two aggregated segment rows with
    ``explode``, so purchases are aggregated once.
    """
    grid = F.array(
        *[
            F.struct(F.lit(float(m)).alias("margin"), F.lit(float(r)).alias("default_rate"))
            for m in margins
            for r in default_rates
        ]
    )
    segments = installment_segments(purchases).withColumn("_s", F.explode(grid))
    segments = segments.select("*", "_s.margin", "_s.default_rate")
    out = with_profit(segments, F.col("margin"), F.col("default_rate"), unpaid_share)
    return out.select(
        "margin",
        "default_rate",
        "installment_type",
        "total_revenue",
        "gross_profit",
        "default_loss",
        "net_profit",
        "profit_margin_pct",
    )


def month_city_merchant_ranking(purchases: DataFrame, merchants: DataFrame | None) -> DataFrame:
    """Every (month, city, merchant) group with its name, sales and rank
    within the month and city; the full table behind top_merchants.

    Every group is ranked, so a city holding a large share of all merchants
    would put a very long window partition in one task; the split ranking
    spreads such a month and city over several tasks instead.
    """
    ranked = rank_within_split(month_city_merchant_sales(purchases), ["month", "city_id"], sales_order())
    return named_groups(ranked, purchases, merchants).select(
        "month", "city_id", "merchant_id", "merchant", "total_sales", "no_of_sales", "rank"
    )



def state_month_kpis(purchases: DataFrame) -> DataFrame:
    """KPIs per (state, calendar month); null state or month form groups."""
    kpis = kpi_summary(with_buckets(purchases), ["state_id", "month"])
    return kpis.select(
        "state_id", "month", month_label("month").alias("month_label"), "revenue", "transactions", "avg_ticket"
    )
