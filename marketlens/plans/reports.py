"""The nine advisory reports.

1. top_merchants: top 5 merchants by revenue in each month and city.
2. merchant_state_average: mean purchase per merchant name and state.
3. top_hours: top 3 hours by revenue in each product category.
4. city_category_affinity: do the 20 busiest merchants sell the dominant
   category of their main city?
5. city_performance: city KPIs with each city's most frequent category.
6. category_performance, 7. monthly_seasonality, 8. hourly_profile:
   revenue, transactions and average ticket per category, month or hour.
9. installment_profitability: profit with and without installment plans,
   net of expected default losses.

Names are attached after aggregation, so the merchant lookup joins groups
rather than purchases, and a hot merchant never skews a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    WITH_INSTALLMENTS,
    hour_label,
    installment_type,
    money,
    month_label,
    ratio,
)
from marketlens.operators.aggregates import (
    kpi_summary,
    sales_by,
    sales_measures,
    with_avg_ticket,
)
from marketlens.operators.cleaning import attach_names, merchant_dimension, with_buckets
from marketlens.operators.ranking import dominant_value, rank_within, top_k, top_n_per_group
from marketlens.sources.sinks import materialize

# Profit model of installment sales: share of revenue kept as gross profit,
# expected default rate and the share of a defaulted sale left unpaid.
MARGIN = 0.25
DEFAULT_RATE = 0.229
UNPAID_SHARE = 0.5

AFFINITY_MATCH = "YES - Same category"
AFFINITY_MISMATCH = "NO - Different category"


def named_groups(grouped: DataFrame, purchases: DataFrame, merchants: DataFrame | None) -> DataFrame:
    """Attach ``merchant`` to aggregated rows keyed by ``merchant_id``."""
    if "merchant_name" in grouped.columns:
        return grouped.withColumnRenamed("merchant_name", "merchant")
    if merchants is None:
        raise ValueError("merchant names need the merchants table or a clean fact")
    return attach_names(grouped, merchant_dimension(merchants), name_col="merchant")


def _merchant_keys(purchases: DataFrame) -> list[str]:
    keys = ["merchant_id"]
    if "merchant_name" in purchases.columns:
        keys.append("merchant_name")
    return keys


def month_city_merchant_sales(purchases: DataFrame) -> DataFrame:
    """total_sales and no_of_sales per (month, city_id, merchant_id)."""
    fact = with_buckets(purchases)
    return fact.groupBy("month", "city_id", *_merchant_keys(purchases)).agg(
        F.sum("purchase_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("no_of_sales"),
    )


def sales_order():
    return [F.col("total_sales").desc_nulls_last(), F.col("merchant_id").asc_nulls_last()]


def top_merchants(purchases: DataFrame, merchants: DataFrame | None = None, n: int = 5) -> DataFrame:
    """Top ``n`` merchants by revenue in each month and city.

    Null month, city and id form groups.  Ranking is by total_sales
    descending then id ascending, nulls last, and one name may appear twice
    in a month and city because ranking is by id.
    """
    ranked = top_n_per_group(month_city_merchant_sales(purchases), ["month", "city_id"], sales_order(), n)
    named = named_groups(ranked, purchases, merchants)
    return named.select(
        "month",
        month_label("month").alias("month_label"),
        "city_id",
        "rank",
        "merchant_id",
        "merchant",
        "total_sales",
        "no_of_sales",
    )


def merchant_state_average(
    purchases: DataFrame, merchants: DataFrame | None = None, by_id: bool = False
) -> DataFrame:
    """Mean purchase amount per merchant name (or id) and state.

    The mean is rebuilt from per-id sums and counts of non-null amounts, so
    merging ids that share a name keeps it exact.
    """
    per_id = purchases.groupBy(*_merchant_keys(purchases), "state_id").agg(
        F.sum("purchase_amount").alias("_sum"), F.count("purchase_amount").alias("_n")
    )
    named = named_groups(per_id, purchases, merchants)
    if by_id:
        out = named.select(
            "merchant_id", "merchant", "state_id", ratio("_sum", "_n").alias("average_amount")
        )
    else:
        out = named.groupBy("merchant", "state_id").agg(
            ratio(F.sum("_sum"), F.sum("_n")).alias("average_amount")
        )
    return out.orderBy(F.col("average_amount").desc_nulls_last())


def category_hour_sales(purchases: DataFrame) -> DataFrame:
    """Revenue, transactions and avg_ticket per (category, hour) with the
    hour's rank inside its category by revenue."""
    kpis = kpi_summary(with_buckets(purchases), ["category", "hour"])
    ranked = rank_within(
        kpis,
        ["category"],
        [F.col("revenue").desc_nulls_last(), F.col("hour").asc_nulls_last()],
        rank_col="hour_rank",
    )
    return ranked.select("category", "hour", "revenue", "transactions", "avg_ticket", "hour_rank")


def top_hours(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` hours by revenue per category, hours shown as ``HH00``."""
    revenue = with_buckets(purchases).groupBy("category", "hour").agg(
        F.sum("purchase_amount").alias("revenue")
    )
    ranked = top_n_per_group(
        revenue,
        ["category"],
        [F.col("revenue").desc_nulls_last(), F.col("hour").asc_nulls_last()],
        n,
    )
    return ranked.select(
        F.col("category").alias("product_category"), "rank", hour_label("hour").alias("hour")
    ).orderBy("product_category", "rank")


def city_category_affinity(
    purchases: DataFrame, k: int = 20, exclude_null_merchant: bool = False
) -> DataFrame:
    """For the ``k`` busiest merchants, compare their main category with the
    dominant category of their main city.

    All ``*_sales`` columns are row counts.  One aggregate by (merchant,
    city, category), computed once and checkpointed, feeds every branch; only the ``k`` chosen ids (a
    broadcast of at most ``k`` rows) are ranked for city and category, while
    the city's dominant category counts every row, null ids included.  The
    null id competes for a slot unless ``exclude_null_merchant``; it and any
    merchant whose main city is null get no row.
    """
    counts = materialize(
        with_buckets(purchases)
        .groupBy("merchant_id", "city_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("merchant_id").agg(F.sum("n").alias("total_sales"))
    if exclude_null_merchant:
        totals = totals.filter(F.col("merchant_id").isNotNull())
    chosen = top_k(
        totals, [F.col("total_sales").desc(), F.col("merchant_id").asc_nulls_last()], k
    ).select("merchant_id", "total_sales")
    mine = counts.join(F.broadcast(chosen.select("merchant_id")), "merchant_id", "left_semi")
    top_city = dominant_value(
        mine.groupBy("merchant_id", "city_id").agg(F.sum("n").alias("top_city_sales")),
        ["merchant_id"],
        "city_id",
        "top_city_sales",
    ).withColumnRenamed("city_id", "top_city")
    top_category = dominant_value(
        mine.groupBy("merchant_id", "category").agg(F.sum("n").alias("merchant_category_sales")),
        ["merchant_id"],
        "category",
        "merchant_category_sales",
    ).withColumnRenamed("category", "merchant_top_category")
    city_category = dominant_value(
        counts.filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "category")
        .agg(F.sum("n").alias("city_category_sales")),
        ["city_id"],
        "category",
        "city_category_sales",
    ).select(
        F.col("city_id").alias("top_city"),
        F.col("category").alias("city_dominant_category"),
        "city_category_sales",
    )
    joined = (
        chosen.filter(F.col("merchant_id").isNotNull())
        .join(top_city.filter(F.col("top_city").isNotNull()), "merchant_id")
        .join(top_category, "merchant_id")
        .join(city_category, "top_city")
    )
    label = F.when(
        F.col("merchant_top_category") == F.col("city_dominant_category"), F.lit(AFFINITY_MATCH)
    ).otherwise(F.lit(AFFINITY_MISMATCH))
    return joined.select(
        "merchant_id",
        "total_sales",
        "top_city",
        "top_city_sales",
        "merchant_top_category",
        "merchant_category_sales",
        "city_dominant_category",
        "city_category_sales",
        label.alias("correlation"),
    ).orderBy(F.col("total_sales").desc(), F.col("merchant_id"))


def city_performance(purchases: DataFrame) -> DataFrame:
    """Revenue, transactions and avg_ticket per non-null city, with the
    city's most frequent category and that category's count and revenue."""
    by_pair = (
        with_buckets(purchases)
        .filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "category")
        .agg(*sales_measures())
    )
    return city_performance_from(by_pair)


def city_performance_from(by_pair: DataFrame) -> DataFrame:
    """City performance from sales measures per (non-null city, category).

    One window per city both totals the city and picks its top category, so
    the aggregate is shuffled once and no join is needed.
    """
    city = Window.partitionBy("city_id")
    ranked = by_pair.select(
        "*",
        money(F.sum("revenue").over(city)).alias("_city_revenue"),
        F.sum("transactions").over(city).alias("_city_transactions"),
        F.sum("amounts").over(city).alias("_city_amounts"),
        F.row_number()
        .over(city.orderBy(F.col("transactions").desc(), F.col("category").asc()))
        .alias("_pick"),
    )
    return ranked.filter(F.col("_pick") == 1).select(
        "city_id",
        F.col("_city_revenue").alias("revenue"),
        F.col("_city_transactions").alias("transactions"),
        ratio("_city_revenue", "_city_amounts").alias("avg_ticket"),
        F.col("category").alias("top_category"),
        F.col("transactions").alias("top_category_transactions"),
        F.col("revenue").alias("top_category_revenue"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "city_id")


def category_performance(purchases: DataFrame) -> DataFrame:
    """Revenue, transactions and avg_ticket per filled category."""
    return category_performance_from(sales_by(with_buckets(purchases), ["category"]))


def category_performance_from(by_category: DataFrame) -> DataFrame:
    """Category performance from sales measures per category."""
    return (
        with_avg_ticket(by_category)
        .select("category", "revenue", "transactions", "avg_ticket")
        .orderBy(F.col("revenue").desc_nulls_last(), "category")
    )


def monthly_seasonality(purchases: DataFrame) -> DataFrame:
    """Revenue, transactions and avg_ticket per calendar month, ordered by
    month (not by label); null dates form a null-month row."""
    return monthly_seasonality_from(sales_by(with_buckets(purchases), ["month"]))


def monthly_seasonality_from(by_month: DataFrame) -> DataFrame:
    """Monthly seasonality from sales measures per month."""
    return with_avg_ticket(by_month).select(
        "month", month_label("month").alias("month_label"), "revenue", "transactions", "avg_ticket"
    ).orderBy(F.col("month").asc_nulls_last())


def hourly_profile(purchases: DataFrame) -> DataFrame:
    """Revenue, transactions and avg_ticket per hour of the day."""
    return hourly_profile_from(sales_by(with_buckets(purchases), ["hour"]))


def hourly_profile_from(by_hour: DataFrame) -> DataFrame:
    """Hourly profile from sales measures per hour."""
    return with_avg_ticket(by_hour).select("hour", "revenue", "transactions", "avg_ticket").orderBy(
        F.col("hour").asc_nulls_last()
    )


# Groupings behind the five KPI reports, computed together by kpi_sets.
KPI_SETS = {
    "city_category": ("city_id", "category"),
    "category": ("category",),
    "month": ("month",),
    "hour": ("hour",),
    "installment_type": ("installment_type",),
}
_KPI_KEYS = ("city_id", "category", "month", "hour", "installment_type")


def kpi_sets(purchases: DataFrame) -> dict[str, DataFrame]:
    """Sales measures for every grouping in ``KPI_SETS`` from one
    grouping-sets aggregate, computed once and checkpointed.

    The five KPI reports of a report run then share a single scan of the
    clean fact instead of scanning it once each; ``grouping_id`` tells the
    groupings apart, so null keys stay ordinary group values.
    """
    fact = with_buckets(purchases).withColumn("installment_type", installment_type("installments"))
    combined = materialize(
        fact.groupingSets([list(keys) for keys in KPI_SETS.values()], *_KPI_KEYS).agg(
            *sales_measures(), F.grouping_id().alias("_set")
        )
    )
    sets = {}
    for name, keys in KPI_SETS.items():
        rolled_up = sum(1 << (len(_KPI_KEYS) - 1 - i) for i, key in enumerate(_KPI_KEYS) if key not in keys)
        sets[name] = combined.filter(F.col("_set") == rolled_up).select(
            *keys, "revenue", "transactions", "amounts"
        )
    return sets


def with_profit(
    df: DataFrame,
    margin: float | Column = MARGIN,
    default_rate: float | Column = DEFAULT_RATE,
    unpaid_share: float | Column = UNPAID_SHARE,
) -> DataFrame:
    """Add gross_profit, default_loss, net_profit and profit_margin_pct to
    rows carrying ``total_revenue`` and ``installment_type``.

    Gross profit is revenue times the margin; the expected default loss,
    gross profit times the default rate times the unpaid share, is charged
    to installment sales only.  The three parameters may be numbers or
    columns (for a grid of scenarios).
    """
    margin, default_rate, unpaid_share = (
        v if isinstance(v, Column) else F.lit(float(v)) for v in (margin, default_rate, unpaid_share)
    )
    gross = F.col("total_revenue").cast("double") * margin
    installment_sale = F.col("installment_type") == WITH_INSTALLMENTS
    loss = F.when(installment_sale, gross * default_rate * unpaid_share).otherwise(F.lit(0.0))
    out = df.withColumns({"gross_profit": gross, "default_loss": loss})
    out = out.withColumn("net_profit", F.col("gross_profit") - F.col("default_loss"))
    return out.withColumn(
        "profit_margin_pct",
        F.round(ratio("net_profit", "total_revenue") * F.lit(100.0), 1),
    )


def installment_segments(purchases: DataFrame) -> DataFrame:
    """transactions, total_revenue and amounts per installment segment."""
    return (
        purchases.withColumn("installment_type", installment_type("installments"))
        .groupBy("installment_type")
        .agg(*sales_measures())
        .withColumnRenamed("revenue", "total_revenue")
    )


def installment_profitability(
    purchases: DataFrame,
    margin: float = MARGIN,
    default_rate: float = DEFAULT_RATE,
    unpaid_share: float = UNPAID_SHARE,
) -> DataFrame:
    """Profit with and without installments, net of expected default losses.

    The default loss is charged once on gross profit, whatever the number
    of installments.
    """
    segments = installment_segments(purchases).withColumnRenamed("total_revenue", "revenue")
    return installment_profitability_from(segments, margin, default_rate, unpaid_share)


def installment_profitability_from(
    by_type: DataFrame,
    margin: float = MARGIN,
    default_rate: float = DEFAULT_RATE,
    unpaid_share: float = UNPAID_SHARE,
) -> DataFrame:
    """Installment profitability from sales measures per installment type."""
    segments = by_type.withColumnRenamed("revenue", "total_revenue").withColumn(
        "avg_ticket", ratio("total_revenue", "amounts")
    )
    return with_profit(segments, margin, default_rate, unpaid_share).select(
        "installment_type",
        "transactions",
        "total_revenue",
        "avg_ticket",
        "gross_profit",
        "default_loss",
        "net_profit",
        "profit_margin_pct",
    ).orderBy("installment_type")
