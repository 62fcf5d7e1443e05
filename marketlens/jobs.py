"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``purchases.parquet``, ``merchants.parquet``, ``late_purchases.parquet``
and ``hour_windows.parquet``) and returns the result as a DataFrame.

Jobs that store tables write them under the shared folder named by
``spark.checkpoint.dir`` and return a DataFrame read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    association,
    comparison,
    deliveries,
    estimates,
    growth,
    incremental,
    insights,
    market,
    merchants,
    newcomers,
    publish,
    quality,
    repair,
    reports,
    windows,
)
from marketlens.sources.readers import load_tables, read_merchants_csv
from marketlens.sources.sinks import new_work_dir, write_merchants_csv
from marketlens.sources.storage import remove_folder


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 merchants by revenue in each month and city."""
    t = load_tables(spark, data_dir)
    return reports.top_merchants(t.purchases, t.merchants)


def merchant_state_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase amount per merchant name and state."""
    t = load_tables(spark, data_dir)
    return reports.merchant_state_average(t.purchases, t.merchants)


def merchant_state_average_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purchase amount per merchant id and state."""
    t = load_tables(spark, data_dir)
    return reports.merchant_state_average(t.purchases, t.merchants, by_id=True)


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 hours of the day by revenue per category."""
    return reports.top_hours(load_tables(spark, data_dir).purchases)


def category_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per category and hour with the hour's rank in its category."""
    return reports.category_hour_sales(load_tables(spark, data_dir).purchases)


def city_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category affinity of the 20 busiest merchant ids, null id included."""
    return reports.city_category_affinity(load_tables(spark, data_dir).purchases)


def city_category_affinity_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category affinity of the 20 busiest non-null merchant ids."""
    return reports.city_category_affinity(
        load_tables(spark, data_dir).purchases, exclude_null_merchant=True
    )


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """City KPIs with each city's most frequent category."""
    return reports.city_performance(load_tables(spark, data_dir).purchases)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per product category."""
    return reports.category_performance(load_tables(spark, data_dir).purchases)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per calendar month."""
    return reports.monthly_seasonality(load_tables(spark, data_dir).purchases)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per hour of the day."""
    return reports.hourly_profile(load_tables(spark, data_dir).purchases)


def installment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit with and without installment plans."""
    return reports.installment_profitability(load_tables(spark, data_dir).purchases)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and period of the purchases."""
    t = load_tables(spark, data_dir)
    return market.dataset_overview(t.purchases)


def city_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's dominant category and its share."""
    t = load_tables(spark, data_dir)
    return market.city_dominant_category(t.purchases)


def city_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per city and category with the category's share."""
    t = load_tables(spark, data_dir)
    return market.city_category_matrix(t.purchases)


def city_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per city and calendar month."""
    t = load_tables(spark, data_dir)
    return market.city_month_kpis(t.purchases)


def category_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per category and calendar month."""
    t = load_tables(spark, data_dir)
    return market.category_month_kpis(t.purchases)


def state_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs, active cities and merchants per state."""
    t = load_tables(spark, data_dir)
    return market.state_performance(t.purchases)


def city_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants, revenue per merchant and leader share per city."""
    t = load_tables(spark, data_dir)
    return market.city_competition(t.purchases)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    t = load_tables(spark, data_dir)
    return market.monthly_growth(t.purchases)


def hourly_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and running share of revenue per hour."""
    t = load_tables(spark, data_dir)
    return market.hourly_revenue_share(t.purchases)


def top_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 hours by revenue per city."""
    t = load_tables(spark, data_dir)
    return market.top_hours_by_city(t.purchases)


def installment_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split of each category over installment counts."""
    t = load_tables(spark, data_dir)
    return market.installment_mix_by_category(t.purchases)


def category_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mix per city as one wide row."""
    t = load_tables(spark, data_dir)
    return market.category_share_by_city(t.purchases)


def installment_profit_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installment profit over a grid of assumptions."""
    t = load_tables(spark, data_dir)
    return market.installment_profit_scenarios(t.purchases)


def month_city_merchant_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant's sales and rank per month and city."""
    t = load_tables(spark, data_dir)
    return market.month_city_merchant_ranking(t.purchases, t.merchants)


def merchant_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's main category."""
    t = load_tables(spark, data_dir)
    return merchants.merchant_top_category(t.purchases)


def merchant_top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's main city."""
    t = load_tables(spark, data_dir)
    return merchants.merchant_top_city(t.purchases)


def top_k_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 merchant ids with most purchases."""
    t = load_tables(spark, data_dir)
    return merchants.top_k_merchants(t.purchases, t.merchants)


def merchant_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant revenue per month and to date."""
    t = load_tables(spark, data_dir)
    return merchants.merchant_monthly_revenue(t.purchases)


def new_merchants_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and newly seen merchants per month."""
    t = load_tables(spark, data_dir)
    return merchants.new_merchants_by_month(t.purchases)


def merchant_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant against its main city's market."""
    t = load_tables(spark, data_dir)
    return merchants.merchant_vs_market(t.purchases)


def operating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue captured by each candidate opening window."""
    t = load_tables(spark, data_dir)
    return windows.operating_windows(t.purchases, t.hour_windows)


def city_operating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate opening windows ranked within each city."""
    t = load_tables(spark, data_dir)
    return windows.city_operating_windows(t.purchases, t.hour_windows)


def best_operating_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best block of consecutive hours for every opening length."""
    t = load_tables(spark, data_dir)
    return windows.best_operating_window(t.purchases)


def seasonal_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and slowest month and the uplift between them."""
    t = load_tables(spark, data_dir)
    return insights.seasonal_extremes(t.purchases)


def affinity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of busiest merchants matching their city's category."""
    t = load_tables(spark, data_dir)
    return insights.busiest_merchant_affinity_rate(t.purchases)


def installment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision summary on accepting installments."""
    t = load_tables(spark, data_dir)
    return insights.installment_summary(t.purchases)


def market_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities and categories to enter, by revenue."""
    t = load_tables(spark, data_dir)
    return insights.market_shortlist(t.purchases)


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose rows name several states."""
    t = load_tables(spark, data_dir)
    return quality.city_state_conflicts(t.purchases)


def late_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows that repeat rows already delivered."""
    t = load_tables(spark, data_dir)
    return quality.late_batch_overlap(t.purchases, t.late_purchases)


def unmatched_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids missing from the merchant list."""
    t = load_tables(spark, data_dir)
    return quality.unmatched_merchant_ids(t.purchases, t.merchants)


def shared_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names chosen for several merchant ids."""
    t = load_tables(spark, data_dir)
    return quality.shared_merchant_names(t.purchases, t.merchants)


def duplicate_merchant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids listed more than once."""
    t = load_tables(spark, data_dir)
    return quality.duplicate_merchant_listings(t.merchants)


def duplicate_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows occurring more than once."""
    t = load_tables(spark, data_dir)
    return quality.duplicate_purchase_rows(t.purchases)


def approx_city_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct merchants per city."""
    t = load_tables(spark, data_dir)
    return estimates.approx_city_competition(t.purchases)


def ticket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ticket-size quantiles per category."""
    t = load_tables(spark, data_dir)
    return estimates.ticket_size_quantiles(t.purchases)


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding at least 1% of purchases."""
    t = load_tables(spark, data_dir)
    return estimates.approx_top_merchants(t.purchases)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich every purchase and store it as the clean fact."""
    t = load_tables(spark, data_dir)
    return publish.store_clean_fact(
        t.purchases, t.merchants, new_work_dir(spark, "clean_transactions") + "/clean_fact"
    )


def merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the merchant list and store it as the merchant dimension."""
    t = load_tables(spark, data_dir)
    return publish.store_merchant_dimension(
        t.merchants, new_work_dir(spark, "merchant_dimension") + "/merchants"
    )


def published_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the city report as one headed CSV and return it as written."""
    t = load_tables(spark, data_dir)
    return publish.publish_city_report(
        t.purchases, new_work_dir(spark, "published_city_report") + "/q5_cities_analysis"
    )


def csv_report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category report twice to one folder and read it back."""
    t = load_tables(spark, data_dir)
    return publish.category_report_roundtrip(
        t.purchases, new_work_dir(spark, "csv_report_roundtrip") + "/q5_recommended_categories"
    )


def scan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw purchases with the declared schema."""
    return load_tables(spark, data_dir).purchases


def scan_merchants_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merchant list as headed CSV and read it back as text."""
    t = load_tables(spark, data_dir)
    path = new_work_dir(spark, "scan_merchants_csv") + "/merchants_csv"
    write_merchants_csv(t.merchants, path)
    return read_merchants_csv(spark, path)


def purchase_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per input check and quarantine unusable rows."""
    t = load_tables(spark, data_dir)
    return publish.validate_purchases(
        t.purchases, t.merchants, new_work_dir(spark, "purchase_validation") + "/quarantine"
    )


def report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine advisory reports under one run folder."""
    t = load_tables(spark, data_dir)
    return publish.publish_reports(t.purchases, t.merchants, new_work_dir(spark, "report_run"))


def city_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue growth per city and category between the first and last full quarter."""
    return growth.city_category_growth(load_tables(spark, data_dir).purchases)


def late_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month, city and merchant sales table from purchases, then
    merge the late delivery into it."""
    t = load_tables(spark, data_dir)
    path = new_work_dir(spark, "late_batch_merge") + "/sales"
    incremental.merge_sales(spark, path, t.purchases, t.merchants, "purchases")
    incremental.merge_sales(spark, path, t.late_purchases, t.merchants, "late_purchases")
    return incremental.read_sales(spark, path)


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five KPI tables from purchases, then refresh them with the
    late delivery, touching only the values it carries."""
    t = load_tables(spark, data_dir)
    root = new_work_dir(spark, "incremental_kpi_refresh")
    incremental.refresh_kpis(spark, root, t.purchases, "purchases")
    incremental.refresh_kpis(spark, root, t.late_purchases, "late_purchases")
    return incremental.read_kpis(spark, root)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast for the next three months per city."""
    from marketlens.plans import models

    return models.monthly_revenue_forecast(load_tables(spark, data_dir).purchases)


def merchant_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant segments by the shape of their sales over the day."""
    from marketlens.plans import models

    return models.merchant_hour_segments(load_tables(spark, data_dir).purchases)


def monthly_revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the revenue forecast on the last three months held out."""
    from marketlens.plans import models

    return models.forecast_backtest(load_tables(spark, data_dir).purchases)


def merchant_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active merchants per month and those gone the following month."""
    return merchants.merchant_churn_by_month(load_tables(spark, data_dir).purchases)


def state_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per state and calendar month."""
    return market.state_month_kpis(load_tables(spark, data_dir).purchases)


def merchant_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new merchants still buying 1, 3 and 6 months later."""
    return merchants.merchant_retention_cohorts(load_tables(spark, data_dir).purchases)


def repair_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair misspelled merchant ids and wrong states, stored as a purchases table."""
    t = load_tables(spark, data_dir)
    return repair.repair_purchases(t.purchases, t.merchants, new_work_dir(spark, "repair_purchases") + "/repaired")


def compare_report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports before and after the late delivery and count the rows that differ.

    Each purchase is cleaned once: the second run reads the first one's clean
    fact together with that of the delivery.
    """
    t = load_tables(spark, data_dir)
    root = new_work_dir(spark, "compare_report_runs")
    history = publish.store_clean_fact(t.purchases, t.merchants, f"{root}/clean/purchases")
    late = publish.store_clean_fact(t.late_purchases, t.merchants, f"{root}/clean/late_purchases")
    publish.publish_reports(t.purchases, t.merchants, root, "before", fact=history)
    both = t.purchases.unionByName(t.late_purchases)
    publish.publish_reports(both, t.merchants, root, "after", fact=history.unionByName(late))
    remove_folder(spark, f"{root}/clean")
    return comparison.compare_runs(spark, publish.run_folder(root, "before"), publish.run_folder(root, "after"))


def newcomer_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of merchants that opened during the period, by months since their start."""
    return newcomers.newcomer_revenue_curve(load_tables(spark, data_dir).purchases)


def city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramér's V of city against category."""
    return association.city_category_association(load_tables(spark, data_dir).purchases)


def entry_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final advice to a new merchant with the money behind it."""
    return insights.entry_recommendations(load_tables(spark, data_dir).purchases)


def delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the late delivery's new rows to the history and publish the reports anew."""
    t = load_tables(spark, data_dir)
    root = new_work_dir(spark, "delivery_run")
    return deliveries.take_in_delivery(t.purchases, t.late_purchases, t.merchants, f"{root}/history", f"{root}/reports")


def replace_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a merged delivery in the sales table by its corrected version.

    The first version sent old rows again and gave its times in UTC; the
    corrected one has the new rows only, in local time.
    """
    t = load_tables(spark, data_dir)
    path = new_work_dir(spark, "replace_delivery") + "/sales"
    incremental.merge_sales(spark, path, t.purchases, t.merchants, "purchases")
    incremental.merge_sales(spark, path, t.late_purchases, t.merchants, "delivery")
    corrected = deliveries.new_rows(t.purchases, t.late_purchases, shift_hours=-3)
    incremental.merge_sales(spark, path, corrected, t.merchants, "delivery, corrected", replaces="delivery")
    return incremental.read_sales(spark, path)
