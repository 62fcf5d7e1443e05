"""Invariants across reports, row order of published reports, and
independence from how the input is split."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.cleaning import clean_purchases
from marketlens.plans import market, merchants, reports
from marketlens.sources.readers import load_tables


def _totals(df, rows="transactions", revenue="revenue"):
    row = df.agg(F.sum(rows).alias("n"), F.sum(revenue).alias("r")).collect()[0]
    return row.n, float(row.r)


def test_kpi_reports_add_up_to_the_same_totals(spark, medium_dir):
    p = load_tables(spark, medium_dir).purchases
    overview = market.dataset_overview(p).collect()[0]
    expected = (overview.transactions, float(overview.revenue))
    assert _totals(reports.category_performance(p)) == pytest.approx(expected)
    assert _totals(reports.monthly_seasonality(p)) == pytest.approx(expected)
    assert _totals(reports.hourly_profile(p)) == pytest.approx(expected)
    assert _totals(reports.installment_profitability(p), revenue="total_revenue") == pytest.approx(expected)
    no_city = p.filter(F.col("city_id").isNull())
    city_n, city_r = _totals(reports.city_performance(p))
    missing = no_city.agg(F.count(F.lit(1)), F.sum("purchase_amount")).collect()[0]
    assert city_n + missing[0] == expected[0]
    assert city_r + float(missing[1] or 0) == pytest.approx(expected[1])


def test_clean_fact_keeps_every_row(spark, medium_dir):
    t = load_tables(spark, medium_dir)
    assert clean_purchases(t.purchases, t.merchants).count() == t.purchases.count()


@pytest.mark.parametrize(
    "plan",
    [
        lambda p, m: reports.top_merchants(p, m),
        lambda p, m: reports.city_category_affinity(p),
        lambda p, m: reports.city_performance(p),
        lambda p, m: merchants.merchant_top_city(p),
        lambda p, m: market.month_city_merchant_ranking(p, m),
    ],
)
def test_results_do_not_depend_on_input_partitioning(spark, small_dir, plan):
    t = load_tables(spark, small_dir)
    results = [
        sorted(map(tuple, plan(t.purchases.repartition(n), t.merchants).collect()), key=str)
        for n in (1, 5, 13)
    ]
    assert results[0] == results[1] == results[2]


def test_shared_kpi_sets_give_the_standalone_reports(spark):
    import os

    from tests.conftest import data_root

    p = load_tables(spark, os.path.join(data_root(), "odd")).purchases
    sets = reports.kpi_sets(p)
    pairs = sets["city_category"].filter(F.col("city_id").isNotNull())
    cases = [
        (reports.city_performance(p), reports.city_performance_from(pairs)),
        (reports.category_performance(p), reports.category_performance_from(sets["category"])),
        (reports.monthly_seasonality(p), reports.monthly_seasonality_from(sets["month"])),
        (reports.hourly_profile(p), reports.hourly_profile_from(sets["hour"])),
        (reports.installment_profitability(p), reports.installment_profitability_from(sets["installment_type"])),
    ]
    for alone, shared in cases:
        assert shared.dtypes == alone.dtypes
        assert shared.collect() == alone.collect()
