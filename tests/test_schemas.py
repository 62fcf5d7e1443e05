"""Every money column a job returns has the type of a direct sum of
amounts, also where partial sums are summed again."""

import inspect

import pytest

from marketlens import jobs

MONEY_COLUMNS = {
    "revenue",
    "total_revenue",
    "top_category_revenue",
    "revenue_to_date",
    "new_merchant_revenue",
    "previous_revenue",
    "merchant_revenue",
    "peak_revenue",
    "slow_revenue",
}
JOBS = sorted(
    name
    for name, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
)


@pytest.mark.parametrize("name", JOBS)
def test_money_columns_are_decimal_28_2(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    for column, kind in df.dtypes:
        if column in MONEY_COLUMNS:
            assert kind == "decimal(28,2)", (column, kind)


def test_merchant_sales_are_decimal_but_affinity_sales_are_counts(spark, small_dir):
    assert dict(jobs.top_merchants(spark, small_dir).dtypes)["total_sales"] == "decimal(28,2)"
    assert dict(jobs.city_category_affinity(spark, small_dir).dtypes)["total_sales"] == "bigint"
