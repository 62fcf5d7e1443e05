"""Physical plan properties that matter at scale."""

import pytest

from marketlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.hourly_profile(spark, small_dir))
    assert "ReadSchema: struct<purchase_date:timestamp_ntz,purchase_amount:decimal(18,2)>" in plan


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.top_merchants(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_in_report_plans(spark, small_dir):
    for name in ["top_merchants", "city_category_affinity", "city_performance", "operating_windows", "clean_transactions"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.city_competition(spark, small_dir))
    assert "PushedFilters: [IsNotNull(city_id)]" in plan


def test_names_join_aggregated_rows_not_purchases(spark, small_dir):
    plan = _plan(jobs.top_merchants(spark, small_dir))
    # A plan is printed from its last step to its first.
    join_at, aggregate_at = plan.find("Join"), plan.find("HashAggregate")
    assert -1 < join_at < aggregate_at < plan.find("purchases.parquet")


def _jobs():
    import inspect

    return sorted(
        name
        for name, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
    )


@pytest.mark.parametrize("name", _jobs())
def test_no_pairs_or_python_rows_in_any_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert operator not in plan, operator


# The overlap check may read twice: it reads the small late batch again.
SECOND_READ = {"late_batch_overlap"}
# Jobs that store or publish tables run several Spark jobs by design.
STORING = {
    "report_run",
    "clean_transactions",
    "late_batch_merge",
    "incremental_kpi_refresh",
    "purchase_validation",
    "published_city_report",
    "csv_report_roundtrip",
    "scan_merchants_csv",
    "merchant_dimension",
}


@pytest.mark.parametrize("name", [n for n in _jobs() if n not in SECOND_READ | STORING])
def test_purchases_are_read_once(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    final = plan.executedPlan() if "AdaptiveSparkPlan" in plan.getClass().getName() else plan
    assert final.toString().count("purchases.parquet") <= 1


def test_unmatched_ids_join_the_merchant_list_after_grouping(spark, small_dir):
    # A plan is printed from its last step to its first.
    lines = _plan(jobs.unmatched_merchant_ids(spark, small_dir)).splitlines()
    scan = next(i for i, line in enumerate(lines) if "purchases.parquet" in line)
    grouped = max(i for i, line in enumerate(lines[:scan]) if "HashAggregate" in line)
    assert not any("Join" in line for line in lines[grouped:scan])


def test_the_clean_fact_shuffles_purchases_once_and_never_sorts_them(spark, small_dir):
    from marketlens.operators.cleaning import clean_purchases
    from marketlens.sources.readers import load_tables

    t = load_tables(spark, small_dir)
    # A plan is printed from its last step to its first.
    above_scan = _plan(clean_purchases(t.purchases, t.merchants)).split("purchases.parquet")[0]
    assert above_scan.count("Exchange") == 1 and "ShuffledHashJoin" in above_scan and "Sort" not in above_scan
