"""Jobs that store tables or publish CSV, against DuckDB SQL and on rerun."""

from decimal import Decimal

import pytest
from marketlens.plans import incremental, sql
from marketlens.sources.readers import load_tables
from marketlens.sources.sinks import new_work_dir
from tests.oracle import assert_same_rows

STORED = [
    "clean_transactions",
    "merchant_dimension",
    "late_batch_merge",
    "incremental_kpi_refresh",
    "purchase_validation",
    "published_city_report",
    "csv_report_roundtrip",
    "scan_purchases",
    "scan_merchants_csv",
    "report_run",
    "repair_purchases",
    "delivery_run",
    "replace_delivery",
]


def test_late_batch_merge_is_idempotent(spark, small_dir):
    t = load_tables(spark, small_dir)
    path = new_work_dir(spark, "test_merge") + "/sales"
    assert incremental.merge_sales(spark, path, t.purchases, t.merchants, "base")
    assert incremental.merge_sales(spark, path, t.late_purchases, t.merchants, "late")
    assert not incremental.merge_sales(spark, path, t.late_purchases, t.merchants, "late")
    got = incremental.read_sales(spark, path)
    assert_same_rows(got, sql.statement("late_batch_merge"), small_dir)


def test_kpi_refresh_changes_only_values_of_the_batch(spark, small_dir):
    t = load_tables(spark, small_dir)
    root = new_work_dir(spark, "test_kpis")
    assert incremental.refresh_kpis(spark, root, t.purchases, "base")
    before = {(r.dimension, r.value): tuple(r) for r in incremental.read_kpis(spark, root).collect()}
    one_hour = t.late_purchases.filter("hour(purchase_date) = 3")
    assert incremental.refresh_kpis(spark, root, one_hour, "hour 3")
    stored = spark.read.parquet(incremental.kpi_table(root).delivery_path("hour 3"))
    assert [r.value for r in stored.filter("dimension = 'hour'").collect()] == ["3"]
    after = {(r.dimension, r.value): tuple(r) for r in incremental.read_kpis(spark, root).collect()}
    assert [v for d, v in after if d == "hour" and after[d, v] != before[d, v]] == ["3"]
    assert not incremental.refresh_kpis(spark, root, one_hour, "hour 3")


def _totals(spark, value, rows=1):
    return spark.createDataFrame([("city", "1", Decimal(value), rows, rows), ("hour", None, Decimal(value), rows, rows)], incremental.KPI_SCHEMA)


def _revenue(spark, table):
    return {(r.dimension, r.value): (r.revenue, r.transactions) for r in table.read(spark).collect()}


def test_readers_see_nothing_of_a_stopped_merge(spark, tmp_path):
    table = incremental.kpi_table(str(tmp_path / "kpis"))
    assert table.merge(_totals(spark, "1.00"), "a")
    assert table.merge(_totals(spark, "10.00"), "b/ü")
    complete = _revenue(spark, table)
    assert complete == {("city", "1"): (Decimal("11.00"), 2), ("hour", None): (Decimal("11.00"), 2)}
    assert table.merge(_totals(spark, "100.00"), "c")
    (tmp_path / "kpis" / "merge=000002+c+" / "_SUCCESS").unlink()  # as after a stop before the commit
    assert _revenue(spark, table) == complete
    assert table.merge(_totals(spark, "100.00"), "c")
    assert not table.merge(_totals(spark, "100.00"), "c")
    assert _revenue(spark, table)["city", "1"] == (Decimal("111.00"), 3)


def test_a_merge_writes_only_the_partitions_it_touches(spark, tmp_path):
    table = incremental.kpi_table(str(tmp_path / "kpis"))
    table.merge(_totals(spark, "1.00"), "a")
    table.merge(_totals(spark, "2.00").where("dimension = 'city'"), "b")
    assert [p.name for p in (tmp_path / "kpis" / "merge=000001+b+").iterdir() if p.is_dir()] == ["dimension=city"]
    assert _revenue(spark, table) == {("city", "1"): (Decimal("3.00"), 2), ("hour", None): (Decimal("1.00"), 1)}


def test_a_replaced_delivery_leaves_no_trace(spark, tmp_path):
    table = incremental.kpi_table(str(tmp_path / "kpis"))
    table.merge(_totals(spark, "1.00").where("dimension = 'city'"), "a")
    table.merge(_totals(spark, "5.00"), "b")
    assert table.merge(_totals(spark, "7.00", 2).where("dimension = 'city'"), "b2", replaces="b")
    assert _revenue(spark, table) == {("city", "1"): (Decimal("8.00"), 3)}
    assert not table.merge(_totals(spark, "7.00", 2), "b2", replaces="b")
    for unknown in ("b", "never merged"):
        with pytest.raises(ValueError):
            table.merge(_totals(spark, "9.00"), "b3", replaces=unknown)


def test_groups_that_a_merge_cannot_change_are_not_shuffled(spark, tmp_path):
    table = incremental.kpi_table(str(tmp_path / "kpis"))
    value = "IF(id = 0, NULL, CAST(id AS STRING)) AS value"
    sums = spark.range(1000).selectExpr("'city' AS dimension", value, "CAST(1 AS DECIMAL(28,2)) AS revenue", "1L AS transactions", "1L AS amounts")
    table.merge(sums, "a")
    change = sums.where("value IS NULL OR value = '7'")
    plan = table._added(table.read(spark), change)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.splitlines()[0].startswith("Union")
    table.merge(change, "b")
    merged = {r.value: r.transactions for r in table.read(spark).collect()}
    assert len(merged) == 1000 and {v for v, n in merged.items() if n == 2} == {None, "7"} and sum(merged.values()) == 1002
