"""Hand-made inputs for the cleaning rules, tie-breaks, formats and empty
input; every frame includes odd rows (nulls, repeats, odd spellings)."""

import datetime as dt

import pytest

from marketlens.functions.columns import format_thousands
from marketlens.operators.cleaning import clean_purchases, merchant_dimension
from marketlens.plans import insights, market, merchants as merchant_plans, reports, windows
from tests.frames import merchants, purchase, purchases


def test_dimension_keeps_smallest_usable_name(spark):
    dim = merchant_dimension(
        merchants(spark, [("M1", None), ("M1", "b"), ("M1", "a"), ("M1", ""), ("M2", ""), ("M1 ", "z")])
    )
    got = {r.merchant_id: (r.merchant_name, r.listed_rows) for r in dim.collect()}
    assert got == {"M1": ("a", 4), "M2": (None, 1), "M1 ": ("z", 1)}


def test_cleaning_fills_and_keeps_every_row(spark):
    rows = [
        purchase(merchant_id="M_unlisted", category=None),
        purchase(merchant_id="M_noname", category=""),
        purchase(merchant_id=None),
        purchase(merchant_id="M_named"),
        purchase(merchant_id="M_named"),
        purchase(when=None),
    ]
    listing = merchants(spark, [("M_noname", None), ("M_named", "Shop"), ("M_named", "Shop")])
    clean = clean_purchases(purchases(spark, rows), listing).collect()
    assert len(clean) == 6
    by_id = [(r.merchant_id, r.merchant_name, r.category) for r in clean]
    assert ("M_unlisted", "M_unlisted", "Unknown category") in by_id
    assert ("M_noname", "M_noname", "") in by_id
    assert (None, None, "A") in by_id
    assert by_id.count(("M_named", "Shop", "A")) == 2
    undated = [r for r in clean if r.purchase_date is None][0]
    assert undated.month is None and undated.hour is None and undated.month_label is None


def test_installments_flag_only_above_one(spark):
    rows = [purchase(installments=i) for i in (None, -1, 0, 1, 2, 999)]
    got = {r.installment_type: r.transactions for r in reports.installment_profitability(purchases(spark, rows)).collect()}
    assert got == {"With Installments": 2, "Without Installments": 4}


def test_null_merchant_takes_a_slot_unless_excluded(spark):
    rows = [purchase(merchant_id=None)] * 5 + [purchase(merchant_id=f"M{i}") for i in range(3)]
    df = purchases(spark, rows)
    assert reports.city_category_affinity(df, k=2).count() == 1
    assert reports.city_category_affinity(df, k=2, exclude_null_merchant=True).count() == 2


def test_ties_break_on_smallest_id_under_any_partitioning(spark):
    rows = [purchase(merchant_id=f"M{i}", amount="5.00") for i in range(6, 0, -1)]
    for parts in (1, 3, 6):
        df = purchases(spark, rows).repartition(parts)
        top = reports.top_merchants(df, merchants(spark, [("M9", "x")]))
        assert [r.merchant_id for r in top.orderBy("rank").collect()] == ["M1", "M2", "M3", "M4", "M5"]


def test_months_sort_by_date_not_label(spark):
    rows = [purchase(when=w) for w in [(2017, 12, 1), (2017, 4, 1), (2018, 1, 1)]]
    got = [r.month_label for r in reports.monthly_seasonality(purchases(spark, rows)).collect()]
    assert got == ["Apr 2017", "Dec 2017", "Jan 2018"]


def test_shared_names_merge_unless_by_id(spark):
    rows = [purchase(merchant_id="M1", state_id=3), purchase(merchant_id="M2", state_id=3, amount="30.00")]
    listing = merchants(spark, [("M1", "Same"), ("M2", "Same")])
    merged = reports.merchant_state_average(purchases(spark, rows), listing).collect()
    assert [(r.merchant, r.average_amount) for r in merged] == [("Same", 20.0)]
    assert reports.merchant_state_average(purchases(spark, rows), listing, by_id=True).count() == 2


def test_thousands_format_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (1234567.0,), (None,)], "x double")
    got = [r.x for r in format_thousands(df, "x", "missing").collect()]
    assert got == ["2", "4", "1,234,567", None]


def test_profit_model_on_fixed_revenue(spark):
    rows = [purchase(installments=3, amount="1000.00")]
    row = reports.installment_profitability(purchases(spark, rows)).collect()[0]
    assert row.gross_profit == pytest.approx(250.0)
    assert row.default_loss == pytest.approx(28.625)
    assert row.net_profit == pytest.approx(221.375)
    assert row.profit_margin_pct == pytest.approx(22.1)


def test_null_amount_counts_as_a_transaction(spark):
    rows = [purchase(amount="10.00"), purchase(amount=None)]
    row = reports.category_performance(purchases(spark, rows)).collect()[0]
    assert (float(row.revenue), row.transactions, row.avg_ticket) == (10.0, 2, 10.0)


def test_null_city_left_out_of_city_report_only(spark):
    rows = [purchase(city_id=None), purchase(city_id=2)]
    df = purchases(spark, rows)
    assert [r.city_id for r in reports.city_performance(df).collect()] == [2]
    assert reports.category_performance(df).collect()[0].transactions == 2


def test_wall_clock_hours_ignore_session_zone(spark):
    rows = [purchase(when=(2017, 12, 31, 23, 30))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            clean = clean_purchases(purchases(spark, rows), merchants(spark, [])).collect()[0]
            assert (clean.hour, clean.month) == (23, dt.date(2017, 12, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zero_revenue_segment_has_null_margin(spark):
    rows = [purchase(installments=5, amount="0.00")]
    row = reports.installment_profitability(purchases(spark, rows)).collect()[0]
    assert row.profit_margin_pct is None


def test_null_hour_label_stays_null(spark):
    rows = [purchase(when=(2017, 1, 1, 0, 0)), purchase(when=(2017, 1, 1, 8, 0)), purchase(when=None)]
    got = {r.hour for r in reports.top_hours(purchases(spark, rows)).collect()}
    assert got == {"0000", "0800", None}


def test_midnight_crossing_window(spark):
    rows = [purchase(when=(2017, 1, 1, h, 0), amount="1.00") for h in range(24)]
    candidates = spark.createDataFrame([("late", 22, 2)], "window_name string, open_hour int, close_hour int")
    row = windows.operating_windows(purchases(spark, rows), candidates).collect()[0]
    assert (row.hours, float(row.revenue), row.revenue_per_hour) == (4, 4.0, 1.0)


def test_city_dominated_by_other_category(spark):
    rows = [purchase(merchant_id="M1", category="B")] * 3 + [purchase(merchant_id=f"X{i}", category="A") for i in range(5)]
    row = [r for r in reports.city_category_affinity(purchases(spark, rows)).collect() if r.merchant_id == "M1"][0]
    assert row.correlation == "NO - Different category"


def test_top_category_by_rows_not_revenue(spark):
    rows = [purchase(category="A", amount="1.00")] * 3 + [purchase(category="B", amount="100.00")]
    assert reports.city_performance(purchases(spark, rows)).collect()[0].top_category == "A"


def test_empty_input_keeps_schemas(spark):
    empty = purchases(spark, [])
    no_merchants = merchants(spark, [])
    plans = [
        reports.top_merchants(empty, no_merchants),
        reports.merchant_state_average(empty, no_merchants),
        reports.top_hours(empty),
        reports.city_category_affinity(empty),
        reports.city_performance(empty),
        reports.category_performance(empty),
        reports.monthly_seasonality(empty),
        reports.hourly_profile(empty),
        reports.installment_profitability(empty),
        merchant_plans.merchant_top_city(empty),
        market.city_competition(empty),
        insights.seasonal_extremes(empty),
    ]
    for plan in plans:
        assert plan.count() == 0
    overview = market.dataset_overview(empty).collect()
    assert len(overview) == 1 and overview[0].transactions == 0
    summary = insights.installment_summary(empty).collect()[0]
    assert summary.installment_share_pct is None
    assert insights.affinity_rate(reports.city_category_affinity(empty)).collect()[0].match_pct is None


def test_lookup_of_hot_and_missing_merchants(spark):
    rows = [purchase(merchant_id="HOT")] * 300 + [purchase(merchant_id=f"M{i}") for i in range(40)]
    rows += [purchase(merchant_id=None)] * 200 + [purchase(merchant_id="UNLISTED")]
    listing = merchants(spark, [("HOT", "Hot shop"), ("HOT", "Another"), ("M1", "One"), ("M2", None)])
    names = clean_purchases(purchases(spark, rows), listing).groupBy("merchant_name").count().collect()
    found = {r.merchant_name: r["count"] for r in names}
    assert found["Another"] == 300
    assert found[None] == 200
    assert found["One"] == found["M2"] == found["UNLISTED"] == 1
    assert sum(found.values()) == len(rows)


def test_zoned_timestamps_do_not_depend_on_the_session_zone(spark, tmp_path):
    from marketlens.sources.readers import read_purchases

    spark.sql(
        "SELECT 'M1' shop, 1 city_id, 1 state_id, 'A' category, 5.0 purchase_amount, 1 installments, "
        "timestamp '2017-12-31 23:30:00Z' sold_at"
    ).write.parquet(str(tmp_path / "p"))
    names = {"merchant_id": "shop", "purchase_date": "sold_at"}
    before, hours = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            utc = read_purchases(spark, str(tmp_path / "p"), columns=names).selectExpr("string(purchase_date) d").first().d
            local = read_purchases(spark, str(tmp_path / "p"), "America/Sao_Paulo", names).selectExpr("string(purchase_date) d").first().d
            hours.add((utc, local))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == {("2017-12-31 23:30:00", "2017-12-31 21:30:00")}
