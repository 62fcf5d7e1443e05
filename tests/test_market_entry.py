"""Advice for new merchants, repaired purchases and compared runs; rows are made up for the tests."""

import csv
from collections import Counter
from decimal import Decimal

import pytest

from marketlens import jobs
from marketlens.functions import format_thousands
from marketlens.plans import repair, sql
from marketlens.plans.association import city_category_association
from marketlens.plans.insights import entry_recommendations
from marketlens.plans.newcomers import newcomer_revenue_curve
from tests.frames import merchants, purchase, purchases
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
@pytest.mark.parametrize("name", ["newcomer_revenue_curve", "city_category_association", "entry_recommendations"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), sql.statement(name), data_dir)


def test_only_ids_that_fit_one_listed_id_are_repaired(spark):
    listed = merchants(spark, [("M_a", "x"), ("M_a", "y"), ("M_b", "x"), (" m_B", "x"), ("é1", None)])
    ids = ["M_a", " m_A\n", "m_b", " m_B", "É1", "\té1", None, "other"]
    found = repair.repaired_purchases(purchases(spark, [purchase(i, installments=n) for n, i in enumerate(ids)]), listed)
    repaired = {r.installments: r.merchant_id for r in found.collect()}
    assert [repaired[n] for n in range(len(ids))] == ["M_a", "M_a", "m_b", " m_B", "É1", "é1", None, "other"]


def test_states_follow_the_citys_main_state(spark, tmp_path):
    places = [(1, 5), (1, 5), (1, 4), (1, -1), (1, None), (2, 7), (2, 6), (3, None), (3, -1), (-1, 5), (None, 9)]
    rows = [purchase(city_id=c, state_id=s) for c, s in places]
    once = repair.repair_purchases(purchases(spark, rows), merchants(spark, []), str(tmp_path / "once"))
    found = Counter((r.city_id, r.state_id) for r in once.collect())
    assert found == Counter([(1, 5)] * 5 + [(2, 6)] * 2 + [(3, None), (3, -1), (-1, 5), (None, 9)])
    twice = repair.repaired_purchases(once, merchants(spark, []))
    assert Counter(twice.collect()) == Counter(once.collect())


def _published(folder, report):
    lines = Counter()
    for part in (folder / report).glob("*.csv"):
        with part.open(newline="") as file:
            rows = list(csv.reader(file))
        lines += Counter(map(tuple, rows[1:]))
    return lines


def test_equal_mixes_show_no_association(spark):
    equal = [purchase(city_id=c, category=k) for c in (1, 2, 3) for k in "ABBCCC" for _ in range(c)]
    row = city_category_association(purchases(spark, equal)).first()
    assert (row.cities, row.categories, row.transactions, row.chi_square, row.cramers_v) == (3, 3, 36, 0.0, 0.0)
    bound = [purchase(city_id=c, category=k) for c, k in ((1, "A"), (2, "B"), (2, "B"), (-1, "A"), (1, None), (1, ""))]
    row = city_category_association(purchases(spark, bound)).first()
    assert (row.transactions, row.chi_square, row.cramers_v) == (3, pytest.approx(3.0), pytest.approx(1.0))
    for rows in ([], [purchase()]):
        row = city_category_association(purchases(spark, rows)).first()
        assert (row.transactions, row.chi_square, row.cramers_v) == (len(rows), 0.0, None)


def test_newcomers_count_in_months_without_sales(spark):
    rows = [
        purchase("old", when=(2017, 1, 9)), purchase("new", when=(2017, 2, 1), amount="5.00"), purchase(" NEW ", when=(2017, 4, 1), amount=None),
        purchase("late", when=(2017, 4, 2), amount="2.00", city_id=2), purchase("lost", when=(2017, 4, 2), city_id=None),
        purchase("new", when=None), purchase(None, when=(2017, 3, 1)),
    ]
    found = sorted(tuple(r) for r in newcomer_revenue_curve(purchases(spark, rows)).collect())
    assert found == [
        (1, 1, 1, 1, Decimal("5.00"), 5.0), (1, 2, 1, 0, Decimal("0.00"), 0.0), (1, 3, 1, 1, Decimal("0.00"), 0.0),
        (2, 1, 1, 1, Decimal("2.00"), 2.0),
    ]
    assert newcomer_revenue_curve(purchases(spark, [])).count() == 0


def test_advice_always_has_eight_areas(spark):
    def advice(rows):
        return {r.area: (r.recommendation, r.amount) for r in entry_recommendations(purchases(spark, rows)).collect()}

    assert len(advice([])) == 8 and set(advice([]).values()) == {(None, None)}
    tied = [
        purchase(city_id=10, category="B", when=(2017, 3, 1, 12, 0), amount="1234567.80"),
        purchase(city_id=9, category="A", when=(2017, 2, 1, 12, 0), amount="1234567.80"),
        purchase(city_id=-1, category="", when=(2017, 1, 1, 3, 0), amount="9.00", installments=2),
        purchase(city_id=3, category="C", when=None, amount=None),
    ]
    assert advice(tied) == {
        "Primary City": ("City 9", "1,234,567.80"), "Secondary City": ("City 10", "1,234,567.80"),
        "Primary Category": ("Category A", "1,234,567.80"), "Secondary Category": ("Category B", "1,234,567.80"),
        "Seasonal Strategy": ("Feb 2017", "1,234,567.80"),
        "Operating Hours (Max Revenue)": ("10-20", "2,469,135.60"), "Operating Hours (Efficient)": ("10-20", "2,469,135.60"),
        "Installments": ("Accept", "1.99"),
    }
    assert advice([purchase(amount="-5.00", installments=3)])["Installments"] == ("Reject", "-1.11")


def test_thousands_with_decimals(spark):
    frame = purchases(spark, [purchase(amount="1234567.80"), purchase(amount=None)]).select("purchase_amount")
    assert {r[0] for r in format_thousands(frame, "purchase_amount", decimals=2).collect()} == {"1,234,567.80", None}
    assert {r[0] for r in format_thousands(frame, "purchase_amount").collect()} == {"1,234,568", None}


def test_repair_never_sorts_the_purchases_of_a_hot_merchant_or_city(spark):
    rows = purchases(spark, [purchase("m_a"), purchase("M_a"), purchase(None)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with a long list of merchants
    try:
        found = repair.repaired_purchases(rows, merchants(spark, [("M_a", "A")]))
        # A plan is printed from its last step to its first: these come after purchases are shuffled.
        last_steps = found._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
        assert "ShuffledHashJoin" in last_steps and "SortMergeJoin" not in last_steps
        assert [r.merchant_id for r in found.collect()].count("M_a") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
