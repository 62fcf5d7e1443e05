"""Category growth between quarters: SQL on the data folders, and a missing month on made-up rows."""

import pytest

from marketlens import jobs
from marketlens.plans import growth, sql
from tests.oracle import assert_same_rows
from tests.frames import purchase, purchases


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_growth_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.city_category_growth(spark, data_dir), sql.statement("city_category_growth"), data_dir)


def test_a_quarter_with_a_missing_month_is_not_an_end(spark):
    months = [(2017, m) for m in (2, 3, 4, 5, 6, 7, 8, 9, 10, 11)]
    rows = [purchase(when=(y, m, 3)) for y, m in months]
    found = growth.city_category_growth(purchases(spark, rows)).collect()
    assert {(str(r.first_quarter), str(r.last_quarter)) for r in found} == {("2017-04-01", "2017-07-01")}
    assert growth.city_category_growth(purchases(spark, rows[:5])).count() == 0
