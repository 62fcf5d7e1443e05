"""Cutting a large table down to rows that may equal rows of a small one; rows are made up for the tests."""

import pytest

from marketlens.operators.matching import possible_matches
from marketlens.plans.deliveries import with_resent
from marketlens.plans.quality import late_batch_overlap
from tests.frames import purchase, purchases


@pytest.mark.parametrize("most_blocks, most_others", [(1, 60_000), (8192, 15_000)])
def test_no_equal_row_is_lost_and_few_others_are_kept(spark, most_blocks, most_others):
    value = "IF(id % 7 = 0, NULL, id)"
    rows = spark.range(200_000).selectExpr(f"{value} AS number", f"CAST({value} AS STRING) AS text")
    others = rows.where("number % 20 = 0 OR number IS NULL")
    kept = possible_matches(rows, others, ["number", "text"], most_blocks)
    assert kept.exceptAll(others).count() < most_others
    assert others.exceptAll(kept).isEmpty()
    assert possible_matches(rows, others.limit(0), ["number", "text"]).isEmpty()


def test_overlap_shuffles_only_rows_that_may_be_in_the_batch(spark):
    history = purchases(spark, [purchase(), purchase(), purchase(None, None, None, None, None, None, None), purchase(city_id=2)])
    late = purchases(spark, [purchase(), purchase(None, None, None, None, None, None, None), purchase(city_id=3)])
    found = late_batch_overlap(history, late)
    assert sorted((r.purchases_copies, r.late_copies) for r in found.collect()) == [(1, 1), (2, 1)]
    # A semi join would shuffle the whole history once the batch is too large to be sent to every task.
    assert "LeftSemi" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_delivery_is_compared_without_shuffling_the_history(spark):
    history = purchases(spark, [purchase(), purchase(), purchase(city_id=2)])
    marked = with_resent(history, purchases(spark, [purchase(), purchase(city_id=3), purchase(city_id=3)]))
    assert sorted((r.city_id, r.resent) for r in marked.collect()) == [(1, True), (3, False), (3, False)]
    assert "LeftSemi" not in marked._jdf.queryExecution().executedPlan().toString()


def test_rows_unlike_the_others_are_rarely_kept(spark):
    rows = spark.range(200_000).selectExpr("id AS number")
    # A single bit for each row would keep about 11,000 more.
    assert 10_000 <= possible_matches(rows, rows.where("number % 20 = 0"), ["number"]).count() < 14_000
