"""Forecast and segments on inputs whose answer is known by construction."""

import datetime as dt

import pytest
from tests.frames import purchases


def test_backtest_on_real_tables_is_better_than_nothing(spark, medium_dir):
    from marketlens import jobs

    scored = jobs.monthly_revenue_forecast_backtest(spark, medium_dir)
    totals = scored.agg({"abs_error": "sum", "actual_revenue": "sum"}).collect()[0]
    assert totals["sum(abs_error)"] < totals["sum(actual_revenue)"]
