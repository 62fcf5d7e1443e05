"""Estimates against exact answers computed by brute force in Spark."""

import os

import pytest

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.functions.columns import filled_category
from marketlens.sources.readers import load_tables
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_distinct_merchants_within_five_percent(spark, folder):
    medium_dir = folder
    got = {r.city_id: r for r in jobs.approx_city_competition(spark, medium_dir).collect()}
    p = load_tables(spark, medium_dir).purchases.filter(F.col("city_id").isNotNull())
    exact = p.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("merchant_id").alias("d"))
    rows = exact.collect()
    assert set(got) == {r.city_id for r in rows}
    for r in rows:
        assert got[r.city_id].transactions == r.n
        if r.d == 0:
            assert got[r.city_id].merchants_estimate == 0
        else:
            assert abs(got[r.city_id].merchants_estimate - r.d) <= 0.05 * r.d


def test_quantiles_within_tolerance(spark, folder):
    medium_dir = folder
    got = {r.category: r for r in jobs.ticket_size_quantiles(spark, medium_dir).collect()}
    p = load_tables(spark, medium_dir).purchases.withColumn("category", filled_category())
    values = p.filter(F.col("purchase_amount").isNotNull()).select("category", F.col("purchase_amount").cast("double").alias("v")).toPandas()
    for category, group in values.groupby("category"):
        ordered = sorted(group.v)
        n = len(ordered)
        assert got[category].amounts == n
        for q, est in ((0.25, got[category].p25), (0.5, got[category].p50), (0.9, got[category].p90)):
            import math

            exact = ordered[max(0, math.ceil(q * n) - 1)]
            share = sum(1 for v in ordered if v <= est) / n
            assert abs(est - exact) <= 0.05 * abs(exact) or abs(share - q) <= 0.01


def test_heavy_hitters_cover_every_one_percent_merchant(spark, folder):
    medium_dir = folder
    got = {r.merchant_id: r.share_pct for r in jobs.approx_top_merchants(spark, medium_dir).collect()}
    p = load_tables(spark, medium_dir).purchases
    total = p.count()
    exact = {r.merchant_id: r["count"] * 100.0 / total for r in p.groupBy("merchant_id").count().collect()}
    for merchant, share in exact.items():
        if share >= 1.0:
            assert merchant in got
            assert abs(got[merchant] - share) <= 0.1 * share
        if share < 0.5:
            assert merchant not in got
