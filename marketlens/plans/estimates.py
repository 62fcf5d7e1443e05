"""Fast estimates for very large inputs.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``), which
count small sets exactly and keep large ones within about 1%, and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
partial aggregates, so their cost does not depend on how keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import percent
from marketlens.operators.cleaning import with_buckets
from marketlens.sources.sinks import materialize

# Log2 of the HLL sketch size: 2^14 slots give a relative standard error of
# about 0.8%, so estimates stay within 5% with a wide margin (8 KiB per city).
DISTINCT_LG_K = 14
# Quantile summary accuracy: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10_000
# Share of all rows, in percent, from which a merchant is a heavy hitter.
# Merchant ids that the sketch of frequent ids follows at once.
SKETCHED_IDS = 100_000
HEAVY_HITTER_PCT = 1.0


def approx_city_competition(purchases: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per non-null city: exact rows and an estimate of distinct non-null
    merchant ids (0 when the city has none)."""
    sketch = F.hll_sketch_agg("merchant_id", lg_k)
    return (
        purchases.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.hll_sketch_estimate(sketch).cast("double").alias("merchants_estimate"),
        )
    )


def ticket_size_quantiles(purchases: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per filled category: the number of non-null amounts and estimates of
    their 25th, 50th and 90th percentiles."""
    quantiles = F.percentile_approx(
        F.col("purchase_amount").cast("double"), [0.25, 0.5, 0.9], accuracy
    )
    summary = with_buckets(purchases).groupBy("category").agg(
        F.count("purchase_amount").alias("amounts"), quantiles.alias("_q")
    )
    return summary.select(
        "category",
        "amounts",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def approx_top_merchants(purchases: DataFrame, min_share_pct: float = HEAVY_HITTER_PCT) -> DataFrame:
    """Merchant ids (null id included) holding at least ``min_share_pct`` of
    all rows, with their estimated share.

    One pass: a sketch of bounded size follows the most frequent ids while
    the same aggregate counts all rows and those without an id, which the
    sketch leaves out.
    """
    most = int(100 / min_share_pct) + 1
    summary = purchases.agg(
        F.expr(f"approx_top_k(merchant_id, {most}, {SKETCHED_IDS})").alias("top"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("merchant_id").isNull()).alias("unknown"),
    )
    unknown = F.struct(F.lit(None).cast("string").alias("item"), F.col("unknown").alias("count"))
    ids = summary.select("total", F.inline(F.concat("top", F.array(unknown))))
    share = percent("count", F.col("total"), None).alias("share_pct")
    return ids.select(F.col("item").alias("merchant_id"), share).filter(
        F.col("share_pct") >= min_share_pct
    )
