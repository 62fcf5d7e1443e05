"""Revenue captured by opening-hour windows.

Purchases are reduced to revenue per hour (or per city and hour) first; the
windows, expanded to their covered hours, are then joined on the hour, so
the join input is bounded by 24 rows per city whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import percent, ratio
from marketlens.operators.cleaning import with_buckets
from marketlens.operators.hours import window_hours
from marketlens.plans.market import hourly_revenue, hours_of_day
from marketlens.sources.sinks import materialize


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def _full_day(hourly: DataFrame) -> DataFrame:
    """24 rows of hourly revenue, 0 for hours without sales."""
    spark = hourly.sparkSession
    return hours_of_day(spark).join(hourly.filter(F.col("hour").isNotNull()), "hour", "left").select(
        "hour", F.coalesce("revenue", _zero()).cast("decimal(28,2)").alias("revenue")
    )


def operating_windows(purchases: DataFrame, windows: DataFrame) -> DataFrame:
    """Per candidate window: covered hours, revenue, share of all revenue
    (null-hour rows in the total), revenue per open hour and both ranks."""
    hourly = materialize(hourly_revenue(purchases))
    total = hourly.agg(F.sum("revenue")).scalar()
    covered = window_hours(windows).join(_full_day(hourly), "hour")
    per_window = covered.groupBy("window_name", "open_hour", "close_hour", "hours").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue")
    )
    per_hour = ratio("revenue", "hours")
    scored = per_window.select(
        "window_name",
        "open_hour",
        "close_hour",
        F.col("hours").cast("int").alias("hours"),
        "revenue",
        percent("revenue", total, None).alias("share_pct"),
        per_hour.alias("revenue_per_hour"),
    )
    by_revenue = Window.orderBy(F.col("revenue").desc(), F.col("window_name").asc())
    by_hour = Window.orderBy(F.col("revenue_per_hour").desc(), F.col("window_name").asc())
    return scored.select(
        "*",
        F.row_number().over(by_revenue).alias("revenue_rank"),
        F.row_number().over(by_hour).alias("per_hour_rank"),
    )


def city_operating_windows(purchases: DataFrame, windows: DataFrame) -> DataFrame:
    """Revenue each window captures in each non-null city, with its share of
    the city's revenue and its rank by revenue per open hour in the city.

    Every city gets all 24 hours (generated per city with ``explode``, 0
    revenue when none), so every (city, window) pair has a row.
    """
    per_hour = materialize(
        with_buckets(purchases)
        .filter(F.col("city_id").isNotNull())
        .groupBy("city_id", "hour")
        .agg(F.sum("purchase_amount").alias("revenue"))
    )
    city_total = per_hour.groupBy("city_id").agg(F.sum("revenue").alias("city_revenue"))
    day = city_total.select(
        "city_id", "city_revenue", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    full = day.join(per_hour.filter(F.col("hour").isNotNull()), ["city_id", "hour"], "left")
    covered = full.join(window_hours(windows), "hour")
    per_window = covered.groupBy("city_id", "window_name", "hours").agg(
        F.coalesce(F.sum("revenue"), _zero()).cast("decimal(28,2)").alias("revenue"),
        F.first("city_revenue").alias("city_revenue"),
    )
    scored = per_window.select(
        "city_id",
        "window_name",
        "revenue",
        percent("revenue", "city_revenue", None).alias("share_pct"),
        ratio("revenue", "hours").alias("revenue_per_hour"),
    )
    rank = F.row_number().over(
        Window.partitionBy("city_id").orderBy(
            F.col("revenue_per_hour").desc(), F.col("window_name").asc()
        )
    )
    return scored.withColumn("rank", rank)


def best_operating_window(purchases: DataFrame) -> DataFrame:
    """For each opening length 1..24 hours, the block of consecutive hours
    (wrapping past midnight) with most revenue, ties to the earliest start.

    The 24 hourly revenues are gathered into one array; the 576 candidate
    (start, length) blocks are generated from it and summed with array
    functions, independent of the data size.
    """
    hourly = materialize(hourly_revenue(purchases))
    total = hourly.agg(F.sum("revenue")).scalar()
    day = _full_day(hourly).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("hour", "revenue"))), lambda s: s["revenue"]
        ).alias("rev")
    )
    hours = F.sequence(F.lit(0), F.lit(23))
    blocks = day.select(
        "rev", F.explode(hours).alias("open_hour")
    ).select("rev", "open_hour", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("hours"))
    block_revenue = F.aggregate(
        F.sequence(F.lit(0), F.col("hours") - 1),
        _zero(),
        lambda acc, i: (acc + F.get(F.col("rev"), (F.col("open_hour") + i) % 24)).cast("decimal(28,2)"),
    )
    scored = blocks.select("hours", "open_hour", block_revenue.alias("revenue"))
    best = scored.withColumn(
        "_pick",
        F.row_number().over(
            Window.partitionBy("hours").orderBy(F.col("revenue").desc(), F.col("open_hour").asc())
        ),
    ).filter(F.col("_pick") == 1)
    close = F.col("open_hour") + F.col("hours")
    return best.select(
        F.col("hours").cast("int").alias("hours"),
        F.col("open_hour").cast("int").alias("open_hour"),
        F.when(close > 24, close - 24).otherwise(close).cast("int").alias("close_hour"),
        "revenue",
        percent("revenue", total, None).alias("share_pct"),
        ratio("revenue", "hours").alias("revenue_per_hour"),
    )
