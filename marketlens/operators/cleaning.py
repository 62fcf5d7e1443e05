"""Cleaning and enrichment of the purchases fact.

The merchant list is not unique on its key, so it is first reduced to one row
per id with a deterministic display name.  Because that reduction is an
aggregate, the dimension is unique on ``merchant_id`` and Catalyst can drop
the name lookup from any plan that does not use the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    filled_category,
    hour_of_day,
    month_label,
    month_start,
)

# Rows without a merchant id are spread over this many join keys.
NULL_KEYS = 100_000


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    """One row per merchant id exactly as stored.

    ``merchant_name`` is the smallest non-null, non-empty name of the id in
    code-point order (binary string order), kept as stored; ``listed_rows``
    counts the id's rows, repeats included.
    """
    name = F.col("merchant_name")
    return merchants.groupBy("merchant_id").agg(
        F.min(F.when(name != "", name)).alias("merchant_name"),
        F.count(F.lit(1)).alias("listed_rows"),
    )


def attach_names(df: DataFrame, dimension: DataFrame, name_col: str = "merchant_name") -> DataFrame:
    """Left-join display names on ``merchant_id``.

    An id missing from the dimension, or listed without a usable name, is
    shown as the id itself; a null id keeps a null name.  No row of ``df`` is
    added or lost because the dimension is unique on its key.  Join names
    after aggregating wherever possible so the lookup runs on groups, not on
    purchases.

    The join has no hint: Spark broadcasts the names or splits the partitions
    of hot merchants by the bytes it measures.  Rows without an id get join
    keys of their own that match nothing, so they do not meet in one task.
    """
    spread = F.concat(F.lit("\0"), F.pmod(F.xxhash64(*df.columns), F.lit(NULL_KEYS)).cast("string"))
    names = dimension.select(
        F.col("merchant_id").alias("_key"), F.col("merchant_name").alias("_name")
    ).filter(F.col("_key").isNotNull())
    return (
        df.withColumn("_lookup", F.coalesce("merchant_id", spread))
        .join(names, F.col("_lookup") == F.col("_key"), "left")
        .withColumn(name_col, F.coalesce(F.col("_name"), F.col("merchant_id")))
        .drop("_lookup", "_key", "_name")
    )


def with_buckets(df: DataFrame) -> DataFrame:
    """Fill the category and add ``month``, ``month_label`` and ``hour``.

    Idempotent: a frame that already carries the buckets (such as the stored
    clean fact) is returned with the category fill only.
    """
    columns = {}
    if "category" in df.columns:
        columns["category"] = filled_category("category")
    if "month" not in df.columns:
        columns["month"] = month_start("purchase_date")
    if "hour" not in df.columns:
        columns["hour"] = hour_of_day("purchase_date")
    out = df.withColumns(columns)
    if "month_label" not in df.columns:
        out = out.withColumn("month_label", month_label("month"))
    return out


CLEAN_COLUMNS = [
    "merchant_id",
    "merchant_name",
    "city_id",
    "state_id",
    "category",
    "purchase_date",
    "purchase_amount",
    "installments",
    "month",
    "month_label",
    "hour",
]


def clean_purchases(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """The clean fact shared by all reports: one row per purchase with the
    category filled, the merchant name attached and month and hour buckets.

    Names are looked up in hash tables, so that purchases are shuffled once
    and never sorted, whatever the length of the merchant list."""
    names = merchant_dimension(merchants).hint("shuffle_hash")
    return with_buckets(attach_names(purchases, names)).select(CLEAN_COLUMNS)
