"""Grouped sales measures.

All aggregates are exact and run as a partial (map-side) aggregate followed by
a final one, so a hot key costs one row per map task in the shuffle.
Revenue keeps the decimal type (``decimal(28,2)`` for a ``decimal(18,2)``
amount).  ``amounts`` is the number of non-null amounts and lets a mean be
rebuilt from partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import avg_ticket, money


def sales_measures(amount: str = "purchase_amount") -> list[Column]:
    """revenue (sum, null if no amount), transactions (rows, nulls included)
    and amounts (non-null amounts)."""
    return [
        F.sum(amount).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count(amount).alias("amounts"),
    ]


def rollup_measures() -> list[Column]:
    """Combine rows produced by :func:`sales_measures` into coarser groups."""
    return [
        money(F.sum("revenue")).alias("revenue"),
        F.sum("transactions").alias("transactions"),
        F.sum("amounts").alias("amounts"),
    ]


def sales_by(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """revenue, transactions and amounts per group of ``keys``."""
    return df.groupBy(*keys).agg(*sales_measures())


def kpi_summary(df: DataFrame, keys: list[str | Column]) -> DataFrame:
    """revenue, transactions and avg_ticket per group of ``keys``."""
    return with_avg_ticket(sales_by(df, keys))


def with_avg_ticket(df: DataFrame) -> DataFrame:
    """Replace ``amounts`` by ``avg_ticket = revenue / amounts``."""
    return df.withColumn("avg_ticket", avg_ticket("revenue", "amounts")).drop("amounts")
