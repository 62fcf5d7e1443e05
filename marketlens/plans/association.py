"""How strongly categories depend on cities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import UNKNOWN_ID
from marketlens.sources.sinks import materialize


def city_category_association(purchases: DataFrame) -> DataFrame:
    """One row with the chi-square statistic and Cramér's V of city against category.

    Purchases of an unknown city or category are left out.  With fewer than
    two cities or categories chi-square is 0 and V is null.

    Pairs without purchases count too, but are never made: a city adds its
    row count times the share of all purchases that lies in categories it
    lacks.  All terms are positive, so equal mixes give exactly 0.
    """
    pairs = materialize(
        purchases.where((F.col("city_id") != UNKNOWN_ID) & (F.col("category") != ""))
        .groupBy("city_id", "category").agg(F.count(F.lit(1)).alias("observed"))
    )
    categories = pairs.groupBy("category").agg(F.sum("observed").alias("in_category"))
    size = categories.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("in_category"), F.lit(0)).alias("rows")).first()
    total = F.lit(float(size.rows))
    in_city = F.sum("observed").alias("in_city")
    expected = F.col("in_city") * F.col("in_category") / total
    terms = (
        pairs.join(pairs.groupBy("city_id").agg(in_city), "city_id").join(categories, "category")
        .groupBy("city_id").agg(
            F.sum((F.col("observed") - expected) * (F.col("observed") - expected) / expected).alias("present"),
            (F.first("in_city") * (F.lit(size.rows) - F.sum("in_category")) / total).alias("absent"),
        )
    )
    sums = terms.agg(F.count(F.lit(1)).alias("cities"), F.sum(F.col("present") + F.col("absent")).alias("sum"))
    smaller = F.least("cities", F.lit(size.n))
    chi_square = F.when(smaller >= 2, F.col("sum")).otherwise(0.0)
    # The largest possible value can be passed by a rounding error only.
    v = F.when(smaller >= 2, F.least(F.lit(1.0), F.sqrt(F.col("sum") / (total * (smaller - 1)))))
    return sums.select(
        "cities", F.lit(size.n).cast("bigint").alias("categories"), F.lit(size.rows).cast("bigint").alias("transactions"),
        chi_square.alias("chi_square"), v.alias("cramers_v"),
    )
