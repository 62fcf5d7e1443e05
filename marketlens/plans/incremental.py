"""Incremental maintenance after a late delivery of purchases.

* The (month, city, merchant) sales table keeps merchant ids; names are
  attached when it is read.
* The KPI table holds the totals per city, category, month, hour and
  installment type in a part of its own each, from one aggregate over each
  delivery.

Both store revenue, row count and the count of non-null amounts, so every
measure stays exact after any number of merges, and neither rescans history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import installment_type
from marketlens.operators.aggregates import avg_ticket
from marketlens.operators.cleaning import attach_names, merchant_dimension, with_buckets
from marketlens.operators.incremental import MergedTable
from marketlens.sources.sinks import write_table

SALES_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("total_sales", T.DecimalType(28, 2)),
        T.StructField("no_of_sales", T.LongType()),
        T.StructField("amounts", T.LongType()),
    ]
)

KPI_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("revenue", T.DecimalType(28, 2)),
        T.StructField("transactions", T.LongType()),
        T.StructField("amounts", T.LongType()),
    ]
)


def sales_table(path: str) -> MergedTable:
    measures = ("total_sales", "no_of_sales", "amounts")
    return MergedTable(path, SALES_SCHEMA, ("month", "city_id", "merchant_id"), measures, "month", "no_of_sales")


def merge_sales(
    spark: SparkSession, path: str, purchases: DataFrame, merchants: DataFrame, batch_id: str, replaces: str | None = None
) -> bool:
    """Add a delivery to the sales table at ``path``; False when the batch
    was merged before.  With ``replaces``, it takes the place of the delivery
    merged under that id.  The merchant list of the latest merge gives the names."""
    table = sales_table(path)
    if table.is_applied(spark, batch_id):
        return False
    write_table(merchant_dimension(merchants), f"{path.rstrip('/')}_merchants")
    groups = with_buckets(purchases).groupBy("month", "city_id", "merchant_id").agg(
        F.sum("purchase_amount").alias("total_sales"), F.count(F.lit(1)).alias("no_of_sales"),
        F.count("purchase_amount").alias("amounts"),
    )
    return table.merge(groups, batch_id, replaces)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales table over all merged deliveries, with merchant names."""
    names = spark.read.parquet(f"{path.rstrip('/')}_merchants")
    return attach_names(sales_table(path).read(spark), names).select(
        "month", "city_id", "merchant_id", "merchant_name", F.when(F.col("amounts") > 0, F.col("total_sales")).alias("total_sales"), "no_of_sales"
    )


def kpi_table(root: str) -> MergedTable:
    measures = ("revenue", "transactions", "amounts")
    return MergedTable(root, KPI_SCHEMA, ("dimension", "value"), measures, "dimension", "transactions")


def kpi_delta(purchases: DataFrame) -> DataFrame:
    """A delivery aggregated per value of all five KPI dimensions in one pass.

    Values are text; rows where one is null are kept except for the city.
    """
    values = {
        "city": F.col("city_id").cast("string"),
        "category": F.col("category"),
        "month": F.date_format("month", "yyyy-MM-dd"),
        "hour": F.col("hour").cast("string"),
        "installment_type": installment_type("installments"),
    }
    fact = with_buckets(purchases).select("purchase_amount", *[c.alias(f"_{n}") for n, c in values.items()])
    grouped = fact.groupingSets([[F.col(f"_{n}")] for n in values], *[F.col(f"_{n}") for n in values]).agg(
        F.grouping_id().alias("_set"),
        F.sum("purchase_amount").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count("purchase_amount").alias("amounts"),
    )
    # A set's id has a zero bit for the one column that it groups by.
    ids = {n: (1 << len(values)) - 1 - (1 << (len(values) - 1 - i)) for i, n in enumerate(values)}
    dimension, value = F.lit(None), F.lit(None)
    for n, i in ids.items():
        dimension = F.when(F.col("_set") == i, n).otherwise(dimension)
        value = F.when(F.col("_set") == i, F.col(f"_{n}")).otherwise(value)
    return grouped.select(
        dimension.alias("dimension"), value.alias("value"), "revenue", "transactions", "amounts"
    ).filter((F.col("dimension") != "city") | F.col("value").isNotNull())


def refresh_kpis(spark: SparkSession, root: str, purchases: DataFrame, batch_id: str) -> bool:
    """Add a delivery to the KPI table under ``root``; False if it was merged before."""
    table = kpi_table(root)
    return not table.is_applied(spark, batch_id) and table.merge(kpi_delta(purchases), batch_id)


def read_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Totals per dimension and value over all merged deliveries."""
    return kpi_table(root).read(spark).select(
        "dimension", "value", F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue"), "transactions",
        avg_ticket("revenue", "amounts").alias("avg_ticket"),
    )
