"""Data-quality views of the raw inputs.

They find what the reports silently absorb: repeated purchase rows, ids the
merchant list lacks, names shared by several ids, merchant ids listed twice
and cities mapped to several states.  None of them removes rows from the
reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import money, percent
from marketlens.operators.cleaning import merchant_dimension
from marketlens.operators.matching import possible_matches
from marketlens.sources.schemas import PURCHASE_COLUMNS

# Validation checks, in report order.
CHECKS = (
    "null_merchant_id",
    "unlisted_merchant_id",
    "null_city",
    "null_category",
    "null_purchase_date",
    "null_amount",
    "repeated_row",
)


def same_rows(left: str, right: str, columns: list[str]) -> Column:
    """Join condition: equal in all ``columns``, nulls equal to nulls, for frames with these aliases."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def duplicate_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Each combination of the seven columns occurring two or more times,
    nulls equal to nulls, with its number of copies."""
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def late_batch_overlap(purchases: DataFrame, late: DataFrame) -> DataFrame:
    """Seven-column combinations present in both deliveries, with their
    copies in each.

    The late batch is small next to the history, so the history is first
    cut down to rows that may occur in the batch, without a shuffle; only
    those are grouped exactly and matched with a null-safe join.
    """
    history = possible_matches(purchases, late, PURCHASE_COLUMNS)
    left = history.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("purchases_copies")).alias("l")
    right = late.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("late_copies")).alias("r")
    joined = left.join(right, same_rows("l", "r", PURCHASE_COLUMNS))
    return joined.select(
        *[F.col(f"l.{c}") for c in PURCHASE_COLUMNS], "purchases_copies", "late_copies"
    )


def _normalized(column: Column) -> Column:
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def unmatched_merchant_ids(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Non-null purchase ids equal to no listed id, with their volume and
    whether a trimmed, upper-cased form matches a listed id.

    Listed ids are marked and then left out, because Spark moves an anti join
    below the aggregate, where all rows of a hot merchant meet in one task.
    """
    per_id = (
        purchases.filter(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("purchase_amount").alias("revenue"),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )
    listed = merchants.select("merchant_id").distinct()
    unmatched = per_id.join(listed.withColumn("_listed", F.lit(True)), "merchant_id", "left").where("_listed IS NULL")
    normal = listed.select(_normalized(F.col("merchant_id")).alias("_key")).distinct()
    flagged = unmatched.withColumn("_key", _normalized(F.col("merchant_id"))).join(
        normal.withColumn("normalized_match", F.lit(True)), "_key", "left"
    )
    return flagged.select(
        "merchant_id",
        "transactions",
        "revenue",
        "first_purchase",
        "last_purchase",
        F.coalesce("normalized_match", F.lit(False)).alias("normalized_match"),
    )


def shared_merchant_names(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Display names chosen for two or more ids, with the purchase volume of
    those ids.

    Purchases are reduced per id, joined to the one-row-per-id dimension and
    re-aggregated per name; a name shared by very many ids is summed by
    partial aggregation instead of being gathered in one task.
    """
    dimension = merchant_dimension(merchants).filter(F.col("merchant_name").isNotNull())
    per_id = purchases.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("purchase_amount").alias("rev")
    )
    per_name = dimension.join(per_id, "merchant_id", "left").groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
        money(F.sum("rev")).alias("revenue"),
    )
    return per_name.filter(F.col("id_count") >= 2)


def duplicate_merchant_listings(merchants: DataFrame) -> DataFrame:
    """Merchant ids listed in two or more rows, with the number of distinct
    usable names and the name kept by the dimension."""
    name = F.col("merchant_name")
    usable = F.when(name != "", name)
    return (
        merchants.groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("listed_rows"),
            F.count_distinct(usable).alias("distinct_names"),
            F.min(usable).alias("kept_name"),
        )
        .filter(F.col("listed_rows") >= 2)
    )


def city_state_conflicts(purchases: DataFrame) -> DataFrame:
    """Cities whose rows name two or more states, with the main state (most
    rows, ties to the smaller id) and the rows naming any other state."""
    pairs = (
        purchases.filter(F.col("city_id").isNotNull() & F.col("state_id").isNotNull())
        .groupBy("city_id", "state_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    city = Window.partitionBy("city_id")
    ranked = pairs.select(
        "*",
        F.count(F.lit(1)).over(city).alias("states"),
        F.sum("n").over(city).alias("_rows"),
        F.row_number().over(city.orderBy(F.col("n").desc(), F.col("state_id").asc())).alias("_pick"),
    )
    return ranked.filter((F.col("_pick") == 1) & (F.col("states") >= 2)).select(
        "city_id",
        "states",
        F.col("state_id").alias("main_state"),
        F.col("n").alias("main_state_rows"),
        (F.col("_rows") - F.col("n")).alias("conflicting_rows"),
    )


def failed_checks(purchases: DataFrame) -> Column:
    """Names of the row-level null checks a purchase fails, as an array."""
    tests = {
        "null_merchant_id": F.col("merchant_id").isNull(),
        "null_city": F.col("city_id").isNull(),
        "null_category": F.col("category").isNull(),
        "null_purchase_date": F.col("purchase_date").isNull(),
        "null_amount": F.col("purchase_amount").isNull(),
    }
    return F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]), lambda c: c.isNotNull()
    )


def quarantine_rows(purchases: DataFrame) -> DataFrame:
    """Rows that cannot be bucketed or summed (null date or null amount),
    tagged with every check they fail."""
    unusable = F.col("purchase_date").isNull() | F.col("purchase_amount").isNull()
    return purchases.filter(unusable).withColumn("failed_checks", failed_checks(purchases))


def validation_counts(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per check with the failing purchase rows and their share.

    Purchases are read once: grouping on all seven columns shows the repeats,
    the groups are summed up per merchant id, and one row per id is compared
    with the merchant list before the last sum.
    """
    copies = F.col("copies")

    def null_rows(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNull(), copies).otherwise(0))

    per_id = (
        purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("merchant_id")
        .agg(
            F.sum(copies).alias("_rows"),
            null_rows("city_id").alias("null_city"),
            null_rows("category").alias("null_category"),
            null_rows("purchase_date").alias("null_purchase_date"),
            null_rows("purchase_amount").alias("null_amount"),
            F.sum(copies - 1).alias("repeated_row"),
        )
    )
    listed = merchants.select("merchant_id", F.lit(True).alias("_listed")).distinct()
    no_id = F.col("merchant_id").isNull()
    counted = per_id.join(listed, "merchant_id", "left").withColumns(
        {
            "null_merchant_id": F.when(no_id, F.col("_rows")),
            "unlisted_merchant_id": F.when(~no_id & F.col("_listed").isNull(), F.col("_rows")),
        }
    )
    wide = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("_rows", *CHECKS)])
    pairs = ", ".join(f"'{c}', {c}" for c in CHECKS)
    long = wide.selectExpr("_rows", f"stack({len(CHECKS)}, {pairs}) AS (check, failing_rows)")
    return long.select(
        "check",
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        percent("failing_rows", "_rows", 2).alias("share_pct"),
    )
