"""Ranking operators: top N per group, dominant value and global top k.

Ties are always broken explicitly so that results do not depend on how the
input is partitioned.  Filtering on ``row_number`` lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle, so a skewed group sends only
its top rows across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep rows ranked 1..n within each group by ``order``; ``rank_col``
    holds the position (no gaps, no repeats)."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= n)


def rank_within(
    df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """Add the 1-based position of each row within its group."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window))


def dominant_value(
    counts: DataFrame,
    group: list[str],
    value: str,
    count_col: str,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Per group, the value with the largest ``count_col``.

    ``counts`` holds one row per (group, value) already aggregated.  Ties go
    to the smaller value, null last.  Returns the group columns, ``value``,
    ``count_col`` and any ``carry`` columns of the winning row.
    """
    best = top_n_per_group(
        counts,
        group,
        [F.col(count_col).desc_nulls_last(), F.col(value).asc_nulls_last()],
        1,
        rank_col="_pick",
    )
    return best.select(*group, value, count_col, *carry)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` runs as a take-ordered operator: every task keeps
    its own top ``k`` and only those rows are merged.  The ranked rows are
    then numbered inside one small partition of at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order))
    )


def rank_within_split(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Same result as :func:`rank_within`, without sending a large group to
    one task.

    Rows are range-partitioned on (group, order), so a group with very many
    rows spans several tasks, and sorted inside each task.  A row's place
    inside its task follows from ``monotonically_increasing_id`` (stable for
    sorted input); a small aggregate gives, per task and group, the first
    place and the row count, and a window over that small table adds the
    rows of the same group held by earlier tasks.  ``order`` must break all
    ties within a group.
    """
    from marketlens.sources.sinks import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = placed.groupBy("_part", *group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slices = slices.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    left, right = placed.alias("_r"), slices.alias("_s")
    condition = F.col("_r._part") == F.col("_s._part")
    for g in group:
        condition = condition & F.col(f"_r.{g}").eqNullSafe(F.col(f"_s.{g}"))
    joined = left.join(right, condition)
    position = F.col("_r._pos") - F.col("_s._first") + F.col("_s._before") + 1
    return joined.select("_r.*", position.cast("int").alias(rank_col)).drop("_part", "_pos")
