"""Streaming queries over purchase files.

Every ``run_*`` function starts a query on ``source`` (a folder that
receives purchase files, optionally filtered by a file-name ``pattern``),
processes everything available, stops, and returns the published table as
a batch DataFrame.  Calling it again with the
same checkpoint resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import (
    installment_type,
    month_label,
)
from marketlens.operators.aggregates import avg_ticket, sales_measures
from marketlens.operators.cleaning import (
    CLEAN_COLUMNS,
    attach_names,
    merchant_dimension,
    with_buckets,
)
from marketlens.operators.incremental import GroupTable, replace_groups
from marketlens.operators.ranking import top_n_per_group
from marketlens.plans.reports import with_profit
from marketlens.sources.schemas import PURCHASES_SCHEMA
from marketlens.sources.sinks import materialize
from marketlens.sources.storage import path_exists


def purchase_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Purchase files arriving in the folder ``source`` as an unbounded
    table with the declared schema.  ``pattern`` keeps only file names
    matching a glob; each micro-batch takes at most
    ``max_files_per_trigger`` new files."""
    reader = spark.readStream.schema(PURCHASES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def _run(writer) -> None:
    """Process everything available, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest ---------------------------------------------------------------------


# --- running KPI tables -------------------------------------------------------------


def _publish_complete(
    aggregate: DataFrame, checkpoint: str, output: str, finish: Callable[[DataFrame], DataFrame]
) -> None:
    """Keep ``aggregate`` in the checkpoint's state store and publish its
    full, finished result after every batch.

    Versions alternate between two slot folders (``slot=<epoch % 2>``) and
    carry their epoch; each is written by dynamic partition overwrite, which
    swaps in the slot folder at commit, so readers of
    :func:`read_published` always see the last complete version while the
    next one is written.  A replayed batch rewrites its own slot.
    """

    def publish(batch: DataFrame, epoch_id: int) -> None:
        version = finish(batch).withColumns(
            {"_epoch": F.lit(epoch_id).cast("long"), "_slot": F.lit(epoch_id % 2).cast("int")}
        )
        (
            version.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_slot")
            .parquet(output)
        )

    _run(
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )


def _published(aggregate: DataFrame, output: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The published table, or an empty one with its columns when no batch
    has run yet (no files have arrived)."""
    spark = aggregate.sparkSession
    empty = finish(spark.createDataFrame([], aggregate.schema))
    return read_published(spark, output, empty.schema) if path_exists(spark, output) else empty


def read_published(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The latest complete version of a table published by a streaming
    query (the rows of the highest epoch), read with its declared columns."""
    versioned = T.StructType([*schema, T.StructField("_epoch", T.LongType()), T.StructField("_slot", T.IntegerType())])
    stored = spark.read.schema(versioned).parquet(output)
    latest = stored.agg(F.max("_epoch")).scalar()
    return stored.filter(F.col("_epoch") == latest).drop("_epoch", "_slot")


def _kpis(batch: DataFrame, keys: list[str]) -> DataFrame:
    return batch.select(
        *keys, "revenue", "transactions", avg_ticket("revenue", "amounts").alias("avg_ticket")
    )


def run_city_kpis(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Running revenue, transactions and average ticket per non-null city."""
    stream = purchase_stream(spark, source, max_files_per_trigger, pattern)
    aggregate = stream.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(*sales_measures())

    def finish(batch: DataFrame) -> DataFrame:
        return _kpis(batch, ["city_id"])

    _publish_complete(aggregate, checkpoint, output, finish)
    return _published(aggregate, output, finish)


def run_hourly_profile(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Running KPIs per hour of the day, null hour included."""
    stream = with_buckets(purchase_stream(spark, source, max_files_per_trigger, pattern))
    aggregate = stream.groupBy("hour").agg(*sales_measures())

    def finish(batch: DataFrame) -> DataFrame:
        return _kpis(batch, ["hour"])

    _publish_complete(aggregate, checkpoint, output, finish)
    return _published(aggregate, output, finish)


def run_monthly_seasonality(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Running KPIs per purchase month; a row arriving months late still
    updates its own month because no watermark evicts month state."""
    stream = with_buckets(purchase_stream(spark, source, max_files_per_trigger, pattern))
    aggregate = stream.groupBy("month").agg(*sales_measures())

    def finish(batch: DataFrame) -> DataFrame:
        return _kpis(batch, ["month"]).select(
            "month", month_label("month").alias("month_label"), "revenue", "transactions", "avg_ticket"
        )

    _publish_complete(aggregate, checkpoint, output, finish)
    return _published(aggregate, output, finish)


def run_installment_profitability(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Running installment profit comparison."""
    stream = purchase_stream(spark, source, max_files_per_trigger, pattern)
    aggregate = (
        stream.withColumn("installment_type", installment_type("installments"))
        .groupBy("installment_type")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("purchase_amount").alias("total_revenue"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return with_profit(batch).select(
            "installment_type",
            "transactions",
            "total_revenue",
            "gross_profit",
            "default_loss",
            "net_profit",
            "profit_margin_pct",
        )

    _publish_complete(aggregate, checkpoint, output, finish)
    return _published(aggregate, output, finish)


def run_hourly_revenue_windows(
    spark: SparkSession, source: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Revenue and rows in one-hour event-time windows of the purchase date.

    No watermark: a late row still lands in its window.  State holds one row
    per hour of the covered period, bounded by its length, not by volume.
    """
    stream = purchase_stream(spark, source, max_files_per_trigger, pattern).filter(
        F.col("purchase_date").isNotNull()
    )
    aggregate = stream.groupBy(F.window("purchase_date", "1 hour")).agg(
        F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("window.start").alias("window_start"), "revenue", "transactions")

    _publish_complete(aggregate, checkpoint, output, finish)
    return _published(aggregate, output, finish)


# --- top merchants ----------------------------------------------------------------

GROUP_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("total_sales", T.DecimalType(28, 2)),
        T.StructField("no_of_sales", T.LongType()),
    ]
)

TOP_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("total_sales", T.DecimalType(28, 2)),
        T.StructField("no_of_sales", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)


def run_top_merchants(
    spark: SparkSession,
    source: str,
    merchants: DataFrame,
    checkpoint: str,
    output: str,
    n: int = 5,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Maintain the top ``n`` merchants by revenue per month and city.

    The streaming aggregate runs in update mode, so each batch emits only
    the (month, city, merchant) groups it changed.  They replace their
    stored rows in a group table partitioned by month; the top ``n`` of
    every touched month is then recomputed from that table and its month
    folders of the published table are overwritten.  Both steps are keyed
    by the batch id and idempotent, so a replayed batch changes nothing.
    """
    groups = GroupTable(
        path=f"{output.rstrip('/')}_groups",
        schema=GROUP_SCHEMA,
        keys=("month", "city_id", "merchant_id"),
        partition="month",
    )
    dimension = materialize(merchant_dimension(merchants))
    stream = with_buckets(purchase_stream(spark, source, max_files_per_trigger, pattern))
    aggregate = stream.groupBy("month", "city_id", "merchant_id").agg(
        F.sum("purchase_amount").alias("total_sales"), F.count(F.lit(1)).alias("no_of_sales")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        changed = batch.select(GROUP_SCHEMA.fieldNames()).persist()
        replace_groups(spark, groups, changed, f"epoch-{epoch_id}")
        months = [r[0] for r in changed.select("month").distinct().collect()]
        changed.unpersist()
        if not months:
            return
        known = [m for m in months if m is not None]
        touched = F.col("month").isin(known) if known else F.lit(False)
        if len(known) < len(months):
            touched = touched | F.col("month").isNull()
        stored = groups.read(spark).filter(touched)
        order = [F.col("total_sales").desc_nulls_last(), F.col("merchant_id").asc_nulls_last()]
        best = top_n_per_group(stored, ["month", "city_id"], order, n)
        named = attach_names(best, dimension, name_col="merchant")
        (
            named.select(TOP_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(output)
        )

    _run(
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if not path_exists(spark, output):
        return spark.createDataFrame([], TOP_SCHEMA).select(
            "month", "city_id", "rank", "merchant_id", "merchant", "total_sales", "no_of_sales"
        )
    return spark.read.schema(TOP_SCHEMA).parquet(output).select(
        "month", "city_id", "rank", "merchant_id", "merchant", "total_sales", "no_of_sales"
    )


# --- event-time months with a watermark ---------------------------------------


def run_late_data_watermark(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    delay: str = "15 days",
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Monthly revenue in event time, finalised by a watermark.

    The watermark trails the latest purchase seen by ``delay``.  Days are
    written once, in append mode, when the watermark passes their end; a row
    that arrives later than that is dropped.  A month is published once its
    last day, or any day after it, is final.
    """
    stream = purchase_stream(spark, source, max_files_per_trigger, pattern).filter(
        F.col("purchase_date").isNotNull()
    )
    days = (
        stream.withColumn("event_time", F.col("purchase_date").cast("timestamp"))
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 day"), F.to_date("purchase_date").alias("day"))
        .agg(F.sum("purchase_amount").alias("revenue"), F.count(F.lit(1)).alias("transactions"))
        .select("day", "revenue", "transactions")
    )
    _run(
        days.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
    )
    final = spark.read.schema(days.schema).parquet(output)
    months = final.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("revenue").cast(days.schema["revenue"].dataType).alias("revenue"),
        F.sum("transactions").alias("transactions"),
    )
    latest = final.agg(F.max("day")).scalar()
    return months.filter(F.last_day("month") <= latest).select(
        "month", month_label("month").alias("month_label"), "revenue", "transactions"
    )
