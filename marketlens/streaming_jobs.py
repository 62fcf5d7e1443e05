"""Runnable streaming jobs: each streams the purchase files of ``data_dir``
(``purchases*.parquet``, each a file or a folder of part files), keeps its checkpoint and
published table in a fresh folder under the shared folder, processes
everything available and returns the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.readers import load_tables
from marketlens.sources.sinks import new_work_dir
from marketlens.streaming import queries


def _purchases(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/purchases*.parquet"


def _paths(spark: SparkSession, job: str) -> dict[str, str]:
    root = new_work_dir(spark, job)
    return {"checkpoint": f"{root}/checkpoint", "output": f"{root}/output"}


def streaming_purchase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchases into the clean fact, exactly once."""
    merchants = load_tables(spark, data_dir).merchants
    return queries.run_ingest(spark, _purchases(data_dir), merchants, **_paths(spark, "streaming_purchase_ingest"))


def streaming_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running city KPIs."""
    return queries.run_city_kpis(spark, _purchases(data_dir), **_paths(spark, "streaming_city_kpis"))


def streaming_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running KPIs per hour of the day."""
    return queries.run_hourly_profile(spark, _purchases(data_dir), **_paths(spark, "streaming_hourly_profile"))


def streaming_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running KPIs per purchase month, late rows included."""
    return queries.run_monthly_seasonality(spark, _purchases(data_dir), **_paths(spark, "streaming_monthly_seasonality"))


def streaming_installment_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running installment profit comparison."""
    return queries.run_installment_profitability(
        spark, _purchases(data_dir), **_paths(spark, "streaming_installment_profitability")
    )


def streaming_hourly_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in one-hour event-time windows."""
    return queries.run_hourly_revenue_windows(
        spark, _purchases(data_dir), **_paths(spark, "streaming_hourly_revenue_windows")
    )


def streaming_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top 5 merchants per month and city."""
    merchants = load_tables(spark, data_dir).merchants
    return queries.run_top_merchants(spark, _purchases(data_dir), merchants, **_paths(spark, "streaming_top_merchants"))


def streaming_late_data_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time monthly revenue finalised by a watermark."""
    return queries.run_late_data_watermark(
        spark, _purchases(data_dir), **_paths(spark, "streaming_late_data_watermark")
    )
