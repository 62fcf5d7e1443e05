"""Writers for reports and stored tables, and the shared work area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.readers import CSV_OPTIONS


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by every executor for stored tables and checkpoints.

    It is the ``spark.checkpoint.dir`` the cluster names.  Only a local-mode
    session without that setting falls back to a fresh temporary folder,
    which is then also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is needed for stored tables"
        )
    folder = tempfile.mkdtemp(prefix="marketlens-")
    context.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes below the shared folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_dir(spark)}/marketlens/checkpoints")
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Used for an aggregate that a plan reads several times (in joins, windows
    or scalar subqueries): the purchases behind it are scanned once, and the
    lineage is cut, so a lost executor never forces the scan again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_step(df: DataFrame) -> DataFrame:
    """Compute one step of a loop whose steps build on each other, and keep it as a stored table.

    A checkpoint keeps the size that the optimizer estimated.  Joins multiply
    these estimates, so that after some steps planning takes longer than the
    work; a stored table has its true size.
    """
    path = new_work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None
) -> None:
    """Write ``df`` as Parquet, replacing whatever was at ``path``.

    ``compression`` names a Parquet codec; without it the session's own is used."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a report as headed CSV, replacing the folder.

    With ``single_file`` the rows go through one writer task, which keeps the
    order of a sorted frame and yields one part file; reports whose size
    grows with the data can pass ``single_file=False``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_merchants_csv(merchants: DataFrame, path: str) -> None:
    """Export the merchant list as a headed CSV folder, every row kept."""
    merchants.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
