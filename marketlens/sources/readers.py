"""Readers for the purchases fact, the merchant list and the hour windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.schemas import (
    HOUR_WINDOWS_SCHEMA,
    MERCHANTS_SCHEMA,
    PURCHASES_SCHEMA,
    SchemaError,
    conform,
)

# CSV dialect shared by every text export and report: RFC 4180 style
# doubled quotes, UTF-8, and no trimming of leading or trailing spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading adds a null marker that never occurs in text, so only an unquoted
# empty field reads as null while a quoted "" stays an empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}


def read_purchases(
    spark: SparkSession, path: str, zone: str = "UTC", columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read purchase Parquet files into the declared typed columns.

    Files of another system can be read as they are: ``columns`` maps the
    declared names to its own, and timestamps that carry a zone become the
    wall-clock time in ``zone``.

    The Parquet footer supplies the stored schema; a missing required column
    raises :class:`~marketlens.sources.schemas.SchemaError` before any row is
    read, extra columns are ignored, and nothing is trimmed or deduplicated.
    """
    return conform(spark.read.parquet(path), PURCHASES_SCHEMA, "purchases", zone, columns)


def read_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Read the merchant list stored as Parquet."""
    return conform(spark.read.parquet(path), MERCHANTS_SCHEMA, "merchants")


def read_merchants_csv(
    spark: SparkSession, path: str, infer_types: bool = False, columns: Sequence[str] = tuple(MERCHANTS_SCHEMA.names)
) -> DataFrame:
    """Read the merchant list from a headed CSV export, keeping ids as text.

    The columns are declared as text, so an id such as ``007`` keeps its
    zeros and nothing is read before the first action; an export with more
    columns, or with others in between, names all of them in ``columns``.  A
    header that differs from the declared columns fails when rows are read.
    ``infer_types`` lets Spark take the columns from the header and infer their types, as a plain
    CSV read would (numeric-looking ids then lose leading zeros).  An empty
    name reads back as null, like a missing one.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
    if infer_types:
        reader = reader.option("inferSchema", "true")
    else:
        text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        reader = reader.schema(text).option("enforceSchema", "false")
    merchants = conform(reader.csv(path), MERCHANTS_SCHEMA, "merchants")
    name = F.col("merchant_name")
    return merchants.withColumn("merchant_name", F.when(name != "", name))


def import_purchases(
    export: DataFrame, columns: Mapping[str, str], path: str, zone: str = "UTC"
) -> DataFrame:
    """Store the sales table of another system as a purchases table at ``path`` and return it.

    ``columns`` maps the export's column names to those of purchases; other
    columns are ignored and their order does not matter.  Points in time
    become the wall-clock time in ``zone``, with the daylight saving of their
    date, whatever the session's zone is.  All rows and other values stay.  A
    column that is mapped but missing, or a purchases column that nothing is
    mapped to, raises :class:`~marketlens.sources.schemas.SchemaError` before
    anything is written.
    """
    missing = sorted(set(columns) - set(export.columns))
    if missing:
        raise SchemaError(f"export: missing mapped column(s) {', '.join(missing)}")
    renamed = export.select([F.col(f"`{theirs}`").alias(ours) for theirs, ours in columns.items()])
    conform(renamed, PURCHASES_SCHEMA, "export", zone).write.mode("overwrite").parquet(path)
    return read_purchases(export.sparkSession, path)


def read_hour_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the candidate opening windows."""
    return conform(spark.read.parquet(path), HOUR_WINDOWS_SCHEMA, "hour_windows")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.parquet"

    @property
    def purchases(self) -> DataFrame:
        return read_purchases(self.spark, self.path("purchases"))

    @property
    def late_purchases(self) -> DataFrame:
        return read_purchases(self.spark, self.path("late_purchases"))

    @property
    def merchants(self) -> DataFrame:
        return read_merchants(self.spark, self.path("merchants"))

    @property
    def hour_windows(self) -> DataFrame:
        return read_hour_windows(self.spark, self.path("hour_windows"))


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return handles on ``<data_dir>/<table>.parquet`` for every input table."""
    return Tables(spark, data_dir)
