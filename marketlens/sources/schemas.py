"""Declared table schemas.

Every input is read schema-on-read and then conformed to one of these flat
schemas: required columns must exist, extra columns are dropped, and values
are cast to the declared type with ``try_cast`` so that an unreadable value
(for example a date string that does not parse) becomes null instead of
failing the whole job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("state_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("purchase_date", T.TimestampNTZType()),
        T.StructField("purchase_amount", T.DecimalType(18, 2)),
        T.StructField("installments", T.IntegerType()),
    ]
)

MERCHANTS_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
    ]
)

HOUR_WINDOWS_SCHEMA = T.StructType(
    [
        T.StructField("window_name", T.StringType()),
        T.StructField("open_hour", T.IntegerType()),
        T.StructField("close_hour", T.IntegerType()),
    ]
)

PURCHASE_COLUMNS = [f.name for f in PURCHASES_SCHEMA]


class SchemaError(ValueError):
    """Raised before any work when an input lacks a required column or
    carries a column whose type cannot be converted to the declared one."""


_NESTED = (T.StructType, T.ArrayType, T.MapType, T.BinaryType)
_NUMERIC = (T.NumericType, T.StringType)
_TEMPORAL = (T.TimestampNTZType, T.TimestampType, T.DateType, T.StringType)


def _usable(actual: T.DataType, declared: T.DataType) -> bool:
    if isinstance(actual, _NESTED):
        return False
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType, T.DateType)):
        return isinstance(actual, _TEMPORAL)
    if isinstance(declared, T.NumericType):
        return isinstance(actual, _NUMERIC)
    return True


def wall_clock(column: Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, whatever the session's zone is."""
    seconds = F.unix_micros(column).cast("decimal(24,6)") / F.lit(1_000_000).cast("decimal(7,0)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def _converted(name: str, actual: T.DataType, declared: T.DataType, zone: str) -> Column:
    column = F.col(name)
    if isinstance(actual, T.TimestampType) and isinstance(declared, T.TimestampNTZType):
        return wall_clock(column, zone).alias(name)
    if actual == declared:
        return column
    return column.try_cast(declared).alias(name)


def conform(
    df: DataFrame,
    schema: T.StructType,
    table: str,
    zone: str = "UTC",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Project ``df`` onto ``schema``.

    ``columns`` maps declared column names to the names they have in ``df``.
    Timestamps with a zone become the wall-clock time in ``zone``.

    Raises :class:`SchemaError` when a required column is missing or has an
    unusable type (nested, binary, or non-numeric text for a number column is
    still accepted as text and cast per value).  The check reads only the
    schema, so it fails before any row is processed.
    """
    if columns:
        stored = {f.name for f in df.schema}
        df = df.select([
            F.col(f"`{columns.get(f.name, f.name)}`").alias(f.name)
            for f in schema if columns.get(f.name, f.name) in stored
        ])
    actual = {f.name: f.dataType for f in df.schema}
    missing = [f.name for f in schema if f.name not in actual]
    if missing:
        raise SchemaError(f"{table}: missing required column(s) {', '.join(missing)}")
    bad = [
        f"{f.name} ({actual[f.name].simpleString()})"
        for f in schema
        if not _usable(actual[f.name], f.dataType)
    ]
    if bad:
        raise SchemaError(f"{table}: unusable column type(s) {', '.join(bad)}")
    return df.select([_converted(f.name, actual[f.name], f.dataType, zone) for f in schema])
