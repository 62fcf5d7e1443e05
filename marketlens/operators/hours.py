"""Opening-hour windows.

A window ``[open_hour, close_hour)`` covers the hours h with
``open_hour <= h < close_hour``; when ``close_hour`` is not above
``open_hour`` it crosses midnight and covers ``h >= open_hour or
h < close_hour`` (22 to 2 covers 22, 23, 0 and 1).  Close hour 24 ends the
day.  Windows are expanded to their covered hours with ``explode``, which
yields at most 24 rows per window whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def covers(open_hour: Column, close_hour: Column, hour: Column) -> Column:
    """True when ``hour`` lies in the half-open window."""
    inside = (hour >= open_hour) & (hour < close_hour)
    wrapped = (hour >= open_hour) | (hour < close_hour)
    return F.when(open_hour < close_hour, inside).otherwise(wrapped)


def window_hours(windows: DataFrame) -> DataFrame:
    """One row per (window, covered hour) with the window's ``hours``."""
    expanded = windows.select(
        "window_name",
        "open_hour",
        "close_hour",
        F.filter(
            F.sequence(F.lit(0), F.lit(23)),
            lambda h: covers(F.col("open_hour"), F.col("close_hour"), h),
        ).alias("_covered"),
    )
    return expanded.select(
        "window_name",
        "open_hour",
        "close_hour",
        F.size("_covered").alias("hours"),
        F.explode("_covered").alias("hour"),
    )
