"""Scalar column builders.

Each helper returns a :class:`pyspark.sql.Column` made only of built-in
functions, so it stays inside whole-stage code generation.  Dates are read as
wall-clock ``timestamp_ntz`` values, which no session time zone changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fill value for a missing product category.
UNKNOWN_CATEGORY = "Unknown category"
# City or state id of a purchase whose place is unknown.
UNKNOWN_ID = -1
# Labels of the two installment segments.
WITH_INSTALLMENTS = "With Installments"
WITHOUT_INSTALLMENTS = "Without Installments"


# Type of summed amounts: a sum of decimal(18,2) values, as Spark types it.
MONEY = "decimal(28,2)"


def money(c: str | Column) -> Column:
    """A re-aggregated revenue (a sum of partial sums) in the type of a
    direct sum of amounts; it cannot exceed the direct total."""
    return _col(c).cast(MONEY)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled_category(category: str | Column = "category") -> Column:
    """Null category becomes ``Unknown category``; '' and other values stay."""
    return F.coalesce(_col(category), F.lit(UNKNOWN_CATEGORY))


def month_start(ts: str | Column = "purchase_date") -> Column:
    """First day of the calendar month of a wall-clock timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


# English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_label(month: str | Column = "month") -> Column:
    """English ``Mon yyyy`` label of a date, e.g. ``Mar 2017``; null stays
    null.  An array lookup costs far less per row than a date formatter."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(m)), F.lit(" "), F.lpad(F.year(m).cast("string"), 4, "0"))


def hour_of_day(ts: str | Column = "purchase_date") -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(_col(ts))


def hour_label(hour: str | Column = "hour") -> Column:
    """Four-character hour label: 8 gives ``0800``; null stays null."""
    h = _col(hour)
    return F.when(h.isNotNull(), F.format_string("%02d00", h))


def installment_type(installments: str | Column = "installments", threshold: int = 1) -> Column:
    """``With Installments`` above ``threshold``; everything else, null and
    junk codes included, is ``Without Installments``."""
    return F.when(_col(installments) > threshold, F.lit(WITH_INSTALLMENTS)).otherwise(
        F.lit(WITHOUT_INSTALLMENTS)
    )


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null when either is null or
    the denominator is 0 (never an error under ANSI mode)."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: str | Column, denominator: str | Column, digits: int | None = 1) -> Column:
    """Percentage ``numerator / denominator * 100`` rounded half-up to
    ``digits`` decimals (unrounded when ``digits`` is None)."""
    value = ratio(numerator, denominator) * F.lit(100.0)
    return value if digits is None else F.round(value, digits)


def avg_ticket(revenue: str | Column = "revenue", amounts: str | Column = "amounts") -> Column:
    """Mean ticket rebuilt from a revenue sum and the count of non-null
    amounts; summing both over partial groups keeps the mean exact."""
    return ratio(revenue, amounts)


def format_thousands(df: DataFrame, *columns: str, decimals: int = 0) -> DataFrame:
    """Replace each named numeric column with text such as ``1,234,567``.

    Values are rounded half to even to ``decimals`` places, all of which are
    shown; null stays null and names not in the frame are skipped.  Formatting
    is the last step of a report, after every numeric sort.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.format_number(F.col(c), decimals) for c in present})
