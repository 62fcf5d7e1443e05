"""Column expressions shared by every job; all are built-in Spark functions."""

from marketlens.functions.columns import (
    UNKNOWN_CATEGORY,
    WITH_INSTALLMENTS,
    WITHOUT_INSTALLMENTS,
    avg_ticket,
    filled_category,
    format_thousands,
    hour_label,
    hour_of_day,
    installment_type,
    money,
    month_label,
    month_start,
    percent,
    ratio,
)

__all__ = [
    "UNKNOWN_CATEGORY",
    "WITH_INSTALLMENTS",
    "WITHOUT_INSTALLMENTS",
    "avg_ticket",
    "filled_category",
    "format_thousands",
    "hour_label",
    "hour_of_day",
    "installment_type",
    "money",
    "month_label",
    "month_start",
    "percent",
    "ratio",
]
