"""Reusable DataFrame operators: cleaning, aggregation, ranking, hour windows
and partition-wise merges of stored tables."""

from marketlens.operators.aggregates import kpi_summary, rollup_measures, sales_by, sales_measures
from marketlens.operators.cleaning import (
    attach_names,
    clean_purchases,
    merchant_dimension,
    with_buckets,
)
from marketlens.operators.hours import covers, window_hours
from marketlens.operators.incremental import GroupTable, MergedTable, replace_groups
from marketlens.operators.ranking import (
    dominant_value,
    rank_within,
    rank_within_split,
    top_k,
    top_n_per_group,
)

__all__ = [
    "GroupTable",
    "MergedTable",
    "attach_names",
    "clean_purchases",
    "covers",
    "dominant_value",
    "kpi_summary",
    "merchant_dimension",
    "rank_within",
    "rank_within_split",
    "rollup_measures",
    "sales_by",
    "sales_measures",
    "top_k",
    "top_n_per_group",
    "replace_groups",
    "window_hours",
    "with_buckets",
]
