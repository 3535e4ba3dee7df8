"""DataFrame operators: plain functions from DataFrame to DataFrame, composable with
``DataFrame.transform``. None of them performs I/O or collects rows to the driver."""

from pricegap.operators.explore import layer_counts, preview
from pricegap.operators.history import opportunity_periods, price_moves, price_outliers
from pricegap.operators.pricing import (
    filter_opportunities,
    gap_summary,
    gold_rows,
    price_diff,
    price_gap_pct,
    report_columns,
    screen_opportunities,
    sort_by_gap,
    top_gaps,
    with_gap_metrics,
)
from pricegap.operators.refine import dedup_by_key, flatten_catalog, stamp_ingestion, stamp_text

__all__ = [
    "dedup_by_key",
    "filter_opportunities",
    "flatten_catalog",
    "gap_summary",
    "gold_rows",
    "layer_counts",
    "opportunity_periods",
    "preview",
    "price_diff",
    "price_gap_pct",
    "price_moves",
    "price_outliers",
    "report_columns",
    "screen_opportunities",
    "sort_by_gap",
    "stamp_ingestion",
    "stamp_text",
    "top_gaps",
    "with_gap_metrics",
]
