"""Column expressions shared by the models: status tests, exact decimal arithmetic,
elapsed-time fields and the month-first timestamp text of the store export.

All are built from `pyspark.sql.functions`, so they stay inside whole-stage codegen.
"""

from paylens.functions.columns import (
    ACCEPTED,
    REFUSAL_STATUSES,
    coalesce_default,
    elapsed_micros,
    exact_ratio,
    format_month_first,
    has_status,
    in_statuses,
    mean_half_up,
    null_if_zero,
    parse_month_first,
    parse_typed_timestamp,
    ratio_half_up,
    round_half_up,
    timestamp_gap,
    whole_days,
    whole_seconds,
)

__all__ = [
    "ACCEPTED",
    "REFUSAL_STATUSES",
    "coalesce_default",
    "elapsed_micros",
    "exact_ratio",
    "format_month_first",
    "has_status",
    "in_statuses",
    "mean_half_up",
    "null_if_zero",
    "parse_month_first",
    "parse_typed_timestamp",
    "ratio_half_up",
    "round_half_up",
    "timestamp_gap",
    "whole_days",
    "whole_seconds",
]
