"""Column expressions shared by the operators; all are built-in Spark functions."""

from caskflow.functions.casts import (
    first_of_month,
    int_part,
    lower_trim_spaces,
    measure_value,
    month_index,
    month_text,
    period_text,
)
from caskflow.functions.stats import (
    exact_mean,
    nonneg_zero,
    pearson,
    safe_ratio,
    total,
)

__all__ = [
    "exact_mean",
    "first_of_month",
    "int_part",
    "lower_trim_spaces",
    "measure_value",
    "month_index",
    "month_text",
    "nonneg_zero",
    "pearson",
    "period_text",
    "safe_ratio",
    "total",
]
