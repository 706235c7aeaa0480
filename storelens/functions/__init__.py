"""Column expressions: exact ratios, money widening, names and month keys."""

from storelens.functions.exprs import (
    AMOUNT,
    amount,
    full_name,
    line_amount,
    mean_2dp,
    month_index,
    month_key,
    months_before,
    percent_of,
    round_ratio,
)

__all__ = [
    "AMOUNT",
    "amount",
    "full_name",
    "line_amount",
    "mean_2dp",
    "month_index",
    "month_key",
    "months_before",
    "percent_of",
    "round_ratio",
]
