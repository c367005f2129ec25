"""Column expressions shared by the operators: time parsing, null rules, arg-max, labels."""

from rxlens.functions.expressions import (
    arg_max_category,
    day_name,
    month_name,
    month_text,
    nan_to_null,
    round_half_even,
    season,
    sum_or_zero,
    weekday_index,
)
from rxlens.functions.timeparse import parse_sale_time

__all__ = [
    "arg_max_category",
    "day_name",
    "month_name",
    "month_text",
    "nan_to_null",
    "parse_sale_time",
    "round_half_even",
    "season",
    "sum_or_zero",
    "weekday_index",
]
