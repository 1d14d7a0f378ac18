"""Column expressions shared by the jobs: calendar parts, exact arithmetic and report text."""

from dosewise.functions.arith import floor_div, ratio, round_ratio_half_up
from dosewise.functions.dates import (
    admin_day,
    days_in_month,
    month_name,
    month_start,
    utc_date,
    utc_hour_start,
)
from dosewise.functions.text import decimal_label, quote_text, whole_number_text

__all__ = [
    "admin_day", "days_in_month", "decimal_label", "floor_div", "month_name", "month_start",
    "quote_text", "ratio", "round_ratio_half_up", "utc_date", "utc_hour_start",
    "whole_number_text",
]
