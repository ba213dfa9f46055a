"""Column expressions shared by the operators. All are native Spark expressions."""

from .currency import CURRENCY_ALIASES, DEFAULT_CURRENCY, standardize_currency, strip_space
from .labels import (
    churn_label,
    session_type,
    value_segment,
)
from .text import email_domain, title_case
from .time import month_start, parse_wallclock, whole_seconds_between

__all__ = [
    "CURRENCY_ALIASES",
    "DEFAULT_CURRENCY",
    "churn_label",
    "email_domain",
    "month_start",
    "parse_wallclock",
    "session_type",
    "standardize_currency",
    "strip_space",
    "title_case",
    "value_segment",
    "whole_seconds_between",
]
