"""Column expressions shared by the reports: money, calendar labels, names and exact ratios."""

from encore.functions.measures import (
    amount, full_name, mean_rounded, money, month_label, month_name, pct, rounded_ratio, year_label,
)

__all__ = [
    "amount", "full_name", "mean_rounded", "money", "month_label", "month_name", "pct",
    "rounded_ratio", "year_label",
]
