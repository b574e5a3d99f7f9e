"""Column expressions shared by the analyses."""

from tillroll.functions.columns import (
    amount,
    day_end_exclusive,
    day_start,
    is_invalid,
    is_valid,
    month_start,
    pct,
    ratio,
    whole_days,
    year_month,
)
