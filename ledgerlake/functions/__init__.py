"""Column expressions shared by the operators: exact money, rounding, calendar."""

from ledgerlake.functions.calendar import calendar_parts, date_key, month_start, sale_date
from ledgerlake.functions.numeric import (
    line_amount,
    mean_rounded,
    money,
    percent_of,
    ratio_rounded,
    round_money,
)

__all__ = [
    "calendar_parts", "date_key", "month_start", "sale_date", "line_amount",
    "mean_rounded", "money", "percent_of", "ratio_rounded", "round_money",
]
