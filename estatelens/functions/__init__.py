"""Scalar ``Column`` helpers built from Spark's built-in functions."""

from estatelens.functions.calendar import (
    MONTH_NAMES_EN,
    MONTH_NAMES_RU,
    SEASON_MONTHS,
    calendar_part,
    month_label,
    season_label,
)
from estatelens.functions.names import clean_place_name
from estatelens.functions.numeric import int_div, percent, round_ratio, safe_ratio

__all__ = [
    "MONTH_NAMES_EN",
    "MONTH_NAMES_RU",
    "SEASON_MONTHS",
    "calendar_part",
    "clean_place_name",
    "int_div",
    "month_label",
    "percent",
    "round_ratio",
    "safe_ratio",
    "season_label",
]
