"""Calendar labels: year and month parts, month names and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Russian month names in the nominative, January to December.
MONTH_NAMES_RU = [
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
]

# Seasons by calendar month: December to February is winter, and so on.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_part(date: Column | str, part: str) -> Column:
    """Year or month number of a date, as int."""
    d = _col(date)
    if part == "year":
        return F.year(d)
    if part == "month":
        return F.month(d)
    raise ValueError(f"unknown calendar part {part!r}")


def month_label(month: Column | str, lang: str = "en") -> Column:
    """Month name for a month number 1 to 12 (null outside that range)."""
    names = {"en": MONTH_NAMES_EN, "ru": MONTH_NAMES_RU}.get(lang)
    if names is None:
        raise ValueError(f"unknown language {lang!r}")
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), _col(month))


def season_label(month: Column | str) -> Column:
    """Season of a month number: winter, spring, summer or autumn."""
    m = _col(month)
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, season) if expr is None else expr.when(cond, season)
    return expr
