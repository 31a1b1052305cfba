"""Place-name cleaning.

Raw exports spell one settlement several ways: with stray leading, trailing
or doubled blanks, and with "е" typed for "ё". The cleaned name is the
grouping key for settlements, so every spelling of a place merges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_place_name(name: Column | str) -> Column:
    """Trim blanks, collapse inner runs of blanks to one, write ё as е.

    Case is kept; a null name stays null.
    """
    c = F.col(name) if isinstance(name, str) else name
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    single = F.regexp_replace(trimmed, r"\s+", " ")
    return F.translate(single, "ёЁ", "еЕ")
