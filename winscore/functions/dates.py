"""Date repair and month keys used by the cleaning step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_date(col: Column, anchor: Column, max_year: int = 2050, days: int = 90) -> Column:
    """Replace a missing or placeholder date (year above ``max_year``) by ``anchor + days``.

    Placeholder decision dates such as 31.12.9999 would otherwise dominate every
    month-based feature; the anchor is the opportunity's creation date.
    """
    bad = col.isNull() | (F.year(col) > max_year)
    return F.when(bad, F.date_add(anchor, days)).otherwise(col)


def month_year_key(col: Column, sep: str = "_") -> Column:
    """Unpadded '<month>_<year>' key of a date, e.g. '3_2020'; a NULL date gives ''."""
    return F.concat_ws(sep, F.month(col), F.year(col))
