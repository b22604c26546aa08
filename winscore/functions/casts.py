"""Lenient casts from export text.

Exports arrive as text with markers (``#``), decimal commas, exponents and stray spaces.
These casts never fail: text that is not a well-formed value becomes NULL, so a bad
feed shows up in the profiles instead of stopping a job. All of them are plain Spark
SQL expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits and an optional fraction ('12', '-12.7', '.5', '3.').
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Decimal text with an optional exponent ('1e3', '-2.5E-2').
_FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Two-digit day and month, four-digit year.
_DAY_FIRST_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"


# Characters trimmed from both ends of numeric text: space, tab, line breaks, form feeds.
_WHITE_SPACE = " \t\n\r\f\u000b"


def _trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(_WHITE_SPACE))


def lenient_int(col: Column) -> Column:
    """32-bit integer from decimal text, truncated toward zero; anything else is NULL."""
    t = _trimmed(col)
    # The part before the point, e.g. '-12' of '-12.7'; only a sign or nothing in '-.5' and '.5'.
    whole = F.substring_index(t, ".", 1)
    # An integer cast reads digits at once and gives NULL beyond 32 bits.
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(t.rlike(_DECIMAL_TEXT), value)


def lenient_double(col: Column) -> Column:
    """Double from decimal or exponent text, or the text 'NaN'; anything else is NULL."""
    t = _trimmed(col)
    return (
        F.when(t == "NaN", F.lit(float("nan")))
        .when(t.rlike(_FLOAT_TEXT), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def strict_date(col: Column, fmt: str = "dd.MM.yyyy") -> Column:
    """Date from exactly ``dd.MM.yyyy`` text naming a real calendar day, else NULL."""
    return F.when(col.rlike(_DAY_FIRST_TEXT), F.try_to_date(col, fmt)).otherwise(
        F.lit(None).cast("date")
    )
