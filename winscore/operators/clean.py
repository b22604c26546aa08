"""Typing and cleaning of the CRM export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winscore.functions import (
    collapse_status,
    lenient_double,
    lenient_int,
    month_year_key,
    repair_date,
    replace_sentinel,
    strict_date,
)
from winscore.schema import (
    CLEAN_DROPPED,
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    INT_COLUMNS,
    STAGE_DURATIONS,
)

# Column order of the cleaned table: kept export columns, then the derived ones.
_DERIVED = ["customer_type", "decision_month", "creation_month", "status_month", "status"]
CLEAN_COLUMNS = [
    c for c in EXPORT_COLUMNS if c not in CLEAN_DROPPED and c != "customer_type"
] + _DERIVED


def typed_columns() -> list[Column]:
    """The export's columns by name, cast leniently: ints, doubles and day-first dates."""
    typed = []
    for c in EXPORT_COLUMNS:
        if c in INT_COLUMNS:
            typed.append(lenient_int(F.col(c)).alias(c))
        elif c in DOUBLE_COLUMNS:
            typed.append(lenient_double(F.col(c)).alias(c))
        elif c in DATE_COLUMNS:
            typed.append(strict_date(F.col(c)).alias(c))
        else:
            typed.append(F.col(c).cast("string").alias(c))
    return typed


def type_export(raw: DataFrame) -> DataFrame:
    """Type a raw export in one projection; unreadable text becomes NULL.

    Columns are found by name, so the input's column order does not matter.
    """
    return raw.select(*typed_columns())


def clean_typed(typed: DataFrame) -> DataFrame:
    """Clean a typed export.

    Customer type '#' becomes 'P'; a missing or placeholder decision date is replaced
    by creation date + 90 days; three month keys are derived; the status collapses to
    Won, Lost or In Progress; missing stage durations count as 0 days.
    """
    decision = repair_date(F.col("decision_date"), F.col("creation_date"))
    derived = {
        "customer_type": replace_sentinel(F.col("customer_type")),
        "decision_month": month_year_key(decision),
        "creation_month": month_year_key(F.col("creation_date")),
        "status_month": month_year_key(F.col("status_date")),
        "status": collapse_status(F.col("item_status")),
    }
    for c in STAGE_DURATIONS:
        derived[c] = F.coalesce(F.col(c), F.lit(0))
    return typed.select(*[(derived[c] if c in derived else F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def clean_export(raw: DataFrame) -> DataFrame:
    """Raw export text to the cleaned table."""
    return clean_typed(type_export(raw))
