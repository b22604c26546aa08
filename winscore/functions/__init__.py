"""Column expressions: every function takes and returns ``pyspark.sql.Column`` objects."""

from winscore.functions.casts import lenient_double, lenient_int, strict_date
from winscore.functions.dates import month_year_key, repair_date
from winscore.functions.rules import (
    binary_label,
    collapse_status,
    opportunity_bucket,
    replace_sentinel,
    rounded_share,
    split_name,
)

__all__ = [
    "binary_label", "collapse_status", "lenient_double", "lenient_int", "month_year_key",
    "opportunity_bucket", "repair_date", "replace_sentinel", "rounded_share", "split_name",
    "strict_date",
]
