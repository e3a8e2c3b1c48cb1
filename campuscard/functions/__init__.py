"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation; there are no Python UDFs.
"""

from campuscard.functions.cohorts import (
    COHORT_QUOTAS,
    COHORTS,
    REPORTING_HOURS,
    EXPORT_BATCHES,
    cohort_of,
    is_known_cohort,
    quota_of,
)
from campuscard.functions.text import (
    clean_line,
    field,
    field_count,
    is_blank,
    is_digits,
    is_int_text,
    is_long_text,
    last_field,
    split_fields,
    strip_control,
)
from campuscard.functions.time import hour_of

__all__ = [
    "COHORT_QUOTAS", "COHORTS", "REPORTING_HOURS", "EXPORT_BATCHES",
    "cohort_of", "is_known_cohort", "quota_of",
    "clean_line", "field", "field_count", "is_blank", "is_digits",
    "is_int_text", "is_long_text", "last_field", "split_fields", "strip_control",
    "hour_of",
]
