"""Cohort labels, sampling quotas and the reporting calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six recognised cohorts, degree followed by gender, with the number of
# students the quota sample takes from each: bachelor male 200, bachelor
# female 100, master male 100, master female 50, doctoral male 50, doctoral
# female 25.
COHORT_QUOTAS: dict[str, int] = {
    "本科男": 200,
    "本科女": 100,
    "硕士男": 100,
    "硕士女": 50,
    "博士男": 50,
    "博士女": 25,
}
COHORTS: tuple[str, ...] = tuple(COHORT_QUOTAS)

# Hours of the day that the hourly reports cover; 0 and 23 are never reported.
REPORTING_HOURS: tuple[int, ...] = tuple(range(1, 23))

# Export batches (files) of one term.
EXPORT_BATCHES: tuple[int, ...] = tuple(range(1, 8))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cohort_of(degree: str | Column = "degree", gender: str | Column = "gender") -> Column:
    """Degree followed by gender, exactly as stored; null if either is null."""
    return F.concat(_col(degree), _col(gender))


def is_known_cohort(cohort: str | Column = "cohort",
                    cohorts: tuple[str, ...] = COHORTS) -> Column:
    """True for one of ``cohorts`` (exact match), false otherwise, including null."""
    return F.coalesce(_col(cohort).isin(list(cohorts)), F.lit(False))


def quota_of(cohort: str | Column = "cohort",
             quotas: dict[str, int] | None = None) -> Column:
    """The quota of a cohort as a literal map lookup; null outside the map."""
    quotas = COHORT_QUOTAS if quotas is None else quotas
    pairs = []
    for label, quota in quotas.items():
        pairs += [F.lit(label), F.lit(int(quota))]
    return F.try_element_at(F.create_map(*pairs), _col(cohort))
