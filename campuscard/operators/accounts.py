"""Account file operators: cohort labels, headcounts and the quota sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuscard.functions.cohorts import COHORT_QUOTAS, cohort_of, is_known_cohort, quota_of


def account_cohorts(accounts: DataFrame, cohorts=None) -> DataFrame:
    """Every account row labelled with its cohort and whether it is a recognised one."""
    known = tuple(cohorts) if cohorts is not None else tuple(COHORT_QUOTAS)
    return accounts.select("src_order", "account_id", cohort_of().alias("cohort"),
                           is_known_cohort(cohort_of(), known).alias("known"))


def student_headcount(accounts: DataFrame) -> DataFrame:
    """Rows per (degree, gender) label as stored; null is a label of its own.

    Counts rows, so a repeated registration counts twice.
    """
    return accounts.groupBy("degree", "gender").agg(F.count(F.lit(1)).alias("n_students"))


def quota_sample(accounts: DataFrame, quotas: dict[str, int] | None = None,
                 order_by: str = "src_order", cohort_col: str = "cohort") -> DataFrame:
    """The first ``quota`` rows of each cohort in file order; other labels never.

    ``accounts`` must carry ``cohort_col``.  Rows are whole: a repeated
    registration is a separate row and uses quota.  The row number is cut
    at the largest quota as a literal first, which lets Spark keep at most
    that many rows per cohort in every map task before the shuffle (a
    window group limit), so a huge cohort never reaches one task whole.
    """
    quotas = dict(COHORT_QUOTAS if quotas is None else quotas)
    largest = max(quotas.values()) if quotas else 0
    w = Window.partitionBy(cohort_col).orderBy(F.col(order_by).asc_nulls_last())
    return (accounts
            .where(F.col(cohort_col).isin(list(quotas)))
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= F.lit(largest))
            .where(F.col("_rn") <= quota_of(cohort_col, quotas))
            .drop("_rn"))


def quota_sample_accounts(accounts: DataFrame, quotas: dict[str, int] | None = None) -> DataFrame:
    """The quota sample of the typed account table, in its output layout."""
    labelled = accounts.withColumn("cohort", cohort_of())
    return (quota_sample(labelled, quotas)
            .select("src_order", "account_id", "attr1", "gender", "attr3", "attr4", "degree", "cohort"))
