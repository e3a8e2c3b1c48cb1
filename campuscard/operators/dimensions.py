"""One-row-per-key dimension tables.

The account and merchant files repeat keys (re-registrations, renamed shops).
Joining purchases to such a file would multiply money, so every join goes
through these reductions first.  Each is a single hash aggregate with
map-side partial aggregation, so even a key repeated millions of times costs
one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.functions.cohorts import cohort_of
from campuscard.functions.text import strip_control


def account_dimension(accounts: DataFrame) -> DataFrame:
    """One row per card: its cohort, registration count and first file position.

    The cohort is the largest (code point order) degree+gender label over the
    card's rows, labels as stored; rows with a null part contribute nothing.
    """
    return (accounts
            .groupBy("account_id")
            .agg(F.max(cohort_of()).alias("cohort"),
                 F.count(F.lit(1)).alias("n_registrations"),
                 F.min("src_order").alias("first_src_order")))


def account_cohort_lookup(accounts: DataFrame) -> DataFrame:
    """(account_id, cohort) with one row per card, for joins."""
    return accounts.groupBy("account_id").agg(F.max(cohort_of()).alias("cohort"))


def merchant_name_of(name: str = "merchant_name"):
    """A merchant name trimmed of leading and trailing white space."""
    return strip_control(name)


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    """One row per merchant id: largest trimmed name, largest zone, row count."""
    return (merchants
            .groupBy("merchant_id")
            .agg(F.max(merchant_name_of()).alias("merchant_name"),
                 F.max("zone_id").alias("zone_id"),
                 F.count(F.lit(1)).alias("n_rows")))


def merchant_name_lookup(merchants: DataFrame) -> DataFrame:
    """(merchant_id, merchant_name) with one row per merchant id, for joins."""
    return merchants.groupBy("merchant_id").agg(F.max(merchant_name_of()).alias("merchant_name"))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``, for semi and anti joins."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()
