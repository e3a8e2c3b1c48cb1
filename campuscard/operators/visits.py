"""Visit counts per student and merchant, and the sampled students' vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.operators.accounts import quota_sample_accounts


def visit_counts(trades: DataFrame) -> DataFrame:
    """Purchases per (account_id, merchant_id) over all hours; no dimension lookup."""
    return trades.groupBy("account_id", "merchant_id").agg(F.count(F.lit(1)).alias("visits"))


def sample_ids(sample: DataFrame) -> DataFrame:
    """The distinct account ids of a quota sample (at most the sum of the quotas)."""
    return sample.select("account_id").where(F.col("account_id").isNotNull()).distinct()


def restrict_to_sample(rows: DataFrame, sample: DataFrame) -> DataFrame:
    """Rows whose account_id is in the sample; a student sampled twice multiplies nothing.

    The sample is bounded by the quotas, so it is broadcast and the semi join
    runs in the scan tasks of ``rows`` without shuffling them.
    """
    return rows.join(F.broadcast(sample_ids(sample)), "account_id", "left_semi")


def sampled_visit_counts(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Visit counts of the quota-sampled students.

    The semi join is applied to purchases before counting, which gives the
    same counts as filtering the counts but shuffles only sampled purchases.
    """
    sample = quota_sample_accounts(accounts)
    return visit_counts(restrict_to_sample(trades, sample))


def vectors_from_counts(visits: DataFrame, index: DataFrame) -> DataFrame:
    """Zero-filled count vectors: one slot per merchant of ``index`` (merchant_id, idx).

    ``visits`` holds (account_id, merchant_id, visits).  Every account in
    ``visits`` gets a row; visits to merchants outside the index are dropped,
    so such an account may have an all-zero vector.  With an empty index the
    vectors are empty.
    """
    slots = (visits.join(index, "merchant_id", "left")
             .groupBy("account_id")
             .agg(F.map_from_entries(
                 F.collect_list(F.when(F.col("idx").isNotNull(),
                                       F.struct(F.col("idx"), F.col("visits").cast("bigint"))))
             ).alias("_slots")))
    # A single row holding the index size; broadcasting it is bounded.
    size = index.agg(F.count(F.lit(1)).cast("int").alias("_n"))
    vector = F.when(F.col("_n") == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                    lambda i: F.coalesce(F.try_element_at(F.col("_slots"), i), F.lit(0).cast("bigint"))))
    return (slots.join(F.broadcast(size))
            .select("account_id", vector.cast("array<bigint>").alias("vector")))
