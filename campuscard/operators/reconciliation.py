"""Why revenue reports over the same purchases show different totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.functions.cohorts import COHORTS, REPORTING_HOURS, is_known_cohort
from campuscard.operators.dimensions import account_cohort_lookup, distinct_keys

#: What each report leaves purchases out for.
CAUSES = {"hourly_revenue": ["hour", "zone"], "cohort_hourly_spend": ["cohort", "hour"], "merchant_revenue": ["merchant"],
          "merchant_hourly_revenue": ["hour", "merchant"]}


def revenue_reconciliation(accounts: DataFrame, merchants: DataFrame, trades: DataFrame,
                           hours: Sequence[int] = REPORTING_HOURS, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """``report, left_out_for, n_trades, amount``: every report's purchases by the causes that keep them out of it.

    Causes are a card outside the ``cohorts``, an hour that is not reported, an
    unlisted merchant and a zone that is not positive; several are joined by
    ``+``, and ``counted`` stands for none.  Purchases without an amount are no
    money in any report.  The amounts of each report add up to all purchases.
    Purchases are summed per card and merchant before they meet the account and merchant files.
    """
    sums = (trades.where(F.col("amount").isNotNull())
            .groupBy("account_id", "merchant_id",
                     (~F.coalesce(F.hour("ts").isin([int(h) for h in hours]), F.lit(False))).alias("hour"),
                     (~F.coalesce(F.col("zone_id") > 0, F.lit(False))).alias("zone"))
            .agg(F.count(F.lit(1)).alias("n_trades"), F.sum("amount").alias("amount")))
    known = account_cohort_lookup(accounts).where(is_known_cohort("cohort", tuple(cohorts))).select(
        "account_id", F.lit(False).alias("cohort"))
    listed = distinct_keys(merchants, "merchant_id").withColumn("merchant", F.lit(False))
    judged = (sums.join(known, "account_id", "left").join(listed, "merchant_id", "left")
              .na.fill(True, ["cohort", "merchant"])
              .groupBy("cohort", "hour", "merchant", "zone").agg(F.sum("n_trades").alias("n_trades"),
                                                                 F.sum("amount").alias("amount")))
    reports = F.array(*[F.struct(F.lit(report).alias("report"), F.concat_ws("+", *[
        F.when(F.col(cause), F.lit(cause)) for cause in causes]).alias("causes")) for report, causes in CAUSES.items()])
    return (judged.select(F.explode(reports).alias("in"), "n_trades", "amount")
            .groupBy("in.report", F.coalesce(F.nullif("in.causes", F.lit("")), F.lit("counted")).alias("left_out_for"))
            .agg(F.sum("n_trades").alias("n_trades"), F.sum("amount").alias("amount")))
