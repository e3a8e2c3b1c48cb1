"""Spending by hour of day, account and cohort.

Purchases are aggregated before they meet a dimension table: a sum per
(hour, account) is far smaller than the purchases behind it, and partial
aggregation collapses a hot card or merchant to one row per map task before
the shuffle.  Reports that must show every cell (hours x cohorts) join their
aggregates to a literal grid whose size is fixed by the parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campuscard.functions.cohorts import COHORTS, REPORTING_HOURS, cohort_of, is_known_cohort
from campuscard.functions.time import hour_of
from campuscard.operators.dimensions import account_cohort_lookup, distinct_keys

HOURLY_COLUMNS = ["hour", "account_id", "merchant_id", "zone_id", "amount", "batch"]


def in_hours(hour: Column, hours: Sequence[int]) -> Column:
    """``hour`` among ``hours``; a contiguous range becomes a BETWEEN."""
    hs = sorted({int(h) for h in hours})
    if hs and hs == list(range(hs[0], hs[-1] + 1)):
        return hour.between(hs[0], hs[-1])
    return hour.isin(hs)


def hour_grid(spark: SparkSession, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(int(h)) for h in hours])).alias("hour"))


def hour_cohort_grid(spark: SparkSession, hours: Sequence[int] = REPORTING_HOURS,
                     cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """Every (hour, cohort) cell: len(hours) x len(cohorts) rows."""
    return (hour_grid(spark, hours)
            .select("hour", F.explode(F.array(*[F.lit(c) for c in cohorts])).alias("cohort")))


def with_hour(trades: DataFrame) -> DataFrame:
    """Purchases with a time, tagged with the hour of day of that time."""
    return trades.where(F.col("ts").isNotNull()).withColumn("hour", hour_of("ts"))


def reporting_hour_trades(trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Purchases of the reporting hours, their timestamp replaced by the hour."""
    return (with_hour(trades)
            .where(in_hours(F.col("hour"), hours))
            .select(*HOURLY_COLUMNS))


def positive_zone_trades(trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Purchases that count towards revenue by hour: a zone above 0 and an amount."""
    return reporting_hour_trades(
        trades.where((F.col("zone_id") > 0) & F.col("amount").isNotNull()), hours)


def hourly_revenue(trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Revenue per hour of day over all batches, positive zones only.

    Refunds subtract, repeated rows count each time and purchases of unknown
    cards or merchants count.  Hours without purchases give no row.
    """
    return (positive_zone_trades(trades, hours)
            .groupBy("hour")
            .agg(F.sum("amount").alias("revenue")))


def zone_hourly_revenue(trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Revenue per (hour, zone) over positive zones; sums over zones to hourly revenue."""
    return (positive_zone_trades(trades, hours)
            .groupBy("hour", "zone_id")
            .agg(F.sum("amount").alias("revenue")))


def _spend_per_account_hour(trades: DataFrame, hours: Sequence[int]) -> DataFrame:
    return (reporting_hour_trades(trades, hours)
            .groupBy("hour", "account_id")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))


def account_hourly_spend(accounts: DataFrame, trades: DataFrame,
                         hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Purchases and spend per known card and reporting hour, with its cohort.

    Only (hour, card) pairs with purchases appear; cards missing from the
    account file are left out.
    """
    per_pair = _spend_per_account_hour(trades, hours)
    return (per_pair.join(account_cohort_lookup(accounts), "account_id")
            .select("hour", "account_id", "cohort", "n_trades", "amount"))


def cohort_hourly_spend(accounts: DataFrame, trades: DataFrame,
                        cohorts: Sequence[str] = COHORTS,
                        hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Purchases and spend per reporting hour and cohort, every cell reported.

    Counts purchases, not people.  Cards outside the cohorts (or unknown)
    drop out; empty cells report zeros.
    """
    known = account_cohort_lookup(accounts).where(is_known_cohort("cohort", tuple(cohorts)))
    per_cohort = (_spend_per_account_hour(trades, hours)
                  .join(known, "account_id")
                  .groupBy("hour", "cohort")
                  .agg(F.sum("n_trades").alias("n_trades"), F.sum("amount").alias("amount")))
    grid = hour_cohort_grid(trades.sparkSession, hours, cohorts)
    # per_cohort has at most one row per grid cell, so broadcasting it is bounded.
    return (grid.join(F.broadcast(per_cohort), ["hour", "cohort"], "left")
            .select("hour", "cohort",
                    F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
                    F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount")))


def cohort_merchant_spend(accounts: DataFrame, merchants: DataFrame, trades: DataFrame,
                          cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """Purchases and spend per cohort and listed merchant over all hours."""
    known = account_cohort_lookup(accounts).where(is_known_cohort("cohort", tuple(cohorts)))
    per_pair = (trades.groupBy("account_id", "merchant_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    listed = distinct_keys(merchants, "merchant_id")
    return (per_pair.join(listed, "merchant_id", "left_semi")
            .join(known, "account_id")
            .groupBy("cohort", "merchant_id")
            .agg(F.sum("n").alias("n_trades"),
                 F.coalesce(F.sum("s"), F.lit(0)).alias("amount")))


def account_ledger(accounts: DataFrame, trades: DataFrame,
                   hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Per reporting hour, one profile row per account row plus one row per purchase.

    A union without merging: repeated registrations repeat, purchases of
    unknown cards stay.  Profiles carry the cohort label, purchases the
    amount and zone.
    """
    profiles = accounts.select(
        F.explode(F.array(*[F.lit(int(h)) for h in hours])).alias("hour"),
        "account_id",
        F.lit("account").alias("kind"),
        cohort_of().alias("cohort"),
        F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("int").alias("zone_id"),
    )
    purchases = reporting_hour_trades(trades, hours).select(
        "hour", "account_id", F.lit("trade").alias("kind"),
        F.lit(None).cast("string").alias("cohort"), "amount", "zone_id")
    return profiles.unionByName(purchases)


def cohort_zone_share(accounts: DataFrame, trades: DataFrame,
                      cohorts: Sequence[str] = COHORTS,
                      hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Each cohort's purchases and spend per (hour, zone), with its share of that
    zone-hour's spend among the recognised cohorts.

    Counts purchases with a time in the reporting hours, a positive zone and a
    card of a recognised cohort.  The share is the cohort's amount over the
    zone-hour's total, null when that total is 0.  Purchases are summed per
    (hour, zone, card) before the cohort lookup, and the share is a window
    over the (hour, zone) groups of that small aggregate.
    """
    known = account_cohort_lookup(accounts).where(is_known_cohort("cohort", tuple(cohorts)))
    per_card = (reporting_hour_trades(trades.where(F.col("zone_id") > 0), hours)
                .groupBy("hour", "zone_id", "account_id")
                .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("s")))
    per_cohort = (per_card.join(known, "account_id")
                  .groupBy("hour", "zone_id", "cohort")
                  .agg(F.sum("n").alias("n_trades"), F.sum("s").alias("amount")))
    zone_total = F.sum("amount").over(Window.partitionBy("hour", "zone_id"))
    share = F.when(zone_total != 0, F.col("amount") / zone_total)
    return per_cohort.select("hour", "zone_id", "cohort", "n_trades", "amount", share.alias("share"))


def weekly_activity(trades: DataFrame, term_start: str = "2014-09-01") -> DataFrame:
    """Purchases, spend and distinct merchants per card and term week.

    Week 1 starts on ``term_start``; purchases without a time are left out
    (purchases dated before the term get week 0 or less).  Purchases are
    first grouped per (card, week, merchant), so the distinct-merchant count
    is a second, small aggregate rather than a distinct set held per card.
    """
    start = F.to_date(F.lit(term_start))
    week = (F.floor(F.datediff(F.to_date("ts"), start) / F.lit(7)) + 1).cast("int")
    per_shop = (trades.where(F.col("ts").isNotNull())
                .groupBy("account_id", week.alias("week"), "merchant_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    return (per_shop.groupBy("account_id", "week")
            .agg(F.sum("n").alias("n_trades"),
                 F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("amount"),
                 F.count(F.lit(1)).alias("n_merchants")))


def cohort_merchant_lift(accounts: DataFrame, merchants: DataFrame, trades: DataFrame,
                         cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """Where each cohort over-shops: its share of a merchant's purchases over its share of all.

    Purchases by cards of the cohorts at listed merchants count.  A lift above
    1 means that the cohort favours the merchant.
    """
    counts = cohort_merchant_spend(accounts, merchants, trades, cohorts).drop("amount")
    per_cohort = counts.groupBy("cohort").agg(F.sum("n_trades").alias("n"))
    # One row per cohort, so one window over all of them is small and so is the broadcast.
    overall = per_cohort.select("cohort", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("overall_share"))
    share = F.col("n_trades") / F.sum("n_trades").over(Window.partitionBy("merchant_id"))
    return (counts.withColumn("merchant_share", share).join(F.broadcast(overall), "cohort")
            .select("cohort", "merchant_id", "n_trades", "merchant_share", "overall_share",
                    (F.col("merchant_share") / F.col("overall_share")).alias("lift")))
