"""What merchants are owed, what they refunded, and amounts that look mistyped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuscard.functions.cohorts import REPORTING_HOURS
from campuscard.operators.dimensions import distinct_keys, merchant_name_lookup
from campuscard.operators.spending import reporting_hour_trades
from campuscard.sources.sinks import stored


def _sales() -> Column:
    return F.sum(F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.lit(0)))


def _refunds() -> Column:
    return F.sum(F.when(F.col("amount") < 0, -F.col("amount")).otherwise(F.lit(0)))


def merchant_settlement(merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """What each listed merchant is owed per export batch, with a running balance.

    A purchase exported twice counts once, refunds are taken off, and purchases
    without an amount are left to :func:`held_purchases`.  Every merchant has a
    row for every batch, also where nothing was bought.
    """
    names = merchant_name_lookup(merchants)
    sums = trades.where(F.col("amount").isNotNull()).distinct().groupBy("merchant_id", "batch").agg(
        F.count(F.lit(1)).alias("n_purchases"), _sales().alias("gross"), _refunds().alias("refunds"))
    batches = trades.agg(F.array_sort(F.collect_set("batch")).alias("batches"))  # one row, a few numbers
    grid = names.crossJoin(F.broadcast(batches)).select("merchant_id", "merchant_name",
                                                        F.explode("batches").alias("batch"))
    rows = grid.join(sums, ["merchant_id", "batch"], "left").na.fill(0, ["n_purchases", "gross", "refunds"])
    so_far = Window.partitionBy("merchant_id").orderBy("batch")
    return (rows.withColumn("net", F.col("gross") - F.col("refunds"))
            .select("batch", "merchant_id", "merchant_name", "n_purchases", "gross", "refunds", "net",
                    F.sum("net").over(so_far).alias("balance")))


def held_purchases(merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """Purchases that cannot be settled, each once, with the ``reason``."""
    known = stored(distinct_keys(merchants, "merchant_id"), "join-sides")
    # Repeats go first: after the join, they would keep a hot merchant's purchases together in one task.
    unlisted = trades.distinct().join(known, "merchant_id", "left_anti")
    listed = trades.where(F.col("amount").isNull()).distinct().join(known, "merchant_id", "left_semi")
    return (unlisted.select(*trades.columns, F.lit("unknown merchant").alias("reason"))
            .unionByName(listed.select(*trades.columns, F.lit("no amount").alias("reason"))))


def refund_report(merchants: DataFrame, trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Refunds per merchant and reporting hour with their share of the sales in that hour.

    Only hours with refunds have a row.  Merchants missing from the merchant
    file have no name; the share is null where nothing was sold.
    """
    sums = (reporting_hour_trades(trades.where(F.col("amount").isNotNull()), hours)
            .groupBy("hour", "merchant_id")
            .agg(F.count(F.when(F.col("amount") < 0, F.lit(1))).alias("n_refunds"),
                 _refunds().alias("refund_amount"), _sales().alias("gross_sales"))
            .where("n_refunds > 0"))
    return (sums.join(merchant_name_lookup(merchants), "merchant_id", "left")
            .select("hour", "merchant_id", "merchant_name", "n_refunds", "refund_amount", "gross_sales",
                    F.when(F.col("gross_sales") > 0, F.col("refund_amount") / F.col("gross_sales"))
                    .alias("refund_share")))


def unusual_amounts(trades: DataFrame, times: float = 20) -> DataFrame:
    """Purchases and refunds above ``times`` the usual amount of their merchant, probably mistyped.

    The usual amount is the exact median of the merchant's sales.  Its
    aggregate keeps one count per distinct amount and combines map-side, so a
    merchant with a large share of all purchases stays small.
    """
    usual = (trades.where(F.col("amount") > 0).groupBy("merchant_id")
             .agg(F.median("amount").alias("usual_amount")))
    return (trades.join(stored(usual, "join-sides"), "merchant_id").where(F.abs("amount") > F.col("usual_amount") * times)
            .select(*trades.columns, "usual_amount"))
