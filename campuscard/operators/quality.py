"""Data quality: export batch audit and removal of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.operators.dimensions import distinct_keys
from campuscard.sources.tables import TRADE_COLUMNS


def trade_dedup(trades: DataFrame) -> DataFrame:
    """One row per distinct purchase row over all columns; nulls compare equal.

    A hash aggregate with map-side combine: repeats of a row collapse in the
    task that read them before anything is shuffled.
    """
    return trades.select(*TRADE_COLUMNS).distinct()


def trade_batch_audit(accounts: DataFrame, merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """Per export batch: rows, repeats, unknown cards and merchants, nulls, bad zones, refunds.

    Repeats are found by grouping identical rows; unknown keys by counting
    purchases per (batch, key) first and joining those counts, not every
    purchase, to the distinct keys of the dimension.  The key counts scan only
    the two columns they need, so the extra scans are narrow.
    """
    groups = trades.groupBy(*TRADE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    per_row = groups.groupBy("batch").agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.col("c") - 1).alias("n_repeats"),
        F.sum(F.when(F.col("ts").isNull(), F.col("c")).otherwise(0)).alias("n_null_ts"),
        F.sum(F.when(F.col("amount").isNull(), F.col("c")).otherwise(0)).alias("n_null_amount"),
        F.sum(F.when(F.col("zone_id").isNull() | (F.col("zone_id") <= 0), F.col("c")).otherwise(0))
        .alias("n_bad_zone"),
        F.sum(F.when(F.col("amount") < 0, F.col("c")).otherwise(0)).alias("n_refunds"),
    )

    def unknown(key: str, dim: DataFrame, name: str) -> DataFrame:
        per_key = trades.groupBy("batch", key).agg(F.count(F.lit(1)).alias("c"))
        return (per_key.join(distinct_keys(dim, key), key, "left_anti")
                .groupBy("batch").agg(F.sum("c").alias(name)))

    out = (per_row
           .join(unknown("account_id", accounts, "n_unknown_account"), "batch", "left")
           .join(unknown("merchant_id", merchants, "n_unknown_merchant"), "batch", "left"))
    return out.select(
        "batch", "n_rows", "n_repeats",
        F.coalesce("n_unknown_account", F.lit(0)).cast("bigint").alias("n_unknown_account"),
        F.coalesce("n_unknown_merchant", F.lit(0)).cast("bigint").alias("n_unknown_merchant"),
        "n_null_ts", "n_null_amount", "n_bad_zone", "n_refunds",
    )


def late_trade_audit(trades: DataFrame, term_start: str = "2014-09-01", batch_days: int = 20) -> DataFrame:
    """Per export batch: purchases delivered after the batch their time belongs to.

    Batch b covers the ``batch_days`` days starting ``(b - 1) * batch_days``
    days after ``term_start``.  For each delivered batch: its purchases with a
    time, how many arrived in a later batch than their time's (late), how many
    in an earlier one, and the largest delay in batches.  One aggregate over
    the purchases, no join.
    """
    start = F.to_date(F.lit(term_start))
    due = (F.floor(F.datediff(F.to_date("ts"), start) / F.lit(int(batch_days))) + 1).cast("int")
    timed = trades.where(F.col("ts").isNotNull()).select("batch", due.alias("due"))
    delay = F.col("batch") - F.col("due")
    return timed.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.count(F.when(delay > 0, F.lit(1))).alias("n_late"),
        F.count(F.when(delay < 0, F.lit(1))).alias("n_early"),
        F.coalesce(F.max(F.when(delay > 0, delay)), F.lit(0)).cast("int").alias("max_delay"))
