"""Purchases and merchant totals stored by export batch, so that a corrected batch can replace a faulty one.

Each batch has a folder of its own in both tables.  Delivering it again puts new
files in the place of the old ones and leaves the other batches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuscard.session import join_path
from campuscard.streaming.increments import read_increments, write_increment

PURCHASES = "account_id string, merchant_id string, zone_id int, ts timestamp_ntz, amount long"
TOTALS = "merchant_id string, n_purchases long, revenue long"


def deliver_batch(purchases: DataFrame, root: str, batch: int) -> None:
    """Store ``purchases`` as all there is of ``batch``, and its merchant totals.

    The totals are made from the stored purchases.  If a delivery breaks off
    between the two, deliver the batch again; a repeated delivery changes nothing.
    """
    spark, table = purchases.sparkSession, join_path(root, "purchases")
    write_increment(purchases.select(*[part.split()[0] for part in PURCHASES.split(", ")]), table, batch)
    stored = read_increments(spark, table, PURCHASES).where(F.col("load") == int(batch))
    write_increment(stored.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_purchases"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")),
        join_path(root, "totals"), batch)


def merchant_totals(spark: SparkSession, root: str) -> DataFrame:
    """``batch, merchant_id, n_purchases, revenue`` as the latest deliveries have it."""
    return read_increments(spark, join_path(root, "totals"), TOTALS).select(
        F.col("load").cast("int").alias("batch"), "merchant_id", "n_purchases", "revenue")
