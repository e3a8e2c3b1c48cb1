"""Distinct cards per merchant and hour, from small summaries that export batches add to.

Each batch leaves one sketch per merchant and hour: a few kilobytes at most,
however many cards it saw.  Sketches merge without counting a card twice, so
every total comes from them and purchases are read once.  With 2 to the 13
registers the usual error is about one per cent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuscard.functions.cohorts import REPORTING_HOURS
from campuscard.streaming.increments import read_increments, write_increment

COLUMNS = "merchant_id string, hour int, cards binary"
REGISTERS_LOG2 = 13


def add_batch(trades: DataFrame, root: str, batch: int, hours: Sequence[int] = REPORTING_HOURS) -> None:
    """Store the sketches of one export batch under ``root``, in place of any it left before.

    The filters reach the scan, so other batches are not read where purchases
    are stored by batch.  Purchases without a time or outside ``hours`` do not count.
    """
    rows = trades.where((F.col("batch") == int(batch)) & F.hour("ts").isin([int(h) for h in hours]))
    sketches = rows.groupBy("merchant_id", F.hour("ts").alias("hour")).agg(
        F.hll_sketch_agg("account_id", F.lit(REGISTERS_LOG2)).alias("cards"))
    write_increment(sketches, root, batch)


def card_counts(spark: SparkSession, root: str) -> DataFrame:
    """``merchant_id, hour, n_cards``, answered from the stored sketches alone.

    A null hour stands for all hours, a null merchant for all merchants.  A
    card counts once per row, so the rows of single hours do not add up to the total.
    """
    stored = read_increments(spark, root, COLUMNS)
    n_cards = F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("n_cards")
    by_shop_and_hour = stored.groupingSets([("merchant_id", "hour"), ("merchant_id",), ("hour",), ()], "merchant_id", "hour")
    return by_shop_and_hour.agg(n_cards).where("n_cards is not null")
