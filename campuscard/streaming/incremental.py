"""Incremental batch loads: fold each export batch into stored totals once.

Export batches arrive one at a time (1, 2, ... 7).  Each one's hourly revenue
is stored as an increment under its batch number, and the totals are the sums
over all increments.  A batch with a stored increment is merged: later runs
leave it out of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuscard.functions.cohorts import REPORTING_HOURS
from campuscard.operators.spending import positive_zone_trades
from campuscard.session import shared_dir
from campuscard.streaming.increments import read_increments, read_totals, write_increment

COLUMNS = "hour int, revenue long"


def incremental_batch_revenue(spark: SparkSession, trades: DataFrame, root: str,
                              batches: Sequence[int] | None = None,
                              hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Fold every waiting batch (ascending) into the totals under ``root`` and return them.

    The filter on ``batch`` reaches the scan, so merged batches are not read
    again where purchases are stored by batch.  All waiting batches are summed
    in one pass and then stored one at a time.  ``batches`` restricts a run to
    some of them.
    """
    shared_dir(spark)
    merged = [r["load"] for r in read_increments(spark, root, COLUMNS).select("load").distinct().collect()]
    waiting = trades.where(F.col("batch").isNotNull() & ~F.col("batch").isin(merged))
    if batches is not None:
        waiting = waiting.where(F.col("batch").isin([int(b) for b in batches]))
    counted = positive_zone_trades(waiting, hours).select("batch", "hour", "amount")
    # A batch without counted purchases is merged too: its marker row keeps it from being read again.
    marker = waiting.select("batch", F.lit(None).cast("int").alias("hour"), F.lit(None).cast("long").alias("amount"))
    sums = (counted.unionByName(marker).groupBy("batch", "hour").agg(F.sum("amount").alias("revenue"))
            .checkpoint(eager=True))
    for row in sums.select("batch").distinct().orderBy("batch").collect():
        # One row per hour and a marker at most.  A single file appears whole or
        # not at all, so a load that died never counts as merged.
        one = sums.where(F.col("batch") == row["batch"]).select("hour", "revenue").coalesce(1)
        write_increment(one, root, row["batch"])
    return read_totals(spark, root, COLUMNS, ["hour"]).where("hour is not null")
