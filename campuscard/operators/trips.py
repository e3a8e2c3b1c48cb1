"""Shopping trips, what merchants they combine, and in which order merchants are visited.

A card's purchases belong to one trip as long as each comes soon after the one
before.  Trips are found in two steps: within each hour of each card first,
then by joining neighbouring pieces.  So the purchases of a very busy card are
spread over many tasks, and what meets in one is at most a few pieces per hour.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuscard.sources.sinks import stored


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str, gap: Column) -> DataFrame:
    """Rows with a number that rises whenever ``start`` comes ``gap`` or more after the latest ``end`` before."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("_new", F.when(F.col(start) >= before + gap, 1).otherwise(0))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))


def purchase_runs(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per run of a card's purchases in which each comes less than ``minutes`` after the one before.

    ``account_id, started, ended, n_purchases, merchants`` (distinct, in text
    order) and ``amount`` (0 if no purchase has one).  Purchases without a time
    take no part; repeated rows count each time.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))
    timed = (trades.where(F.col("ts").isNotNull())
             .select("account_id", "merchant_id", "ts", "amount", F.date_trunc("hour", "ts").alias("hour")))
    pieces = (_numbered(timed, ["account_id", "hour"], "ts", "ts", gap).groupBy("account_id", "hour", "_run")
              .agg(F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("n_purchases"),
                   F.collect_set("merchant_id").alias("merchants"), F.sum("amount").alias("amount")).drop("_run"))
    return (_numbered(pieces, ["account_id"], "started", "ended", gap).groupBy("account_id", "_run")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 F.sum("n_purchases").alias("n_purchases"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_list("merchants")))).alias("merchants"),
                 F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")).drop("_run"))


def shopping_trips(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """How long each trip lasted, how many merchants it combined and what it cost."""
    return purchase_runs(trades, minutes).select("account_id", "started", "ended", "n_purchases",
                                                 F.size("merchants").cast("long").alias("n_merchants"), "amount")


def merchant_baskets(trades: DataFrame, minutes: int = 30, one_in: int = 200) -> DataFrame:
    """Sets of two or more merchants that at least two trips, and one in ``one_in``, combine.

    Only trips to two or more merchants count.  ``lift`` says how much more
    often the set occurs than if trips chose each merchant by itself.  The sets
    are found by frequent-pattern trees, which Spark grows side by side.
    """
    baskets = stored(purchase_runs(trades, minutes).where(F.size("merchants") >= 2).select("merchants"), "baskets")
    total = baskets.count()
    if not total:
        return trades.sparkSession.createDataFrame([], "merchants array<string>, n_trips long, lift double")
    found = stored(FPGrowth(itemsCol="merchants", minSupport=_share(total, one_in)).fit(baskets).freqItemsets,
                   "frequent-sets")
    # One row per frequent merchant: at most one_in times as many as a trip has merchants on average.
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("merchant_id"),
                                                      (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") >= 2).select(F.sort_array("items").alias("merchants"), F.col("freq").alias("n_trips"))
    chance = F.aggregate(F.collect_list("share"), F.lit(1.0), lambda product, share: product * share)
    return (sets.withColumn("merchant_id", F.explode("merchants")).join(single, "merchant_id")
            .groupBy("merchants", "n_trips").agg((F.col("n_trips") / total / chance).alias("lift")))


def merchant_sequences(trades: DataFrame, one_in: int = 100) -> DataFrame:
    """Orders of two or more visits that at least two shopping days, and one in ``one_in``, contain.

    A shopping day is what one card visits on one calendar day, by time and
    merchant id; days with a single visit do not count.  Purchases that agree
    in card, merchant and time are one visit, those without a time none.  The
    visits of a sequence need not follow each other directly.  Sequences are
    grown from their beginnings (PrefixSpan), each on the days that contain it.
    """
    visits = trades.where(F.col("ts").isNotNull()).select("account_id", "merchant_id", "ts").distinct()
    days = visits.groupBy("account_id", F.to_date("ts").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "merchant_id"))).alias("visits"))
    lists = stored(days.where(F.size("visits") >= 2).select(
        F.transform("visits", lambda v: F.array(v["merchant_id"])).alias("sequence")), "shopping-days")
    total, longest = lists.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    if not total:
        return trades.sparkSession.createDataFrame([], "merchants array<string>, n_days long")
    found = PrefixSpan(minSupport=_share(total, one_in), maxPatternLength=longest).findFrequentSequentialPatterns(lists)
    return found.where(F.size("sequence") >= 2).select(F.flatten("sequence").alias("merchants"),
                                                       F.col("freq").alias("n_days"))


def _share(total: int, one_in: int) -> float:
    """The least support as a share, half a row below the whole number so that rounding cannot lift it."""
    return (max(2, -(-total // one_in)) - 0.5) / total
