"""Forecast how many purchases each merchant will have in each hour of a week.

Shopping follows the week: the same weekday and hour is the best guide, and
recent weeks tell more than old ones.  The forecast is that weekday and hour's
count, smoothed exponentially over all earlier weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.functions.cohorts import REPORTING_HOURS
from campuscard.operators.dimensions import distinct_keys
from campuscard.sources.sinks import stored

#: Weight of a week relative to the one after it.
KEPT = 0.9
WEEK = 7


def hourly_counts(merchants: DataFrame, trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """(merchant_id, day, hour, n) of listed merchants; hours without purchases have no row."""
    return (trades.where(F.col("ts").isNotNull())
            .groupBy("merchant_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("hour").isin([int(h) for h in hours]))
            .join(distinct_keys(merchants, "merchant_id"), "merchant_id", "left_semi"))


def merchant_demand_forecast(merchants: DataFrame, trades: DataFrame, hours: Sequence[int] = REPORTING_HOURS,
                             kept: float = KEPT) -> DataFrame:
    """Purchases of every listed merchant per hour: the latest week as it was and as forecast, and the week to come.

    ``merchant_id, day, hour, actual, expected``; ``actual`` is null for days
    after the latest purchase.  Forecasts for the latest week use only what
    came before it, so they show how far the others can be trusted.  A merchant
    or hour without history is expected to have no purchases.  Without any
    dated purchase there is nothing to forecast and no row.
    """
    first, last = trades.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    counts = stored(hourly_counts(merchants, trades, hours), "hourly-counts")

    # The last known day of each forecast; the forecast covers the seven days after it.
    origins = F.explode(F.array(F.date_sub(F.lit(last), WEEK), F.lit(last).cast("date"))).alias("origin")
    back = F.datediff("origin", "day")
    history = (counts.select("*", origins).where(back >= 0)
               .withColumn("ahead", (WEEK - back % WEEK).cast("int"))
               .withColumn("weight", F.pow(F.lit(kept), F.floor(back / WEEK))))
    seasonal = history.groupBy("merchant_id", "origin", "ahead", "hour").agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))

    grid = (distinct_keys(merchants, "merchant_id").select("merchant_id", origins)
            .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(WEEK))))
            .withColumn("hour", F.explode(F.array(*[F.lit(int(h)) for h in hours])))
            .withColumn("day", F.date_add("origin", F.col("ahead")))
            .where(F.lit(last).isNotNull()))
    # Weeks in which this weekday was recorded at all; their weights add up to a geometric series.
    weeks = F.floor(F.datediff("day", F.lit(first)) / WEEK)
    weights = (1 - F.pow(F.lit(kept), weeks)) / (1 - kept)
    actual = F.when(F.col("day") <= F.lit(last), F.coalesce("n", F.lit(0)))
    return (grid.join(seasonal, ["merchant_id", "origin", "ahead", "hour"], "left")
            .join(counts, ["merchant_id", "day", "hour"], "left")
            .select("merchant_id", "day", "hour", actual.alias("actual"),
                    F.when(weeks > 0, F.coalesce("sum", F.lit(0.0)) / weights).otherwise(F.lit(0.0)).alias("expected")))
