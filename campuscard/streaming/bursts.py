"""Alerts for bursts of purchases on one card, kept right while purchases arrive in any order.

Spark keeps each card's purchases as state, four weeks at a time.  A purchase that
arrives only touches its own period and those that a burst connects with it.
Each call for state is a round trip between two processes.  So a period is long
enough to hold many purchases of an ordinary card, and the periods of a new card
are not asked for.
What changes there goes to the stored alerts as one increment per micro-batch:
new and longer bursts, and withdrawals where a late purchase joined two bursts
or brought an earlier start.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from campuscard.session import join_path, ship_package
from campuscard.streaming.increments import read_increments, write_increment

ALERT = ("account_id string, started timestamp_ntz, alerted timestamp_ntz, ended timestamp_ntz, "
         "n_purchases long, n_merchants long")
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PERIOD = 28 * 86_400_000_000  # microseconds, like all times here

Purchase = tuple[int, str]


def bursts(purchases: list[Purchase], gap: int, least: int) -> dict[int, tuple[int, int, int, int]]:
    """``{started: (alerted, ended, purchases, merchants)}`` of sorted purchases at most ``gap`` apart, the gap excluded."""
    runs: list[list[Purchase]] = []
    for purchase in purchases:
        if not runs or purchase[0] - runs[-1][-1][0] >= gap:
            runs.append([])
        runs[-1].append(purchase)
    return {run[0][0]: (run[least - 1][0], run[-1][0], len(run), len({shop for _, shop in run}))
            for run in runs if len(run) >= least}


class BurstTracker(StatefulProcessor):
    """Gives the alerts of one card that its newly arrived purchases change."""

    def __init__(self, gap: int, least: int):
        self.gap, self.least = gap, least

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.periods = handle.getMapState("periods", "period long", "purchases string")

    def _stored(self, period: int) -> list[Purchase]:
        value = self.periods.getValue((period,)) if self.seen_before else None
        return list(zip(*json.loads(value[0]))) if value else []

    def _connected(self, period: int, known: dict[int, list[Purchase]]) -> set[int]:
        """The periods that purchases less than the gap apart connect with this one; all of them become ``known``."""
        found = {period}
        for step in (-1, 1):
            here = period
            while known[here]:
                there = here + step
                if there not in known:
                    known[there] = self._stored(there)
                if not known[there]:
                    break
                early, late = (there, here) if step < 0 else (here, there)
                if known[late][0][0] - known[early][-1][0] >= self.gap:
                    break
                found.add(there)
                here = there
        return found

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        self.seen_before = self.periods.exists()
        arrived: dict[int, set[Purchase]] = {}
        for batch in rows:
            times = batch["ts"].astype("datetime64[us]").astype("int64")
            for time, shop in zip(times.tolist(), batch["merchant_id"].tolist()):
                arrived.setdefault(time // PERIOD, set()).add((time, shop))
        before = {period: self._stored(period) for period in arrived}
        after = {period: sorted(new.union(before[period])) for period, new in arrived.items()}
        touched: set[int] = set()
        for period in arrived:
            if len(after[period]) > len(before[period]):
                touched |= self._connected(period, after)
                self.periods.updateValue((period,), (json.dumps(list(zip(*after[period]))),))
        region = sorted(touched)
        old = bursts([p for period in region for p in before.get(period, after[period])], self.gap, self.least)
        new = bursts([p for period in region for p in after[period]], self.gap, self.least)
        changes = [(started, *alert) for started, alert in new.items() if old.get(started) != alert]
        changes += [(started, None, None, None, None) for started in old if started not in new]
        if changes:
            found = pd.DataFrame(changes, columns=["started", "alerted", "ended", "n_purchases", "n_merchants"])
            for column in ("started", "alerted", "ended"):
                found[column] = pd.to_datetime(found[column].astype("Int64"), unit="us")
            found.insert(0, "account_id", key[0])
            yield found.astype({"n_purchases": "Int64", "n_merchants": "Int64"})

    def close(self) -> None:
        pass


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Per-card state needs Spark's RocksDB store; the session's own choice comes back afterwards."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STORE, before)


def misuse_alerts(stream: DataFrame, work_dir: str, minutes: int = 10, least: int = 5) -> DataFrame:
    """One alert for each burst of at least ``least`` purchases that are less than ``minutes`` apart.

    Takes all that has arrived, stops, and returns the alerts as they stand:
    the burst's first, ``least``-th and last time, its purchases and merchants.
    Purchases that agree in card, merchant and time are one; those without a
    time are left out.  Run it again with the same ``work_dir`` to go on.
    """
    spark, table = stream.sparkSession, join_path(work_dir, "table")
    ship_package(spark)
    changes = (stream.where(F.col("ts").isNotNull()).select("account_id", "merchant_id", "ts").groupBy("account_id")
               .transformWithStateInPandas(BurstTracker(minutes * 60_000_000, least), ALERT, "Update", "None"))
    with _state_on_disk(spark):
        (changes.writeStream.outputMode("update").option("checkpointLocation", join_path(work_dir, "checkpoint"))
         .foreachBatch(lambda batch, number: write_increment(batch, table, number))
         .trigger(availableNow=True).start().awaitTermination())
    columns = [part.split()[0] for part in ALERT.split(", ")]
    latest = (read_increments(spark, table, ALERT).groupBy("account_id", "started")
              .agg(F.max_by(F.struct(*columns[2:]), "load").alias("alert")))
    return latest.where("alert.n_purchases is not null").select("account_id", "started", "alert.*")
