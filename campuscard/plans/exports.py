"""Writing the purchase table in the layouts downstream jobs read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.functions.cohorts import REPORTING_HOURS
from campuscard.operators.spending import hourly_revenue, with_hour
from campuscard.sources import sinks
from campuscard.streaming.jobs import HOUR_TABLE_COLUMNS, read_hour_table


def export_by_hour(trades: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write purchases to ``batch=<b>/hour=<h>/`` folders, all 24 hours.

    Rerunning replaces exactly the (batch, hour) partitions present in the
    input, so a partition is never duplicated.  Purchases without a time have
    no hour; they go to a quarantine table partitioned by batch, replaced the
    same way.  Returns the written table read back.
    """
    timed = with_hour(trades).select(*HOUR_TABLE_COLUMNS)
    sinks.write_partitioned_table(timed, table_path, ["batch", "hour"], replace_partitions=True)
    sinks.write_partitioned_table(trades.where(F.col("ts").isNull()), quarantine_path, ["batch"],
                                  replace_partitions=True)
    return read_hour_table(trades.sparkSession, table_path)


def write_hourly_revenue_report(trades: DataFrame, path: str,
                                hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Hourly revenue as text, one ``hour=<h>`` folder per hour holding its revenue line.

    Fails if ``path`` exists.  Returns the written lines read back as (hour, line).
    """
    sinks.write_tsv_report(hourly_revenue(trades, hours), path, ["revenue"], partition_by=["hour"])
    back = trades.sparkSession.read.text(path)
    return back.select(F.col("hour").cast("int").alias("hour"), F.col("value").alias("line"))
