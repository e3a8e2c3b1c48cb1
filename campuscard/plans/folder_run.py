"""The three hourly reports, run on an export folder of text files.

Hours and batches are arguments: only the files of chosen hours are listed and
read, every part file of them, so a run over one hour costs one hour's files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuscard.functions.cohorts import EXPORT_BATCHES, REPORTING_HOURS
from campuscard.plans import reports
from campuscard.session import join_path
from campuscard.sources import landing
from campuscard.sources.textfiles import read_text_lines

COLUMNS = {"report": "string", "hour": "int", "item": "string", "merchant_name": "string", "n_trades": "bigint",
           "amount": "bigint"}


def folder_lines(spark: SparkSession, root: str, hours: Sequence[int]) -> DataFrame:
    """Numbered lines of the account files, the merchant file and the hour-split files of these hours."""
    names = "{" + ",".join(f"{int(hour)}-m-*" for hour in hours) + "}"
    return (read_text_lines(spark, root, f"{landing.ACCOUNT_PREFIX}*")
            .unionByName(read_text_lines(spark, root, landing.MERCHANT_PATH))
            .unionByName(read_text_lines(spark, root, landing.HOURLY_PREFIX.rstrip("/"), names)))


def export_folder_run(spark: SparkSession, root: str, out_dir: str, hours: Sequence[int] = REPORTING_HOURS,
                      batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    """Revenue, cohort spend and merchant revenue per hour, from the files under ``root``.

    Each report goes to its own folder in ``out_dir``, with a folder per hour
    and the lines that broke a rule beside them; a folder that exists is never
    overwritten.  Returns the rows of all three: ``report`` is ``revenue``
    (``item`` is ``all``), ``cohort`` or ``merchant``.
    """
    lines = folder_lines(spark, root, hours)

    def run(job, name: str) -> DataFrame:
        return job(lines, join_path(out_dir, name), batches=batches, hours=hours).withColumn("report", F.lit(name))

    parts = [run(reports.hourly_revenue_report, "revenue").withColumn("item", F.lit("all"))
             .withColumnRenamed("revenue", "amount"),
             run(reports.cohort_hourly_spend_report, "cohort").withColumnRenamed("cohort", "item"),
             run(reports.merchant_hourly_revenue_report, "merchant").withColumnsRenamed(
                 {"merchant_id": "item", "revenue": "amount"})]
    rows = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    return rows.select(*[F.col(name).cast(kind) for name, kind in COLUMNS.items()])
