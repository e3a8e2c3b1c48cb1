"""Streaming jobs over arriving purchase rows.

Purchases arrive as parquet files in a landing folder; each job reads that
folder as a stream, takes everything that has arrived and stops, the way a
scheduled incremental job runs.  Run it again to take what came since.
Progress lives in the checkpoint folder, so a job stopped at any point resumes
where it left off: the file source records which files each micro-batch took,
and every write below can be repeated.

* Revenue, spend and visit counts are computed per micro-batch inside
  ``foreachBatch`` -- aggregated before they meet a dimension table, as a
  batch query would -- and stored as that micro-batch's increment
  (:mod:`campuscard.streaming.increments`).
* The hour-partitioned landing table uses the file sink, whose commit log
  makes appends exactly-once.

Dimension tables (accounts, merchants) are static and meet sums, never raw
purchases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.functions.cohorts import COHORTS, REPORTING_HOURS, is_known_cohort
from campuscard.operators.dimensions import account_cohort_lookup, merchant_name_lookup
from campuscard.operators.spending import hour_cohort_grid, hourly_revenue, reporting_hour_trades, with_hour
from campuscard.operators.visits import visit_counts
from campuscard.session import join_path
from campuscard.sources.tables import TRADES_SCHEMA
from campuscard.streaming.increments import read_totals, write_increment


def read_trade_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases arriving as parquet files in the folder ``source``.

    ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(TRADES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _add_up(stream: DataFrame, sums_of: Callable[[DataFrame], DataFrame], work_dir: str, columns: str,
            keys: Sequence[str]) -> DataFrame:
    """Store ``sums_of(micro-batch)`` for all that has arrived and return the totals by ``keys``."""
    table = join_path(work_dir, "table")

    def store(batch: DataFrame, number: int) -> None:
        write_increment(sums_of(batch), table, number)

    (stream.writeStream.option("checkpointLocation", join_path(work_dir, "checkpoint"))
     .foreachBatch(store).trigger(availableNow=True).start().awaitTermination())
    return read_totals(stream.sparkSession, table, columns, keys)


def streaming_hourly_revenue(spark: SparkSession, source: str, work_dir: str,
                             hours: Sequence[int] = REPORTING_HOURS,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly revenue over positive zones: one row per hour with counted purchases."""
    stream = read_trade_stream(spark, source, max_files_per_trigger)
    return _add_up(stream, lambda batch: hourly_revenue(batch, hours), work_dir, "hour int, revenue long", ["hour"])


def streaming_merchant_revenue(spark: SparkSession, source: str, merchants: DataFrame, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue per listed merchant; 0 for idle merchants.

    Sums of all merchants are stored, so one listed later brings its earlier revenue.
    """
    def sums(batch: DataFrame) -> DataFrame:
        return batch.groupBy("merchant_id").agg(F.sum("amount").alias("revenue"))

    totals = _add_up(read_trade_stream(spark, source, max_files_per_trigger), sums, work_dir,
                     "merchant_id string, revenue long", ["merchant_id"])
    return (merchant_name_lookup(merchants).join(totals, "merchant_id", "left")
            .select("merchant_id", "merchant_name",
                    F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue")))


def streaming_cohort_hourly_spend(spark: SparkSession, source: str, accounts: DataFrame, work_dir: str,
                                  cohorts: Sequence[str] = COHORTS, hours: Sequence[int] = REPORTING_HOURS,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases and spend per hour and cohort; all cells reported.

    Each micro-batch is summed per (hour, card) first -- a card holding a large
    share of purchases collapses to one row per task -- then joined to the
    static cohorts and summed per (hour, cohort).
    """
    known = account_cohort_lookup(accounts).where(is_known_cohort("cohort", tuple(cohorts)))

    def sums(batch: DataFrame) -> DataFrame:
        per_card = (reporting_hour_trades(batch, hours)
                    .groupBy("hour", "account_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
        return (per_card.join(known, "account_id")
                .groupBy("hour", "cohort")
                .agg(F.sum("n").alias("n_trades"), F.sum("s").alias("amount")))

    totals = _add_up(read_trade_stream(spark, source, max_files_per_trigger), sums, work_dir,
                     "hour int, cohort string, n_trades long, amount long", ["hour", "cohort"])
    # The totals have at most one row per grid cell: a bounded broadcast.
    return (hour_cohort_grid(spark, hours, cohorts).join(F.broadcast(totals), ["hour", "cohort"], "left")
            .select("hour", "cohort",
                    F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
                    F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount")))


def visit_count_upsert(spark: SparkSession, source: str, work_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases per (card, merchant), kept up to date micro-batch by micro-batch."""
    return _add_up(read_trade_stream(spark, source, max_files_per_trigger), visit_counts, work_dir,
                   "account_id string, merchant_id string, visits long", ["account_id", "merchant_id"])


def streaming_trade_dedup(spark: SparkSession, source: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving purchases without those delivered again, stored exactly once.

    Rows that agree in all but their batch are deliveries of one purchase; the
    first to arrive stays.  A repeat may come in any later batch, so every
    purchase is remembered for good, in the stream's state beside its
    checkpoint.  That state is spread over the tasks by purchase; for a large
    history keep it on disk with Spark's RocksDB state store.  Purchases
    without a time cannot be told apart, so all of them stay.
    """
    table_path = join_path(work_dir, "table")
    stream = read_trade_stream(spark, source, max_files_per_trigger)
    purchase = [name for name in stream.columns if name != "batch"]
    kept = stream.where(F.col("ts").isNotNull()).dropDuplicates(purchase).union(stream.where(F.col("ts").isNull()))
    (kept.writeStream.format("parquet").option("checkpointLocation", join_path(work_dir, "checkpoint"))
     .option("path", table_path).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(TRADES_SCHEMA).parquet(table_path)


HOUR_TABLE_COLUMNS = ["batch", "hour", "account_id", "merchant_id", "zone_id", "amount"]


def streaming_hour_partition_ingest(spark: SparkSession, source: str, work_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Land arriving purchases in a table partitioned by batch and hour, exactly once.

    Rows without a time go to a quarantine table instead.  Both sinks are
    file sinks whose commit logs make the appends exactly-once across restarts.
    """
    table_path = join_path(work_dir, "table")
    stream = read_trade_stream(spark, source, max_files_per_trigger)
    landed = (with_hour(stream).select(*HOUR_TABLE_COLUMNS)
              .writeStream.format("parquet").partitionBy("batch", "hour")
              .option("checkpointLocation", join_path(work_dir, "checkpoint-table"))
              .option("path", table_path))
    untimed = (stream.where(F.col("ts").isNull())
               .writeStream.format("parquet")
               .option("checkpointLocation", join_path(work_dir, "checkpoint-quarantine"))
               .option("path", join_path(work_dir, "quarantine")))
    # The two sinks run side by side, each with its own checkpoint.
    for query in [writer.trigger(availableNow=True).start() for writer in (landed, untimed)]:
        query.awaitTermination()
    return read_hour_table(spark, table_path)


HOUR_TABLE_SCHEMA = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("zone_id", T.IntegerType()),
    T.StructField("amount", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])


def read_hour_table(spark: SparkSession, path: str) -> DataFrame:
    """The hour-partitioned purchase table; batch and hour come from the folders.

    The schema is given, so a table that has received no rows yet reads as empty.
    """
    return (spark.read.schema(HOUR_TABLE_SCHEMA).parquet(path)
            .select(F.col("batch").cast("int").alias("batch"), F.col("hour").cast("int").alias("hour"),
                    "account_id", "merchant_id", "zone_id", "amount"))
