"""Report jobs over raw export lines.

Each report is one Spark job over the export lines it needs (``path, line_no,
line``): it sets aside the lines that fail validation in a quarantine with their reason,
computes its result and writes it as headerless tab-separated text under
``out_dir`` -- one folder per hour where the report is hourly.  The result is
also written as parquet and returned read back, so the text report is made
from the stored result rather than by recomputing it.

Output folders under ``out_dir``:

* ``result/``      the result table (parquet)
* ``report/``      the text report (``hour=<h>/`` folders for hourly reports)
* ``quarantine/``  invalid input lines with path, line_no, line and reason
"""

from __future__ import annotations

import contextvars
import functools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.functions.cohorts import COHORTS, EXPORT_BATCHES, REPORTING_HOURS, is_known_cohort
from campuscard.functions.text import field
from campuscard.operators import merchants as merch
from campuscard.operators import similarity
from campuscard.operators.accounts import quota_sample
from campuscard.operators.ordering import dense_index
from campuscard.operators.spending import hour_cohort_grid
from campuscard.operators.visits import restrict_to_sample, vectors_from_counts, visit_counts
from campuscard.session import join_path
from campuscard.sources import landing, sinks
from campuscard.sources.landing import QUARANTINE_COLUMNS


_HELD: contextvars.ContextVar[list[DataFrame] | None] = contextvars.ContextVar("held_caches", default=None)


def _releasing_caches(job):
    """Run a report job and drop the validation caches it made when it ends."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        held: list[DataFrame] = []
        token = _HELD.set(held)
        try:
            return job(*args, **kwargs)
        finally:
            _HELD.reset(token)
            for frame in held:
                frame.unpersist()
    return run


def _write_quarantine(checked_frames: Sequence[DataFrame], out_dir: str) -> None:
    """Write the failing lines of the checked frames.

    Inside a report job the frames are persisted first, so the validation of
    each line is computed once and shared by the quarantine and the result.
    """
    held = _HELD.get()
    if held is not None:
        for frame in checked_frames:
            frame.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(frame)
    bad = None
    for frame in checked_frames:
        q = landing.quarantined(frame)
        bad = q if bad is None else bad.unionByName(q)
    if bad is not None:
        sinks.write_table(bad.select(*QUARANTINE_COLUMNS), join_path(out_dir, "quarantine"))


def _store(result: DataFrame, out_dir: str) -> DataFrame:
    """Write the result table and read it back."""
    path = join_path(out_dir, "result")
    sinks.write_table(result, path)
    return result.sparkSession.read.parquet(path)


def _account_lines(lines: DataFrame) -> DataFrame:
    return landing.checked_account_lines(lines)


def _account_cohort_label() -> F.Column:
    """Field 6 (degree) followed by field 3 (gender), as written."""
    return F.concat(field("fields", 6), field("fields", 3))


# --------------------------------------------------------------------------
# account file reports


@_releasing_caches
def student_headcount_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Valid account lines per (degree, gender) label, written as TSV."""
    checked = _account_lines(lines)
    _write_quarantine([checked], out_dir)
    counts = (landing.valid(checked)
              .groupBy(field("fields", 6).alias("degree"), field("fields", 3).alias("gender"))
              .agg(F.count(F.lit(1)).alias("n_students")))
    result = _store(counts, out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["degree", "gender", "n_students"],
                           sort_by=["degree", "gender"])
    return result


def quota_sample_lines(checked_accounts: DataFrame, quotas: dict[str, int] | None = None) -> DataFrame:
    """The first lines of each cohort in file order (path, then line number)."""
    rows = (landing.valid(checked_accounts)
            .select("path", "line_no", "line",
                    field("fields", 1).alias("account_id"),
                    field("fields", 3).alias("gender"),
                    field("fields", 6).alias("degree"),
                    _account_cohort_label().alias("cohort"),
                    F.struct("path", "line_no").alias("file_order")))
    return quota_sample(rows, quotas, order_by="file_order").drop("file_order")


@_releasing_caches
def cohort_quota_sample_file(lines: DataFrame, out_dir: str,
                             quotas: dict[str, int] | None = None) -> DataFrame:
    """Select the quota sample from the account files and write its lines unchanged."""
    checked = _account_lines(lines)
    _write_quarantine([checked], out_dir)
    result = _store(quota_sample_lines(checked, quotas), out_dir)
    (result.orderBy("path", "line_no").select("line")
     .write.mode("errorifexists").text(join_path(out_dir, "report")))
    return result.select("path", "line_no", "account_id", "gender", "degree", "cohort")


# --------------------------------------------------------------------------
# hour-split reports


@_releasing_caches
def hourly_revenue_report(lines: DataFrame, out_dir: str,
                          batches: Sequence[int] = EXPORT_BATCHES,
                          hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Revenue per hour from every part file of the chosen batches and hours."""
    checked = landing.checked_hourly_lines(lines, batches, hours)
    _write_quarantine([checked], out_dir)
    revenue = (landing.hourly_rows(checked)
               .where(F.col("zone_id") > 0)
               .groupBy("hour").agg(F.sum("amount").alias("revenue")))
    result = _store(revenue, out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["revenue"], partition_by=["hour"])
    return result


def _account_cohorts_from_lines(checked_accounts: DataFrame) -> DataFrame:
    return (landing.valid(checked_accounts)
            .groupBy(field("fields", 1).alias("account_id"))
            .agg(F.max(_account_cohort_label()).alias("cohort")))


@_releasing_caches
def account_hour_ledger_report(lines: DataFrame, out_dir: str,
                               batches: Sequence[int] = EXPORT_BATCHES,
                               hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Per hour, every account profile line and every purchase line, grouped by account."""
    accounts = _account_lines(lines)
    hourly = landing.checked_hourly_lines(lines, batches, hours)
    _write_quarantine([accounts, hourly], out_dir)
    profiles = landing.valid(accounts).select(
        F.explode(F.array(*[F.lit(int(h)) for h in hours])).alias("hour"),
        field("fields", 1).alias("account_id"),
        F.lit("account").alias("kind"),
        _account_cohort_label().alias("cohort"),
        F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("int").alias("zone_id"))
    purchases = landing.hourly_rows(hourly).where(F.col("hour").isin([int(h) for h in hours])).select(
        "hour", "account_id", F.lit("trade").alias("kind"), F.lit(None).cast("string").alias("cohort"),
        "amount", "zone_id")
    result = _store(profiles.unionByName(purchases), out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"),
                           ["account_id", "kind", "cohort", "amount", "zone_id"],
                           sort_by=["account_id", "kind", "amount", "zone_id"], partition_by=["hour"])
    return result


@_releasing_caches
def cohort_hourly_spend_report(lines: DataFrame, out_dir: str,
                               cohorts: Sequence[str] = COHORTS,
                               batches: Sequence[int] = EXPORT_BATCHES,
                               hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Purchases and spend per hour and cohort from the raw files, all cells."""
    accounts = _account_lines(lines)
    hourly = landing.checked_hourly_lines(lines, batches, hours)
    _write_quarantine([accounts, hourly], out_dir)
    known = _account_cohorts_from_lines(accounts).where(is_known_cohort("cohort", tuple(cohorts)))
    per_pair = (landing.hourly_rows(hourly)
                .groupBy("hour", "account_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    per_cohort = (per_pair.join(known, "account_id")
                  .groupBy("hour", "cohort")
                  .agg(F.sum("n").alias("n_trades"), F.sum("s").alias("amount")))
    grid = hour_cohort_grid(lines.sparkSession, hours, cohorts)
    # At most one row per grid cell: a bounded broadcast.
    filled = (grid.join(F.broadcast(per_cohort), ["hour", "cohort"], "left")
              .select("hour", "cohort",
                      F.coalesce("n_trades", F.lit(0)).cast("bigint").alias("n_trades"),
                      F.coalesce("amount", F.lit(0)).cast("bigint").alias("amount")))
    result = _store(filled, out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["cohort", "n_trades", "amount"],
                           sort_by=["cohort"], partition_by=["hour"])
    return result


# --------------------------------------------------------------------------
# trade folder reports


def student_visit_counts(checked_trades: DataFrame) -> DataFrame:
    return visit_counts(landing.valid(checked_trades).select(
        field("fields", 1).alias("account_id"), field("fields", 2).alias("merchant_id")))


@_releasing_caches
def student_merchant_visit_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Purchases per student and merchant over all valid trade lines, written as TSV."""
    trades = landing.checked_trade_lines(lines, require_batch=False)
    _write_quarantine([trades], out_dir)
    result = _store(student_visit_counts(trades), out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["account_id", "merchant_id", "visits"],
                           sort_by=["account_id", "merchant_id"])
    return result


@_releasing_caches
def sampled_visit_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Raw-file visit counts of the students in the quota sample of the account files."""
    accounts = _account_lines(lines)
    trades = landing.checked_trade_lines(lines, require_batch=False)
    _write_quarantine([accounts, trades], out_dir)
    sample = quota_sample_lines(accounts)
    counts = student_visit_counts(restrict_to_sample(trades.withColumn("account_id", field("fields", 1)), sample))
    result = _store(counts, out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["account_id", "merchant_id", "visits"],
                           sort_by=["account_id", "merchant_id"])
    return result


def _mixed_trade_folder(lines: DataFrame):
    """The trade folder's lines told apart by shape: a first field of at most
    three characters makes a merchant line, anything else a trade line."""
    prepared = landing.prepare(landing.under(lines, landing.TRADE_PREFIX))
    is_merchant = F.length(field("fields", 1)) <= 3
    shops = landing.check(landing.with_trimmed_merchant_fields(prepared.where(is_merchant)),
                          landing.merchant_rules("mfields"))
    trades = landing.check(prepared.where(~is_merchant), landing.trade_rules())
    return shops, trades


def _revenue_of_mixed_folder(lines: DataFrame, out_dir: str) -> DataFrame:
    shops, trades = _mixed_trade_folder(lines)
    _write_quarantine([shops, trades], out_dir)
    names = (landing.valid(shops)
             .groupBy(field("mfields", 3).alias("merchant_id"))
             .agg(F.max(field("mfields", 4)).alias("merchant_name")))
    amounts = landing.valid(trades).select(field("fields", 2).alias("merchant_id"),
                                           field("fields", 5).cast("bigint").alias("amount"))
    return merch.revenue_by_merchant(names, amounts)


@_releasing_caches
def merchant_revenue_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Revenue per merchant from the trade folder where merchant and trade lines mix."""
    result = _store(_revenue_of_mixed_folder(lines, out_dir), out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["merchant_name", "revenue"],
                           sort_by=["merchant_id"])
    return result


@_releasing_caches
def merchant_ranking_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Merchants of the mixed trade folder ranked by revenue, written as TSV."""
    ranked = merch.rank_merchants(_revenue_of_mixed_folder(lines, out_dir))
    result = _store(ranked, out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"),
                           ["rank", "merchant_id", "merchant_name", "revenue"], sort_by=["rank"])
    return result


# --------------------------------------------------------------------------
# merchant file reports


def _merchant_file(lines: DataFrame) -> DataFrame:
    return landing.checked_merchant_lines(landing.at_path(lines, landing.MERCHANT_PATH))


@_releasing_caches
def merchant_directory_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """The merchant file listed zone by zone, zones in text order, as TSV."""
    checked = _merchant_file(lines)
    _write_quarantine([checked], out_dir)
    rows = landing.merchant_rows(checked).select("zone_id", "zone_name", "merchant_id", "merchant_name")
    result = _store(merch.directory_listing(rows), out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"),
                           ["position", "zone_id", "zone_name", "merchant_id", "merchant_name"],
                           sort_by=["position"])
    return result


@_releasing_caches
def merchant_hourly_revenue_report(lines: DataFrame, out_dir: str,
                                   batches: Sequence[int] = EXPORT_BATCHES,
                                   hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Revenue per listed merchant and hour from the raw files, every merchant in every hour."""
    shops = _merchant_file(lines)
    hourly = landing.checked_hourly_lines(lines, batches, hours)
    _write_quarantine([shops, hourly], out_dir)
    names = (landing.merchant_rows(shops).groupBy("merchant_id")
             .agg(F.max("merchant_name").alias("merchant_name")))
    revenue = merch.hourly_revenue_by_merchant(names, landing.hourly_rows(hourly), hours)
    result = _store(revenue, out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"), ["merchant_id", "merchant_name", "revenue"],
                           sort_by=["merchant_id"], partition_by=["hour"])
    return result


@_releasing_caches
def student_distance_report(lines: DataFrame, out_dir: str) -> DataFrame:
    """Distances between the sampled students' visit vectors over the merchant index.

    Writes the merchant index, one count vector per sampled student and the
    distances of every pair.  The sample is bounded by the quotas, so the
    pairs are too.
    """
    accounts = _account_lines(lines)
    trades = landing.checked_trade_lines(lines, require_batch=False)
    shops = _merchant_file(lines)
    _write_quarantine([accounts, trades, shops], out_dir)
    index = dense_index(landing.merchant_rows(shops), "merchant_id", "idx")
    sinks.write_tsv_report(index, join_path(out_dir, "index"), ["merchant_id", "idx"], sort_by=["idx"])
    sample = quota_sample_lines(accounts)
    counts = student_visit_counts(restrict_to_sample(trades.withColumn("account_id", field("fields", 1)), sample))
    vectors = vectors_from_counts(counts, index)
    vectors_path = join_path(out_dir, "vectors")
    sinks.write_table(vectors, vectors_path)
    stored = lines.sparkSession.read.parquet(vectors_path)
    sinks.write_tsv_report(stored, join_path(out_dir, "vector_report"), ["account_id", "vector"],
                           sort_by=["account_id"])
    sparse = similarity.sparse_from_counts(counts, index)
    result = _store(similarity.all_pair_distances(sparse), out_dir)
    sinks.write_tsv_report(result, join_path(out_dir, "report"),
                           ["account_a", "account_b", "dist_sq", "distance"], sort_by=["account_a", "account_b"])
    return result


# --------------------------------------------------------------------------
# loaders and quarantines


def load_account_file(lines: DataFrame, out_dir: str) -> DataFrame:
    checked = _account_lines(lines)
    _write_quarantine([checked], out_dir)
    return landing.account_rows(checked)


def load_merchant_file(lines: DataFrame, out_dir: str) -> DataFrame:
    checked = _merchant_file(lines)
    _write_quarantine([checked], out_dir)
    return landing.merchant_rows(checked).select("line_no", "zone_id", "zone_name", "merchant_id",
                                                 "merchant_name", "extra")


def load_trade_files(lines: DataFrame, out_dir: str) -> DataFrame:
    checked = landing.checked_trade_lines(lines)
    _write_quarantine([checked], out_dir)
    return landing.trade_rows(checked)


def scan_hourly_files(lines: DataFrame, out_dir: str,
                      batches: Sequence[int] = EXPORT_BATCHES,
                      hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    checked = landing.checked_hourly_lines(lines, batches, hours)
    _write_quarantine([checked], out_dir)
    return landing.hourly_rows(checked).select("batch", "hour", "account_id", "merchant_id", "zone_id", "amount")


def account_line_quarantine(lines: DataFrame) -> DataFrame:
    return landing.quarantined(landing.checked_account_lines(lines))


def hourly_line_quarantine(lines: DataFrame) -> DataFrame:
    prepared = landing.prepare(landing.under(lines, landing.HOURLY_PREFIX), strip_bom=False)
    return landing.quarantined(landing.check(prepared, landing.hourly_rules()))


def trade_line_quarantine(lines: DataFrame) -> DataFrame:
    return landing.quarantined(landing.checked_trade_lines(lines, strip_bom=False))


def merchant_line_quarantine(lines: DataFrame) -> DataFrame:
    checked = landing.checked_merchant_lines(landing.at_path(lines, landing.MERCHANT_PATH),
                                             strip_bom=False, with_date=True)
    return landing.quarantined(checked)

