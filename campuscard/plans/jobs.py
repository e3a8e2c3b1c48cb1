"""End-to-end jobs over a folder of tables.

Each job takes a session and the folder holding ``student_accounts``,
``shop_merchants``, ``card_trades`` and ``landing_lines`` (one
``<table>.parquet`` each), runs the operators and returns the result as a
DataFrame.  Jobs that publish a table or report write it under a fresh folder
inside the session's shared folder (see :mod:`campuscard.session`) and return
what they wrote, read back, so the result is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campuscard.functions.cohorts import EXPORT_BATCHES, REPORTING_HOURS
from campuscard.operators import accounts as acct
from campuscard.operators import change_points, classifier, clustering, communities, dimensions, forecasting, joins
from campuscard.operators import merchants, quality
from campuscard.operators import recommendations, reconciliation, release, settlement, similarity, spending, splitting, trips
from campuscard.operators import visits
from campuscard.plans import exports, folder_run, reports
from campuscard.session import join_path, new_output_dir
from campuscard.sources import landing, positional, sinks
from campuscard.sources.tables import TRADES_TABLE, read_accounts, read_landing_lines, read_merchants, read_trades
from campuscard.streaming import bursts, card_counts, incremental
from campuscard.streaming import jobs as stream_jobs


def _inputs(spark: SparkSession, folder: str):
    return read_accounts(spark, folder), read_merchants(spark, folder), read_trades(spark, folder)


def _publish(spark: SparkSession, df: DataFrame, job: str, table: str = "table") -> DataFrame:
    """Write ``df`` as parquet under a fresh run folder and return it read back."""
    path = join_path(new_output_dir(spark, job), table)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# accounts


def account_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Each account row with its cohort label and whether it is one of the six."""
    return acct.account_cohorts(read_accounts(spark, folder))


def student_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows per (degree, gender) label, every label included."""
    return acct.student_headcount(read_accounts(spark, folder))


def account_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The account file reduced to one row per card, written as a table."""
    return _publish(spark, dimensions.account_dimension(read_accounts(spark, folder)), "account_dimension")


def anonymous_student_release(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per student with traits blurred until at least five look alike, written as a table."""
    return _publish(spark, release.anonymous_release(read_accounts(spark, folder), read_trades(spark, folder)),
                    "anonymous_student_release")


def merchant_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The merchant file reduced to one row per merchant id, written as a table."""
    return _publish(spark, dimensions.merchant_dimension(read_merchants(spark, folder)), "merchant_dimension")


def quota_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first rows of each cohort in file order, up to the cohort quotas."""
    return acct.quota_sample_accounts(read_accounts(spark, folder))


# --------------------------------------------------------------------------
# spending and revenue


def reporting_hour_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of hours 1..22 with their timestamp replaced by the hour."""
    return spending.reporting_hour_trades(read_trades(spark, folder))


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per hour of day over positive zones."""
    return spending.hourly_revenue(read_trades(spark, folder))


def zone_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per hour and terminal zone over positive zones."""
    return spending.zone_hourly_revenue(read_trades(spark, folder))


def account_hourly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per known card and reporting hour."""
    a, _, t = _inputs(spark, folder)
    return spending.account_hourly_spend(a, t)


def cohort_hourly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per reporting hour and cohort: the 132-cell report."""
    a, _, t = _inputs(spark, folder)
    return spending.cohort_hourly_spend(a, t)


def cohort_merchant_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and spend per cohort and listed merchant."""
    a, m, t = _inputs(spark, folder)
    return spending.cohort_merchant_spend(a, m, t)


def cohort_merchant_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much each cohort favours each merchant over its share of all purchases."""
    a, m, t = _inputs(spark, folder)
    return spending.cohort_merchant_lift(a, m, t)


def cohort_zone_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each cohort's spend per hour and zone, with its share of the zone-hour spend."""
    a, _, t = _inputs(spark, folder)
    return spending.cohort_zone_share(a, t)


def weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases, spend and distinct merchants per card and term week."""
    return spending.weekly_activity(read_trades(spark, folder))


def account_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per reporting hour, account profiles plus that hour's purchases."""
    a, _, t = _inputs(spark, folder)
    return spending.account_ledger(a, t)


def merchant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per listed merchant over all hours, 0 when idle."""
    _, m, t = _inputs(spark, folder)
    return merchants.merchant_revenue(m, t)


def merchant_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per listed merchant and reporting hour, zeros included."""
    _, m, t = _inputs(spark, folder)
    return merchants.merchant_hourly_revenue(m, t)


def top_merchants(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k merchants with the highest revenue."""
    _, m, t = _inputs(spark, folder)
    return merchants.top_merchants(m, t, k)


def merchant_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed merchant's revenue share from cards with at least 10 purchases there."""
    _, m, t = _inputs(spark, folder)
    return merchants.merchant_loyalty(m, t)


def merchant_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What each merchant is owed per export batch; purchases that cannot be settled are written beside it."""
    _, m, t = _inputs(spark, folder)
    out = new_output_dir(spark, "merchant_settlement")
    sinks.write_table(settlement.held_purchases(m, t), join_path(out, "held"))
    sinks.write_table(settlement.merchant_settlement(m, t), join_path(out, "table"))
    return spark.read.parquet(join_path(out, "table"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How much money each revenue report leaves out, and for what cause."""
    return reconciliation.revenue_reconciliation(*_inputs(spark, folder))


def refund_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds per merchant and reporting hour with their share of gross sales."""
    _, m, t = _inputs(spark, folder)
    return settlement.refund_report(m, t)


def unusual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and refunds far above what their merchant usually charges."""
    return settlement.unusual_amounts(read_trades(spark, folder))


def merchant_index(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merchant ids numbered 0..n-1 in text order."""
    return merchants.merchant_index(read_merchants(spark, folder))


def merchant_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant rows zone by zone, zones in text order."""
    return merchants.merchant_directory(read_merchants(spark, folder))


# --------------------------------------------------------------------------
# joins and data quality


def account_trade_join(spark: SparkSession, folder: str) -> DataFrame:
    a, _, t = _inputs(spark, folder)
    return joins.account_trade_join(a, t)


def merchant_trade_join(spark: SparkSession, folder: str) -> DataFrame:
    _, m, t = _inputs(spark, folder)
    return joins.merchant_trade_join(m, t)


def orphan_trades(spark: SparkSession, folder: str) -> DataFrame:
    a, m, t = _inputs(spark, folder)
    return joins.orphan_trades(a, m, t)


def trade_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    a, m, t = _inputs(spark, folder)
    return quality.trade_batch_audit(a, m, t)


def late_trade_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export batch, purchases delivered after the 20-day window of their time."""
    return quality.late_trade_audit(read_trades(spark, folder))


def trade_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases without exported-twice repeats, written as a table."""
    return _publish(spark, quality.trade_dedup(read_trades(spark, folder)), "trade_dedup")


# --------------------------------------------------------------------------
# visits and similarity


def visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return visits.visit_counts(read_trades(spark, folder))


def sampled_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    a, _, t = _inputs(spark, folder)
    return visits.sampled_visit_counts(a, t)


def _sampled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    a, m, t = _inputs(spark, folder)
    return visits.vectors_from_counts(visits.sampled_visit_counts(a, t), merchants.merchant_index(m))


def visit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled visit-count vectors of the sampled students over the merchant index."""
    return _sampled_vectors(spark, folder)


def student_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean distance of every pair of sampled students' visit vectors."""
    a, m, t = _inputs(spark, folder)
    sparse = similarity.sparse_from_counts(visits.sampled_visit_counts(a, t), merchants.merchant_index(m))
    return similarity.all_pair_distances(sparse)


def indexed_visits(accounts: DataFrame, merchants_df: DataFrame, trades: DataFrame) -> DataFrame:
    """(account_id, idx, visits) of known students at indexed merchants."""
    known = dimensions.distinct_keys(accounts, "account_id")
    counts = visits.visit_counts(trades).join(known, "account_id", "left_semi")
    return counts.join(merchants.merchant_index(merchants_df), "merchant_id").select("account_id", "idx", "visits")


def nearest_students(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Exact k nearest students of every student by visit-count distance."""
    return similarity.nearest_neighbours(indexed_visits(*_inputs(spark, folder)), k)


def similar_students_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Approximate k nearest students: a first guess, improved through shared neighbours."""
    return similarity.approximate_neighbours(indexed_visits(*_inputs(spark, folder)), k)


def student_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Six k-means clusters of students by visit-count vectors."""
    return clustering.kmeans_fixed_point(indexed_visits(*_inputs(spark, folder)), k)


def cohort_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted cohort of every student from their shopping."""
    a, _, t = _inputs(spark, folder)
    return classifier.cohort_classifier(a, t)


def cohort_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the cohort classifier, per cohort."""
    return classifier.classifier_accuracy(cohort_classifier(spark, folder))


# --------------------------------------------------------------------------
# shopping habits


def merchant_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k unvisited merchants most like those each student visits."""
    return recommendations.merchant_recommendations(*_inputs(spark, folder), k)


def shopping_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's shopping trips: duration, merchants combined and cost."""
    return trips.shopping_trips(read_trades(spark, folder))


def merchant_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of merchants that one trip in 200 or more combines, with their lift over chance."""
    return trips.merchant_baskets(read_trades(spark, folder))


def merchant_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of visits that one shopping day in 100 or more contains."""
    return trips.merchant_sequences(read_trades(spark, folder))


def merchant_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants grouped by the students they share."""
    return communities.merchant_communities(*_inputs(spark, folder))


def merchant_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases expected per merchant and hour in the coming week, and in the past one to compare."""
    _, m, t = _inputs(spark, folder)
    return forecasting.merchant_demand_forecast(m, t)


def revenue_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady daily revenue per merchant."""
    _, m, t = _inputs(spark, folder)
    return change_points.revenue_change_points(m, t)


# --------------------------------------------------------------------------
# raw export lines: reports, loaders, quarantines and shape splits


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_lines(spark, folder)


def _report(job: str, spark: SparkSession, folder: str, **chosen: Sequence[int]) -> DataFrame:
    return getattr(reports, job)(_lines(spark, folder), new_output_dir(spark, job), **chosen)


def student_headcount_report(spark: SparkSession, folder: str) -> DataFrame:
    """Account-file lines per degree and gender label, written as a TSV report."""
    return _report("student_headcount_report", spark, folder)


def hourly_revenue_report(spark: SparkSession, folder: str, hours: Sequence[int] = REPORTING_HOURS,
                          batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    """Revenue per hour from the hour-split files of the chosen hours and batches."""
    return _report("hourly_revenue_report", spark, folder, hours=hours, batches=batches)


def account_hour_ledger_report(spark: SparkSession, folder: str, hours: Sequence[int] = REPORTING_HOURS,
                               batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    """Per-hour ledger of account profiles and purchase lines, one folder per hour."""
    return _report("account_hour_ledger_report", spark, folder, hours=hours, batches=batches)


def cohort_hourly_spend_report(spark: SparkSession, folder: str, hours: Sequence[int] = REPORTING_HOURS,
                               batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    """Purchases and spend per hour and cohort from the raw files."""
    return _report("cohort_hourly_spend_report", spark, folder, hours=hours, batches=batches)


def cohort_quota_sample_file(spark: SparkSession, folder: str) -> DataFrame:
    """The quota sample of the account files, written as the selected lines."""
    return _report("cohort_quota_sample_file", spark, folder)


def student_merchant_visit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per student and merchant over the raw trade files."""
    return _report("student_merchant_visit_report", spark, folder)


def sampled_visit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-file visit counts of the sampled students."""
    return _report("sampled_visit_report", spark, folder)


def merchant_directory_report(spark: SparkSession, folder: str) -> DataFrame:
    """The raw merchant file listed zone by zone."""
    return _report("merchant_directory_report", spark, folder)


def merchant_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per merchant from the mixed trade folder."""
    return _report("merchant_revenue_report", spark, folder)


def merchant_hourly_revenue_report(spark: SparkSession, folder: str, hours: Sequence[int] = REPORTING_HOURS,
                                   batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    """Revenue per merchant and hour from the raw merchant and hour-split files."""
    return _report("merchant_hourly_revenue_report", spark, folder, hours=hours, batches=batches)


def student_distance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sampled students' raw-file visit vectors."""
    return _report("student_distance_report", spark, folder)


def merchant_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants of the mixed trade folder ranked by revenue."""
    return _report("merchant_ranking_report", spark, folder)


def load_account_file(spark: SparkSession, folder: str) -> DataFrame:
    return _report("load_account_file", spark, folder)


def load_merchant_file(spark: SparkSession, folder: str) -> DataFrame:
    return _report("load_merchant_file", spark, folder)


def load_trade_files(spark: SparkSession, folder: str) -> DataFrame:
    return _report("load_trade_files", spark, folder)


def scan_hourly_files(spark: SparkSession, folder: str, hours: Sequence[int] = REPORTING_HOURS,
                      batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    return _report("scan_hourly_files", spark, folder, hours=hours, batches=batches)


def export_folder_run(spark: SparkSession, folder: str, hours: Sequence[int] = REPORTING_HOURS,
                      batches: Sequence[int] = EXPORT_BATCHES) -> DataFrame:
    """The three hourly reports straight from an export folder of text files."""
    return folder_run.export_folder_run(spark, folder, new_output_dir(spark, "export_folder_run"), hours, batches)


def account_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_line_quarantine(_lines(spark, folder))


def hourly_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_line_quarantine(_lines(spark, folder))


def trade_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trade_line_quarantine(_lines(spark, folder))


def merchant_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchant_line_quarantine(_lines(spark, folder))


def parse_positional_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Account lines cut at fixed character offsets; malformed lines quarantined."""
    checked = positional.checked_positional_accounts(_lines(spark, folder))
    sinks.write_table(landing.quarantined(checked), join_path(new_output_dir(spark, "positional"), "quarantine"))
    return positional.parse_positional_accounts(checked)


def parse_positional_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-split lines cut at width-dependent offsets; malformed lines quarantined."""
    checked = positional.checked_positional_hourly(_lines(spark, folder))
    sinks.write_table(landing.quarantined(checked), join_path(new_output_dir(spark, "positional"), "quarantine"))
    return positional.parse_positional_hourly(checked)


def split_hourly_and_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.split_hourly_and_accounts(_lines(spark, folder))


def split_merchants_and_trades(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.split_merchants_and_trades(_lines(spark, folder))


def split_merchants_and_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return splitting.split_merchants_and_hourly(_lines(spark, folder))


# --------------------------------------------------------------------------
# exports, incremental loads and streams


def hour_partition_export(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases written to batch/hour folders, read back."""
    out = new_output_dir(spark, "hour_partition_export")
    return exports.export_by_hour(read_trades(spark, folder), join_path(out, "table"), join_path(out, "quarantine"))


def tsv_report_write(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue written as one text folder per hour, read back as lines."""
    out = new_output_dir(spark, "tsv_report_write")
    return exports.write_hourly_revenue_report(read_trades(spark, folder), join_path(out, "report"))


def incremental_batch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue folded in batch by batch; the last batch is loaded twice to show
    that a repeated load changes nothing."""
    trades = read_trades(spark, folder)
    root = join_path(new_output_dir(spark, "incremental_batch_revenue"), "totals")
    incremental.incremental_batch_revenue(spark, trades, root)
    return incremental.incremental_batch_revenue(spark, trades, root)


def distinct_card_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Different cards per merchant and hour, from summaries stored batch by batch."""
    trades = read_trades(spark, folder)
    root = join_path(new_output_dir(spark, "distinct_card_rollup"), "sketches")
    # One row per export batch of the term.
    for row in trades.select("batch").where("batch is not null").distinct().collect():
        card_counts.add_batch(trades, root, row["batch"])
    return card_counts.card_counts(spark, root)


def _arriving_trades(spark: SparkSession, folder: str) -> str:
    """The purchase table as a stream source: its folder, or a pattern that matches its single file.

    The file source lists folders and patterns, but refuses the plain path of a file.
    """
    table = join_path(folder, f"{TRADES_TABLE}.parquet")
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    single = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isFile()
    return f"{table[:-1]}[{table[-1]}]" if single else table


def streaming_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue kept by a stream over the purchase files."""
    return stream_jobs.streaming_hourly_revenue(spark, _arriving_trades(spark, folder),
                                                new_output_dir(spark, "streaming_hourly_revenue"))


def streaming_merchant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant revenue kept by a stream joined to the static merchant table."""
    return stream_jobs.streaming_merchant_revenue(spark, _arriving_trades(spark, folder), read_merchants(spark, folder),
                                                  new_output_dir(spark, "streaming_merchant_revenue"))


def streaming_cohort_hourly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort spend per hour kept by a stream joined to the static account table."""
    return stream_jobs.streaming_cohort_hourly_spend(spark, _arriving_trades(spark, folder),
                                                     read_accounts(spark, folder),
                                                     new_output_dir(spark, "streaming_cohort_hourly_spend"))


def streaming_hour_partition_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving purchases landed exactly once in the batch/hour table."""
    return stream_jobs.streaming_hour_partition_ingest(spark, _arriving_trades(spark, folder),
                                                       new_output_dir(spark, "streaming_hour_partition_ingest"))


def streaming_trade_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases stored as they arrive, without those delivered again."""
    return stream_jobs.streaming_trade_dedup(spark, _arriving_trades(spark, folder),
                                             new_output_dir(spark, "streaming_trade_dedup"))


def card_misuse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per burst of purchases on a card, corrected as late purchases arrive."""
    return bursts.misuse_alerts(stream_jobs.read_trade_stream(spark, _arriving_trades(spark, folder)),
                                new_output_dir(spark, "card_misuse_alerts"))


def visit_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Visit counts kept up to date micro-batch by micro-batch."""
    return stream_jobs.visit_count_upsert(spark, _arriving_trades(spark, folder),
                                          new_output_dir(spark, "visit_count_upsert"))
