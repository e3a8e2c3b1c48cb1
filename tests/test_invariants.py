"""Relations that must hold between the reports, whatever the data."""

from pyspark.sql import functions as F

from campuscard.functions.cohorts import COHORT_QUOTAS, cohort_of
from campuscard.operators import accounts as acct
from campuscard.operators import merchants, spending, visits
from campuscard.plans import jobs
from campuscard.sources import landing, positional
from campuscard.sources.tables import read_accounts, read_landing_lines, read_merchants, read_trades
from compare import data_dir


def total(df, col):
    return df.agg(F.sum(col)).collect()[0][0] or 0


def test_visits_sum_to_the_purchase_count(spark):
    t = read_trades(spark, data_dir("odd"))
    assert total(visits.visit_counts(t), "visits") == t.count()


def test_zone_revenue_rolls_up_to_hourly_revenue(spark):
    t = read_trades(spark, data_dir("odd"))
    by_zone = spending.zone_hourly_revenue(t).groupBy("hour").agg(F.sum("revenue").alias("r"))
    assert sorted(tuple(r) for r in by_zone.collect()) == sorted(tuple(r) for r in spending.hourly_revenue(t).collect())


def test_merchant_revenue_over_all_hours_rolls_up(spark):
    folder = data_dir("odd")
    m, t = read_merchants(spark, folder), read_trades(spark, folder)
    hourly = merchants.merchant_hourly_revenue(m, t, hours=range(24))
    rolled = {r["merchant_id"]: r["r"] for r in hourly.groupBy("merchant_id").agg(F.sum("revenue").alias("r")).collect()}
    timed = merchants.merchant_revenue(m, t.where(F.col("ts").isNotNull()))
    assert rolled == {r["merchant_id"]: r["revenue"] for r in timed.collect()}


def test_quota_sample_takes_min_of_quota_and_size(spark):
    a = read_accounts(spark, data_dir("sf0.01"))
    sizes = {r["c"]: r["n"] for r in a.groupBy(cohort_of().alias("c")).count().withColumnRenamed("count", "n").collect()}
    got = {r["cohort"]: r["count"] for r in acct.quota_sample_accounts(a).groupBy("cohort").count().collect()}
    assert got == {c: min(q, sizes[c]) for c, q in COHORT_QUOTAS.items() if sizes.get(c)}


def test_index_is_exactly_zero_to_n_minus_one(spark):
    m = read_merchants(spark, data_dir("odd"))
    idx = sorted(r["idx"] for r in merchants.merchant_index(m).collect())
    assert idx == list(range(m.select("merchant_id").distinct().count()))


def test_pair_count_is_m_choose_two(spark):
    folder = data_dir("odd")
    m = jobs.visit_vectors(spark, folder).count()
    assert jobs.student_distances(spark, folder).count() == m * (m - 1) // 2


def test_delimited_and_positional_hourly_readers_agree_on_well_formed_lines(spark):
    lines = read_landing_lines(spark, data_dir("odd"))
    delimited = landing.hourly_rows(landing.checked_hourly_lines(lines))
    fixed = positional.parse_positional_hourly(positional.checked_positional_hourly(lines))
    cols = ["path", "line_no", "hour", "account_id", "merchant_id", "zone_id", "amount"]
    both = delimited.select(*cols).join(fixed.select("path", "line_no"), ["path", "line_no"])
    mismatched = both.join(fixed.select(*cols), cols, "left_anti")
    assert both.count() > 0
    assert mismatched.count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    a, t = read_accounts(spark, folder), read_trades(spark, folder)
    before = sorted(tuple(r) for r in spending.cohort_hourly_spend(a, t).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in spending.cohort_hourly_spend(a.repartition(5), t.repartition(11)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
