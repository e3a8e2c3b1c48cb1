"""Hand-traced results on the golden fixture."""

from pyspark.sql import functions as F

from campuscard.operators import accounts as acct
from campuscard.operators import joins, merchants, similarity, spending, visits
from fixtures import golden

ONE_EACH = {c: 1 for c in ["本科男", "本科女", "硕士男", "硕士女", "博士男", "博士女"]}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_account_cohorts(spark):
    a, _, _ = golden(spark)
    out = acct.account_cohorts(a)
    assert out.count() == 6
    assert out.where("known").count() == 5


def test_reporting_hours_drop_hours_0_and_23(spark):
    _, _, t = golden(spark)
    assert spending.reporting_hour_trades(t).count() == 8


def test_outer_joins_keep_idle_dimension_rows(spark):
    a, m, t = golden(spark)
    aj = joins.account_trade_join(a, t)
    assert aj.count() == 11
    assert rows(aj.where("side = 'account_only'"), "account_id") == [("100005",)]
    mj = joins.merchant_trade_join(m, t)
    assert mj.count() == 11
    assert rows(mj.where("side = 'merchant_only'"), "merchant_id") == [("1000004",)]


def test_headcount(spark):
    a, _, _ = golden(spark)
    assert rows(acct.student_headcount(a), "degree", "gender", "n_students") == sorted([
        ("本科", "男", 2), ("本科", "女", 1), ("硕士", "女", 1), ("博士", "男", 1), ("其他", "女", 1)])


def test_hourly_revenue(spark):
    _, _, t = golden(spark)
    assert rows(spending.hourly_revenue(t), "hour", "revenue") == [(7, 800), (12, 2500), (22, 500)]


def test_account_hourly_spend(spark):
    a, _, t = golden(spark)
    got = rows(spending.account_hourly_spend(a, t), "hour", "account_id", "n_trades", "amount")
    assert got == [(7, "100001", 1, 300), (7, "100003", 2, 500), (12, "100002", 2, 700),
                   (12, "100003", 1, 1200), (12, "100006", 1, 600), (22, "100004", 1, 500)]


def test_cohort_hourly_spend_sums_amounts_not_zones(spark):
    a, _, t = golden(spark)
    out = spending.cohort_hourly_spend(a, t)
    assert out.count() == 132
    nonzero = rows(out.where("n_trades > 0"), "hour", "cohort", "n_trades", "amount")
    assert nonzero == sorted([(7, "本科男", 3, 800), (12, "本科男", 1, 1200), (12, "本科女", 2, 700),
                              (22, "硕士女", 1, 500)])


def test_merchant_revenue_keeps_namesakes_apart(spark):
    _, m, t = golden(spark)
    assert rows(merchants.merchant_revenue(m, t), "merchant_id", "merchant_name", "revenue") == [
        ("1000001", "面馆", 1200), ("1000002", "超市", 1300), ("1000003", "超市", 1850), ("1000004", "书店", 0)]


def test_merchant_hourly_revenue(spark):
    _, m, t = golden(spark)
    out = merchants.merchant_hourly_revenue(m, t)
    assert out.count() == 88
    assert rows(out.where("revenue <> 0"), "hour", "merchant_id", "revenue") == [
        (7, "1000001", 800), (12, "1000002", 1300), (12, "1000003", 1200), (22, "1000003", 500)]


def test_visit_counts(spark):
    _, _, t = golden(spark)
    out = visits.visit_counts(t)
    assert out.count() == 8
    assert rows(out.where("visits = 2"), "account_id", "merchant_id") == [("100002", "1000002"),
                                                                          ("100003", "1000001")]


def test_quota_sample_takes_file_order(spark):
    a, _, _ = golden(spark)
    labelled = a.withColumn("cohort", F.concat("degree", "gender"))
    out = acct.quota_sample(labelled, ONE_EACH).orderBy("src_order")
    assert [r["account_id"] for r in out.collect()] == ["100003", "100002", "100004", "100005"]


def test_merchant_index_and_directory_and_ranking(spark):
    _, m, t = golden(spark)
    assert rows(merchants.merchant_index(m), "merchant_id", "idx") == [
        ("1000001", 0), ("1000002", 1), ("1000003", 2), ("1000004", 3)]
    directory = merchants.merchant_directory(m).orderBy("position")
    assert [r["merchant_id"] for r in directory.collect()] == ["1000003", "1000004", "1000001", "1000002"]
    ranked = merchants.rank_merchants(merchants.merchant_revenue(m, t)).orderBy("rank")
    assert [r["merchant_id"] for r in ranked.collect()] == ["1000003", "1000002", "1000001", "1000004"]
    top = merchants.top_merchants(m, t, k=2).orderBy("rank")
    assert [(r["rank"], r["merchant_id"]) for r in top.collect()] == [(1, "1000003"), (2, "1000002")]


def test_ledger(spark):
    a, _, t = golden(spark)
    assert spending.account_ledger(a, t).count() == 140


def test_vectors_and_distances(spark):
    a, m, t = golden(spark)
    labelled = a.withColumn("cohort", F.concat("degree", "gender"))
    sample = acct.quota_sample(labelled, ONE_EACH)
    sampled = visits.visit_counts(visits.restrict_to_sample(t, sample))
    assert sampled.count() == 5
    vectors = visits.vectors_from_counts(sampled, merchants.merchant_index(m))
    assert rows(vectors, "account_id", "vector") == [
        ("100002", [0, 2, 0, 0]), ("100003", [2, 0, 1, 0]), ("100004", [1, 0, 1, 0])]
    dist = similarity.all_pair_distances(similarity.sparse_from_counts(sampled, merchants.merchant_index(m)), tile_rows=2)
    assert rows(dist, "account_a", "account_b", "dist_sq") == [
        ("100002", "100003", 9), ("100002", "100004", 6), ("100003", "100004", 1)]


def test_empty_index_gives_empty_vectors(spark):
    _, m, t = golden(spark)
    empty_index = merchants.merchant_index(m.where("false"))
    vectors = visits.vectors_from_counts(visits.visit_counts(t), empty_index)
    assert vectors.count() == 5  # every card with purchases; 100005 has none
    assert {len(r["vector"]) for r in vectors.collect()} == {0}


def test_narrower_joins_are_filters_of_the_full_join(spark):
    a, m, t = golden(spark)
    assert joins.account_trade_join(a, t, how="left").count() == 11
    assert joins.account_trade_join(a, t, how="right").count() == 10
    assert joins.account_trade_join(a, t, how="inner").count() == 10
    # 7 purchases outside merchant 1000002, plus the idle 1000002 and 1000004
    assert joins.merchant_trade_join(m, t.where("merchant_id <> '1000002'"), how="left").count() == 9


def test_term_weeks_and_late_batches(spark):
    from datetime import datetime

    from campuscard.operators import quality
    from campuscard.sources.tables import TRADES_SCHEMA

    # Made-up purchases: one before the term, two in week 1, one on day 20 (batch 2's window)
    # delivered in batch 3, and one without a time.
    rows = [("100001", "1000001", 35, datetime(2014, 8, 31, 12, 0), 100, 1),
            ("100001", "1000001", 35, datetime(2014, 9, 1, 7, 0), 200, 1),
            ("100001", "1000002", 35, datetime(2014, 9, 7, 23, 59), None, 1),
            ("100001", "1000001", 35, datetime(2014, 9, 21, 8, 0), 300, 3),
            ("100001", "1000001", 35, None, 400, 2)]
    t = spark.createDataFrame(rows, TRADES_SCHEMA)
    weeks = sorted(tuple(r) for r in spending.weekly_activity(t).collect())
    assert weeks == [("100001", 0, 1, 100, 1), ("100001", 1, 2, 200, 2), ("100001", 3, 1, 300, 1)]
    audit = sorted(tuple(r) for r in quality.late_trade_audit(t).collect())
    # The pre-term purchase belongs to window 0, so batch 1 delivered it one batch late.
    assert audit == [(1, 3, 1, 0, 1), (3, 1, 1, 0, 1)]
