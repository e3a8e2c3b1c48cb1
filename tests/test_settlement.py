"""Settlement, refunds and unusual amounts on a few made-up purchases."""

from datetime import datetime

from pyspark.sql import functions as F

from campuscard.operators import reconciliation, settlement
from campuscard.sources.tables import ACCOUNTS_SCHEMA, MERCHANTS_SCHEMA, TRADES_SCHEMA

NOON = datetime(2014, 9, 1, 12, 0)


def tables(spark):
    merchants = spark.createDataFrame([(35, "z", "m1", " Noodles ", None), (35, "z", "m1", "Noodle", None),
                                       (35, "z", "m2", "Tea", None)], MERCHANTS_SCHEMA)
    trades = spark.createDataFrame([
        ("a", "m1", 35, NOON, 500, 1), ("a", "m1", 35, NOON, 500, 1),  # exported twice
        ("b", "m1", 35, NOON, -200, 1), ("b", "m1", None, None, 300, 2),
        ("c", "m1", 35, NOON, None, 2), ("c", "m9", 35, NOON, 700, 2), ("c", "m9", 35, NOON, None, 2),
        ("d", "m1", 35, NOON, 90_000, 2)], TRADES_SCHEMA)
    return merchants, trades


def test_settlement_counts_repeats_once_and_keeps_a_running_balance(spark):
    merchants, trades = tables(spark)
    rows = {(r["merchant_id"], r["batch"]): tuple(r)[2:] for r in
            settlement.merchant_settlement(merchants, trades).collect()}
    assert rows == {("m1", 1): ("Noodles", 2, 500, 200, 300, 300), ("m1", 2): ("Noodles", 2, 90_300, 0, 90_300, 90_600),
                    ("m2", 1): ("Tea", 0, 0, 0, 0, 0), ("m2", 2): ("Tea", 0, 0, 0, 0, 0)}


def test_every_purchase_is_settled_or_held(spark):
    merchants, trades = tables(spark)
    held = settlement.held_purchases(merchants, trades)
    assert sorted((r["merchant_id"], r["amount"] or 0, r["reason"]) for r in held.collect()) == [
        ("m1", 0, "no amount"), ("m9", 0, "unknown merchant"), ("m9", 700, "unknown merchant")]
    settled = settlement.merchant_settlement(merchants, trades).agg(F.sum("n_purchases")).first()[0]
    assert settled + held.count() == trades.distinct().count()


def test_refunds_report_their_share_of_sales(spark):
    merchants, trades = tables(spark)
    assert [tuple(r) for r in settlement.refund_report(merchants, trades).collect()] == [
        (12, "m1", "Noodles", 1, 200, 91_000, 200 / 91_000)]


def test_unusual_amounts_are_judged_by_the_median_sale(spark):
    _, trades = tables(spark)
    assert [(r["account_id"], r["amount"], r["usual_amount"]) for r in
            settlement.unusual_amounts(trades).collect()] == [("d", 90_000, 500.0)]


def test_every_report_accounts_for_all_money(spark):
    merchants, trades = tables(spark)
    accounts = spark.createDataFrame([("a", None, "男", None, None, "本科", 1), ("b", None, "男", None, None, "其他", 2)],
                                     ACCOUNTS_SCHEMA)
    found = {(r["report"], r["left_out_for"]): (r["n_trades"], r["amount"]) for r in
             reconciliation.revenue_reconciliation(accounts, merchants, trades).collect()}
    assert found == {
        ("hourly_revenue", "counted"): (5, 91_500), ("hourly_revenue", "hour+zone"): (1, 300),
        ("cohort_hourly_spend", "counted"): (2, 1000), ("cohort_hourly_spend", "cohort"): (3, 90_500),
        ("cohort_hourly_spend", "cohort+hour"): (1, 300),
        ("merchant_revenue", "counted"): (5, 91_100), ("merchant_revenue", "merchant"): (1, 700),
        ("merchant_hourly_revenue", "counted"): (4, 90_800), ("merchant_hourly_revenue", "hour"): (1, 300),
        ("merchant_hourly_revenue", "merchant"): (1, 700)}
