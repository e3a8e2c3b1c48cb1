"""Physical plans: filters reach the scan, aggregates combine map-side, no row-at-a-time Python."""

from campuscard.operators import accounts as acct
from campuscard.operators import merchants, spending
from campuscard.sources.tables import read_accounts, read_merchants, read_trades
from compare import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_revenue_pushes_its_filters_and_prunes_columns(spark):
    plan = plan_of(spending.hourly_revenue(read_trades(spark, data_dir("odd"))))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ["IsNotNull(zone_id)", "GreaterThan(zone_id,0)", "IsNotNull(amount)", "IsNotNull(ts)"]:
        assert f in pushed
    assert "ReadSchema: struct<zone_id:int,ts:timestamp_ntz,amount:bigint>" in plan
    assert "partial_sum" in plan


def test_cohort_report_aggregates_before_joining(spark):
    folder = data_dir("odd")
    plan = plan_of(spending.cohort_hourly_spend(read_accounts(spark, folder), read_trades(spark, folder)))
    assert "partial_count" in plan
    assert "ReadSchema: struct<account_id:string,ts:timestamp_ntz,amount:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quota_sample_limits_each_cohort_before_the_shuffle(spark):
    plan = plan_of(acct.quota_sample_accounts(read_accounts(spark, data_dir("odd"))))
    assert "WindowGroupLimit" in plan


def test_top_merchants_is_a_distributed_top_k(spark):
    folder = data_dir("odd")
    plan = plan_of(merchants.top_merchants(read_merchants(spark, folder), read_trades(spark, folder)))
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Limit" in plan
