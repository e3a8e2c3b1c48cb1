"""Every job with reference SQL returns what the SQL states, on the odd and small tables."""

import pytest

from campuscard.plans import jobs
from campuscard.plans.sql import available, reference_sql
from compare import assert_same, data_dir

# Reference SQL files named after a job of the same name.
JOB_SQL = [name for name in available() if hasattr(jobs, name)]

# Streaming and incremental jobs whose final result equals a batch job's.
SAME_AS = {
    "streaming_hourly_revenue": "hourly_revenue",
    "streaming_merchant_revenue": "merchant_revenue",
    "streaming_cohort_hourly_spend": "cohort_hourly_spend",
    "streaming_hour_partition_ingest": "hour_partition_export",
    "visit_count_upsert": "visit_counts",
    "incremental_batch_revenue": "hourly_revenue",
}


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_reference_sql_on_odd_tables(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("name", sorted(SAME_AS))
def test_incremental_job_ends_at_batch_result(spark, name):
    folder = data_dir("odd")
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(SAME_AS[name]))


@pytest.mark.parametrize("name", ["cohort_hourly_spend", "merchant_revenue", "student_distances",
                                  "cohort_hourly_spend_report", "nearest_students", "trade_batch_audit"])
def test_job_matches_reference_sql_on_small_tables(spark, name):
    folder = data_dir("sf0.001")
    assert_same(getattr(jobs, name)(spark, folder), folder, reference_sql(name))
