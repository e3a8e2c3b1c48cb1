"""Streams resume from their checkpoints without loss or double counting; merges are idempotent."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from campuscard.operators import spending, visits
from campuscard.plans import exports
from campuscard.sources import sinks
from campuscard.sources.tables import TRADES_SCHEMA
from campuscard.streaming import incremental, increments
from campuscard.streaming import jobs as stream_jobs

ARROW_SCHEMA = pa.schema([("account_id", pa.string()), ("merchant_id", pa.string()), ("zone_id", pa.int32()),
                          ("ts", pa.timestamp("us")), ("amount", pa.int64()), ("batch", pa.int32())])


def made_up_trades():
    """Purchases with repeats, a null time, a null amount, a zero zone and a refund."""
    rows = []
    for i in range(60):
        rows.append((f"{100000 + i % 7}", f"{1000001 + i % 4}", [35, 0, 120, None][i % 4],
                     datetime(2014, 9, 1 + i % 5, (i * 5) % 24, 10), [300, -50, None, 800][i % 4], 1 + i % 3))
    rows += [rows[3], rows[3], ("100001", "1000001", 35, None, 100, 2)]
    return rows


def write_chunks(folder, rows, start, size=10):
    for n, i in enumerate(range(0, len(rows), size)):
        chunk = rows[i:i + size]
        table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in chunk], schema=ARROW_SCHEMA)
        pq.write_table(table, folder / f"chunk-{start + n:04d}.parquet")


def as_set(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def trade_rows():
    return made_up_trades()


def run_in_two_parts(tmp_path, rows, fn):
    source = tmp_path / "landing"
    source.mkdir()
    work = str(tmp_path / "work")
    half = len(rows) // 2
    write_chunks(source, rows[:half], 0)
    fn(str(source), work)
    write_chunks(source, rows[half:], 100)
    return fn(str(source), work)


def test_hourly_revenue_stream_resumes(spark, tmp_path, trade_rows):
    out = run_in_two_parts(tmp_path, trade_rows, lambda src, work: stream_jobs.streaming_hourly_revenue(
        spark, src, work, max_files_per_trigger=1))
    batch = spending.hourly_revenue(spark.createDataFrame(trade_rows, TRADES_SCHEMA))
    assert as_set(out, "hour", "revenue") == as_set(batch, "hour", "revenue")


def test_visit_count_upsert_resumes(spark, tmp_path, trade_rows):
    out = run_in_two_parts(tmp_path, trade_rows, lambda src, work: stream_jobs.visit_count_upsert(
        spark, src, work, max_files_per_trigger=2))
    batch = visits.visit_counts(spark.createDataFrame(trade_rows, TRADES_SCHEMA))
    assert as_set(out, "account_id", "merchant_id", "visits") == as_set(batch, "account_id", "merchant_id", "visits")


def test_hour_partition_ingest_lands_each_row_once(spark, tmp_path, trade_rows):
    out = run_in_two_parts(tmp_path, trade_rows, lambda src, work: stream_jobs.streaming_hour_partition_ingest(
        spark, src, work, max_files_per_trigger=3))
    timed = [r for r in trade_rows if r[3] is not None]
    want = sorted((r[5], r[3].hour, r[0], r[1], r[2], r[4]) for r in timed)
    assert as_set(out, "batch", "hour", "account_id", "merchant_id", "zone_id", "amount") == want


def test_cohort_spend_stream_matches_batch(spark, tmp_path, trade_rows):
    from campuscard.sources.tables import ACCOUNTS_SCHEMA
    accounts = spark.createDataFrame(
        [("100000", "x", "男", "y", "z", "本科", 1), ("100001", "x", "女", "y", "z", "硕士", 2),
         ("100001", "x", "女", "y", "z", "本科", 3), ("100002", "x", None, "y", "z", "本科", 4)], ACCOUNTS_SCHEMA)
    out = run_in_two_parts(tmp_path, trade_rows, lambda src, work: stream_jobs.streaming_cohort_hourly_spend(
        spark, src, accounts, work, max_files_per_trigger=1))
    batch = spending.cohort_hourly_spend(accounts, spark.createDataFrame(trade_rows, TRADES_SCHEMA))
    cols = ("hour", "cohort", "n_trades", "amount")
    assert as_set(out, *cols) == as_set(batch, *cols)


def test_a_merchant_revenue_stream_resumes(spark, tmp_path, trade_rows):
    from campuscard.operators.merchants import merchant_revenue
    from campuscard.sources.tables import MERCHANTS_SCHEMA
    shops = spark.createDataFrame([(35, "z", "1000001", " a ", None), (35, "z", "1000002", "b", None),
                                   (35, "z", "1000009", "idle", None)], MERCHANTS_SCHEMA)
    out = run_in_two_parts(tmp_path, trade_rows, lambda src, work: stream_jobs.streaming_merchant_revenue(
        spark, src, shops, work, max_files_per_trigger=2))
    batch = merchant_revenue(shops, spark.createDataFrame(trade_rows, TRADES_SCHEMA))
    cols = ("merchant_id", "merchant_name", "revenue")
    assert as_set(out, *cols) == as_set(batch, *cols)


def test_a_load_that_runs_again_replaces_its_increment(spark, tmp_path):
    root, columns = str(tmp_path / "t"), "k string, n long"
    assert increments.read_totals(spark, root, columns, ["k"]).count() == 0
    for load, rows in [(0, [("a", 1), ("b", 2)]), (1, [("a", 100)]), (1, [("a", 5)]), (2, []), (3, [("c", 7)])]:
        increments.write_increment(spark.createDataFrame(rows, columns), root, load)
    totals = [("a", 6), ("b", 2), ("c", 7)]
    assert as_set(increments.read_totals(spark, root, columns, ["k"]), "k", "n") == totals

    folded = str(tmp_path / "folded")
    increments.fold_increments(spark, root, folded, columns, ["k"])
    assert as_set(increments.read_totals(spark, folded, columns, ["k"]), "k", "n") == totals
    increments.write_increment(spark.createDataFrame([("c", 8)], columns), folded, 3)
    assert as_set(increments.read_totals(spark, folded, columns, ["k"]), "k", "n") == [("a", 6), ("b", 2), ("c", 8)]


def test_merged_batches_are_not_read_again(spark, tmp_path, trade_rows):
    trades = spark.createDataFrame(trade_rows, TRADES_SCHEMA)
    root = str(tmp_path / "totals")
    incremental.incremental_batch_revenue(spark, trades, root, batches=[1, 2])
    changed = trades.where("batch = 3").unionByName(trades.where("batch < 3").selectExpr(
        "account_id", "merchant_id", "zone_id", "ts", "amount * 2 as amount", "batch"))
    out = incremental.incremental_batch_revenue(spark, changed, root)
    assert as_set(out, "hour", "revenue") == as_set(spending.hourly_revenue(trades), "hour", "revenue")


def test_reports_refuse_an_existing_path(spark, tmp_path, trade_rows):
    trades = spark.createDataFrame(trade_rows, TRADES_SCHEMA)
    path = str(tmp_path / "report")
    lines = exports.write_hourly_revenue_report(trades, path)
    assert as_set(lines, "hour", "line") == sorted(
        (r["hour"], str(r["revenue"])) for r in spending.hourly_revenue(trades).collect())
    with pytest.raises(Exception):
        sinks.write_tsv_report(spending.hourly_revenue(trades), path, ["revenue"], partition_by=["hour"])


def test_hour_export_rerun_replaces_partitions(spark, tmp_path, trade_rows):
    trades = spark.createDataFrame(trade_rows, TRADES_SCHEMA)
    table, quarantine = str(tmp_path / "by_hour"), str(tmp_path / "no_time")
    first = exports.export_by_hour(trades, table, quarantine).count()
    second = exports.export_by_hour(trades, table, quarantine).count()
    assert first == second == sum(1 for r in trade_rows if r[3] is not None)


def test_streams_over_an_empty_landing_folder_give_empty_or_zero_results(spark, tmp_path):
    source = tmp_path / "landing"
    source.mkdir()
    assert stream_jobs.streaming_hourly_revenue(spark, str(source), str(tmp_path / "a")).count() == 0
    assert stream_jobs.visit_count_upsert(spark, str(source), str(tmp_path / "b")).count() == 0
    assert stream_jobs.streaming_hour_partition_ingest(spark, str(source), str(tmp_path / "c")).count() == 0


@pytest.mark.parametrize("layout", ["file", "folder", "partitioned"])
def test_stream_jobs_read_the_whole_purchase_table_however_it_is_stored(spark, tmp_path, trade_rows, layout):
    from campuscard.plans import jobs

    table = tmp_path / "card_trades.parquet"
    if layout == "file":
        rows = [dict(zip(ARROW_SCHEMA.names, r)) for r in trade_rows]
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), table)
    else:
        writer = spark.createDataFrame(trade_rows, TRADES_SCHEMA).repartition(3).write
        (writer.partitionBy("batch") if layout == "partitioned" else writer).parquet(str(table))
    trades = spark.createDataFrame(trade_rows, TRADES_SCHEMA)
    assert as_set(jobs.visit_count_upsert(spark, str(tmp_path)), "account_id", "merchant_id", "visits") == as_set(
        visits.visit_counts(trades), "account_id", "merchant_id", "visits")
    assert as_set(jobs.streaming_hourly_revenue(spark, str(tmp_path)), "hour", "revenue") == as_set(
        spending.hourly_revenue(trades), "hour", "revenue")
