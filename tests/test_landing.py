"""Made-up export lines with the rows or the reason that each must give, written out by hand."""

from datetime import datetime

import pytest
from campuscard.sources import landing

SCHEMA = "path string, line_no long, line string"


def lines(spark, path, texts):
    return spark.createDataFrame([(path, i + 1, text) for i, text in enumerate(texts)], SCHEMA)


def reasons(checked):
    return {r["line_no"]: r["reason"] for r in landing.quarantined(checked).collect()}


def rows(df, *drop):
    return [tuple(r) for r in df.drop("path", "line_no", *drop).collect()]


def test_account_lines(spark):
    df = lines(spark, "account/a.txt", [
        "﻿100001\t20140001\t男\t1995\t2014\t本科\r", "", "\r", "100002\t\t女\t\t2014\t硕士\t\t",
        "10003\t20140003\t男\t1995\t2014\t本科", "1000045\t20140003\t男\t1995\t2014\t本科", "100005\t20140005\t男",
        "100006\t20140001\t男\t1995\t2014\t本科\tmore", " 100007\t20140001\t男\t1995\t2014\t本科", "100008\t20140001\t男\t1995\t2014\t"])
    checked = landing.checked_account_lines(df)
    assert rows(landing.account_rows(checked), "src_path") == [
        ("100001", "20140001", "男", "1995", "2014", "本科", 1), ("100002", "", "女", "", "2014", "硕士", 4)]
    assert reasons(checked) == {5: "account_id", 6: "account_id", 7: "fields", 8: "fields", 9: "account_id", 10: "fields"}


def test_merchant_lines(spark):
    df = lines(spark, "merchant.txt", [
        "35\t 一餐\t1000001\t Noodles\x01\tA-1\t 2010-09-01", "120\t二餐\t1000002 \tTea", "x\t二餐\t1000003\tTea",
        "35\t二餐\t100004\tTea", "35\t二餐\t1000005", "99999999999\t二餐\t1000006\tTea"])
    checked = landing.checked_merchant_lines(df)
    assert rows(landing.merchant_rows(checked)) == [
        (35, "一餐", "1000001", "Noodles", ["A-1", " 2010-09-01"]), (120, "二餐", "1000002", "Tea", [])]
    assert reasons(checked) == {3: "zone_id", 4: "merchant_id", 5: "fields", 6: "zone_id"}


def test_trade_lines(spark):
    good = "100001\t1000001\t{}\t{}\t{}"
    df = lines(spark, "tradejia/3/t.txt", [
        good.format("35", "2014-09-01 07:10:00", "300"), good.format("-1", "2014-09-01 23:59:59", "-20\t"),
        good.format("35", "2014/09/01 07:10", "300"), good.format("35", "2014-02-30 07:10:00", "300"),
        good.format("35", "2014-09-01 07:10:00", "3.50"), good.format("35", "2014-09-01 07:10:00", ""),
        good.format("", "2014-09-01 07:10:00", "5"), good.format("35", "2014-09-01 07:10:60", "5")])
    checked = landing.checked_trade_lines(df)
    assert rows(landing.trade_rows(checked)) == [
        ("100001", "1000001", 35, datetime(2014, 9, 1, 7, 10), 300, 3),
        ("100001", "1000001", -1, datetime(2014, 9, 1, 23, 59, 59), -20, 3)]
    assert reasons(checked) == {3: "ts", 4: "ts", 5: "amount", 6: "fields", 7: "zone_id", 8: "ts"}


def test_hourly_lines_and_files(spark):
    texts = ["7\t100001\t1000001\t35\t300", "7\t100001\t1000001\t00\t5\r", "24\t100001\t1000001\t35\t300",
             "7\t100001\t1000001\t0\t300", "7\t100001\t1000001\t1200\t300", "7\t100001\t100001\t35\t300", "seven\t1\t2\t3\t4"]
    df = lines(spark, "gettxtbyhour/2/7-m-00001", texts)
    checked = landing.checked_hourly_lines(df)
    assert rows(landing.hourly_rows(checked)) == [
        (2, 7, "100001", "1000001", 35, 300, 7), (2, 7, "100001", "1000001", 0, 5, 7)]
    assert reasons(checked) == {3: "hour", 4: "zone_id", 5: "zone_id", 6: "merchant_id", 7: "hour"}
    for path in ("gettxtbyhour/3/7-m-00001", "gettxtbyhour/2/8-m-00001", "gettxtbyhour/2/7-m-1.bak", "other/2/7-m-1"):
        df = df.unionByName(lines(spark, path, texts[:1]))
    assert landing.scan_hourly(df, batches=[2], hours=[7]).count() == 2
