"""Fixed-offset parsing of hour-split and account lines, all four width layouts."""

from campuscard.sources import positional
from campuscard.sources.tables import LANDING_SCHEMA


def lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_hourly_offsets_follow_hour_and_zone_widths(spark):
    # Made-up hour-split lines: one- and two-digit hours, two- and three-digit zones, bad lines.
    df = lines(spark, [
        ("gettxtbyhour/1/7-m-00000", 1, "7\t100001\t1000001\t35\t300"),
        ("gettxtbyhour/1/7-m-00000", 2, "7\t100003\t1000003\t120\t1200\r"),
        ("gettxtbyhour/1/12-m-00000", 1, "12\t100002\t1000002\t35\t-100"),
        ("gettxtbyhour/1/22-m-00000", 1, "22\t100004\t1000003\t120\t500"),
        ("gettxtbyhour/1/22-m-00000", 2, "22\t100004\t1000003\t-1\t7"),
        ("gettxtbyhour/1/22-m-00000", 3, "22\t100004\t1000003\t120\t3.50"),
        ("gettxtbyhour/1/22-m-00000", 4, "x"),
        ("gettxtbyhour/1/22-m-00000", 5, ""),
    ])
    checked = positional.checked_positional_hourly(df)
    got = sorted(tuple(r) for r in positional.parse_positional_hourly(checked).collect())
    assert got == sorted([
        ("gettxtbyhour/1/7-m-00000", 1, 7, "100001", "1000001", 35, 300),
        ("gettxtbyhour/1/7-m-00000", 2, 7, "100003", "1000003", 120, 1200),
        ("gettxtbyhour/1/12-m-00000", 1, 12, "100002", "1000002", 35, -100),
        ("gettxtbyhour/1/22-m-00000", 1, 22, "100004", "1000003", 120, 500),
        ("gettxtbyhour/1/22-m-00000", 2, 22, "100004", "1000003", -1, 7),
    ])
    reasons = sorted((r["line_no"], r["reason"]) for r in checked.where("reason IS NOT NULL").collect())
    assert reasons == [(3, "amount"), (4, "hour")]


def test_account_offsets(spark):
    # Made-up account lines, including a BOM, a CR, a bad id and a truncated line.
    df = lines(spark, [
        ("account/a.txt", 1, "﻿100003\t20130003\t男\t1994\t2013\t本科\r"),
        ("account/a.txt", 2, "100004\t20120004\t女\t1990\t2012\t硕士 \t"),
        ("account/a.txt", 3, "10000x\t20120004\t女\t1990\t2012\t硕士"),
        ("account/a.txt", 4, "100005\t2011"),
    ])
    checked = positional.checked_positional_accounts(df)
    got = sorted(tuple(r) for r in positional.parse_positional_accounts(checked).collect())
    assert got == [("account/a.txt", 1, "100003", "男", "本科"), ("account/a.txt", 2, "100004", "女", "硕士")]
    reasons = sorted((r["line_no"], r["reason"]) for r in checked.where("reason IS NOT NULL").collect())
    assert reasons == [(3, "account_id"), (4, "length")]
