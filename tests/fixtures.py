"""The golden fixture: six accounts, four merchants and ten purchases, all made up for the tests.

Account 100003 comes first so that file order differs from id order; the rows
cover an idle account (100005), an idle merchant (1000004), a degree outside
the six cohorts, two merchants sharing a name, a refund, and purchases at
hours 0, 7, 12, 22 and 23.
"""

from datetime import datetime

from campuscard.sources.tables import ACCOUNTS_SCHEMA, MERCHANTS_SCHEMA, TRADES_SCHEMA

ACCOUNTS = [
    ("100003", "20130003", "男", "1994", "2013", "本科", 1),
    ("100001", "20140001", "男", "1995", "2014", "本科", 2),
    ("100002", "20140002", "女", "1996", "2014", "本科", 3),
    ("100004", "20120004", "女", "1990", "2012", "硕士", 4),
    ("100005", "20110005", "男", "1987", "2011", "博士", 5),
    ("100006", "20140006", "女", "1995", "2014", "其他", 6),
]

MERCHANTS = [
    (35, "一餐", "1000001", "面馆", ["A-1", "2010-09-01"]),
    (35, "一餐", "1000002", "超市", ["A-2", "2011-03-15"]),
    (120, "二餐", "1000003", "超市", ["B-1", "2012-05-20"]),
    (120, "二餐", "1000004", "书店", ["B-2", "2013-01-10"]),
]


def _ts(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


TRADES = [
    ("100001", "1000001", 35, _ts("2014-09-01 07:10:00"), 300, 1),
    ("100003", "1000001", 35, _ts("2014-09-01 07:20:00"), 250, 1),
    ("100003", "1000001", 35, _ts("2014-09-02 07:05:00"), 250, 1),
    ("100003", "1000003", 120, _ts("2014-09-01 12:00:00"), 1200, 1),
    ("100002", "1000002", 35, _ts("2014-09-01 12:30:00"), 800, 1),
    ("100002", "1000002", 35, _ts("2014-09-01 12:31:00"), -100, 1),
    ("100004", "1000003", 120, _ts("2014-09-01 22:59:59"), 500, 1),
    ("100004", "1000001", 35, _ts("2014-09-01 23:00:00"), 400, 1),
    ("100006", "1000002", 35, _ts("2014-09-01 12:45:00"), 600, 1),
    ("100001", "1000003", 120, _ts("2014-09-02 00:30:00"), 150, 1),
]


def golden(spark):
    return (spark.createDataFrame(ACCOUNTS, ACCOUNTS_SCHEMA),
            spark.createDataFrame(MERCHANTS, MERCHANTS_SCHEMA),
            spark.createDataFrame(TRADES, TRADES_SCHEMA))
