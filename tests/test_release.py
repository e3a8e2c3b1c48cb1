"""Published groups of students: large enough, and as fine as that allows."""

import random
from collections import Counter, defaultdict

import pytest

from campuscard.operators.release import TRAITS, anonymous_release
from campuscard.plans import jobs
from campuscard.sources.tables import ACCOUNTS_SCHEMA, TRADES_SCHEMA
from compare import data_dir


def accounts_of(spark, traits):
    """Made-up accounts from (gender, degree, attr3, attr4)."""
    return spark.createDataFrame([(f"a{i}", f"s{i}", g, x, y, d, i) for i, (g, d, x, y) in enumerate(traits)], ACCOUNTS_SCHEMA)


def assert_finest(rows, k):
    """Rows of one group show one range; cutting at any value leaves fewer than ``k`` students on one side."""
    groups = defaultdict(list)
    for row, traits in rows:
        groups[row["group_id"]].append((tuple(row[f"{t}_{end}"] for t in TRAITS for end in ("from", "to")), traits))
    order = lambda value: (value is not None, value or "")
    for members in groups.values():
        assert len(members) >= k
        for i in range(len(TRAITS)):
            values = sorted((traits[i] for _, traits in members), key=order)
            assert {m[0][2 * i:2 * i + 2] for m in members} == {(values[0], values[-1])}
            for v in set(values):
                below = sum(order(x) <= order(v) for x in values)
                assert below < k or len(values) - below < k
    return groups


@pytest.mark.parametrize("most", [1, 10_000])
def test_groups_are_large_enough_and_cannot_be_cut(spark, most):
    rnd = random.Random(5)
    pick = lambda values: values[min(rnd.randrange(len(values)), rnd.randrange(len(values)))]
    years = [None, "", *map(str, range(1980, 2000))]
    traits = [(pick(["男", "女", None]), pick(["本科", "硕士", "𠀀", ""]), pick(years), pick(years)) for _ in range(600)]
    traits += [("男", "本科", "1990", "2010")] * 300  # a third of all students look alike
    # Each student spends an amount of their own, which tells the rows apart here.
    trades = spark.createDataFrame([(f"a{i}", "m", 1, None, i, 1) for i in range(len(traits))], TRADES_SCHEMA)
    rows = anonymous_release(accounts_of(spark, traits), trades, most=most).collect()
    assert sorted(r["amount"] for r in rows) == list(range(len(traits)))
    groups = assert_finest([(r, traits[r["amount"]]) for r in rows], 5)
    assert sorted(groups) == list(range(1, len(groups) + 1)) and len(groups) > 50


def test_last_registration_counts_and_purchases_are_summed(spark):
    rows = [("a", "1", "x", "1", "1", "d", 1), ("a", "1", "y", "1", None, "d", 9), ("b", "2", "x", "2", "1", "d", 2)]
    trades = spark.createDataFrame([("a", "m", 1, None, 5, 1)] * 2 + [("a", "m", 1, None, None, 1), ("z", "m", 1, None, 7, 1)],
                                   TRADES_SCHEMA)
    accounts = spark.createDataFrame(rows, ACCOUNTS_SCHEMA)
    found = [tuple(r) for r in anonymous_release(accounts, trades, k=2).collect()]
    ranges = ("x", "y", "d", "d", "1", "2", None, "1")
    assert found == [(1, *ranges, 0, 0), (1, *ranges, 3, 10)]
    assert anonymous_release(accounts, trades, k=3).count() == 0
    assert anonymous_release(accounts.limit(0), trades).count() == 0


def test_every_student_of_the_account_file_is_released(spark):
    folder = data_dir("odd")
    released = jobs.anonymous_student_release(spark, folder)
    sizes = Counter(r["group_id"] for r in released.collect())
    accounts = spark.read.parquet(f"{folder}/student_accounts.parquet")
    assert sum(sizes.values()) == accounts.select("account_id").distinct().count() and min(sizes.values()) >= 5
