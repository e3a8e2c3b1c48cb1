"""Demand forecasts and revenue changes on made-up merchants."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np

from campuscard.operators.change_points import best_cuts, revenue_change_points
from campuscard.operators.forecasting import merchant_demand_forecast
from campuscard.sources.tables import MERCHANTS_SCHEMA, TRADES_SCHEMA

MONDAY = datetime(2014, 9, 1, 12, 30)


def merchants(spark, *ids):
    return spark.createDataFrame([(1, "z", m, m, None) for m in ids], MERCHANTS_SCHEMA)


def purchases(spark, rows):
    """From (merchant, days after the first Monday, amount)."""
    return spark.createDataFrame([("a", m, 1, None if d is None else MONDAY + timedelta(days=d), x, 1)
                                  for m, d, x in rows], TRADES_SCHEMA)


def test_forecast_smooths_earlier_weeks_and_does_not_see_the_week_it_is_judged_by(spark):
    # Four Mondays with 4, 2, 6 and 10 purchases at noon; the last Sunday ends the fourth week.
    rows = [("m1", 7 * week, 5) for week, n in enumerate((4, 2, 6, 10)) for _ in range(n)] + [("m9", 27, 1), ("m1", None, 1)]
    found = {(r["merchant_id"], r["day"], r["hour"]): (r["actual"], r["expected"]) for r in
             merchant_demand_forecast(merchants(spark, "m1", "m1", "m2"), purchases(spark, rows), kept=0.5).collect()}
    assert len(found) == 2 * 14 * 22
    assert found["m1", date(2014, 9, 22), 12] == (10, (6 + 2 / 2 + 4 / 4) / (1 + 1 / 2 + 1 / 4))
    assert found["m1", date(2014, 9, 29), 12] == (None, (10 + 6 / 2 + 2 / 4 + 4 / 8) / (1 + 1 / 2 + 1 / 4 + 1 / 8))
    assert found["m1", date(2014, 9, 23), 12] == (0, 0) and found["m2", date(2014, 10, 5), 1] == (None, 0)


def test_forecast_beats_repeating_the_last_week(spark):
    rnd = random.Random(5)
    usual = {(m, d): rnd.randrange(12) for m in ("m1", "m2") for d in range(7)}
    counts = {(m, w * 7 + d): max(0, n + rnd.randrange(-3, 4)) for (m, d), n in usual.items() for w in range(8)}
    found = merchant_demand_forecast(merchants(spark, "m1", "m2"), purchases(
        spark, [(m, d, 1) for (m, d), n in counts.items() for _ in range(n)])).where("actual is not null and hour = 12")
    off = naive = 0
    for r in found.collect():
        day = (r["day"] - MONDAY.date()).days
        off += (r["expected"] - r["actual"]) ** 2
        naive += (counts[r["merchant_id"], day - 7] - r["actual"]) ** 2
    assert off < 0.8 * naive


def test_planted_changes_are_found_and_idle_merchants_have_one_stretch(spark):
    rows = [("m1", d, (100 if d < 20 else 900 if d < 41 else 400) + d % 3) for d in range(60)]
    found = revenue_change_points(merchants(spark, "m1", "m2", "m2"), purchases(
        spark, rows + [("m1", 3, None), ("m1", None, 99)])).orderBy("merchant_id", "from_day").collect()
    day = lambda n: MONDAY.date() + timedelta(days=n)
    assert [tuple(r)[:3] for r in found] == [("m1", day(0), day(19)), ("m1", day(20), day(40)), ("m1", day(41), day(59)),
                                             ("m2", day(0), day(59))]
    assert found[0]["change"] is None and 795 < found[1]["change"] < 805 and found[3]["mean_revenue"] == 0


def test_cuts_are_the_best_of_all():
    rnd = np.random.default_rng(7)

    def cost(x, cuts):
        parts = [x[a:b] for a, b in zip(cuts, [*cuts[1:], len(x)])]
        penalty = 3 * np.log(len(x)) * np.mean(np.diff(x) ** 2) / 2
        return round(sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), 6), len(cuts), cuts

    for size in (5, 6, 13, 17):
        for _ in range(6):
            x = np.cumsum(rnd.integers(-1, 2, size) * rnd.integers(0, 9, size)).astype(float)
            every = [[0, *c] for n in range(size // 3) for c in combinations(range(3, size - 2), n)
                     if all(b - a >= 3 for a, b in zip([0, *c], c))]
            assert best_cuts(x, 3) == min(cost(x, c) for c in every)[2]
    assert best_cuts(np.zeros(40)) == [0]


def test_nothing_dated_gives_no_rows(spark):
    none = purchases(spark, [("m1", None, 5)])
    for job in (merchant_demand_forecast, revenue_change_points):
        assert job(merchants(spark, "m1"), none).count() == 0
