"""Recommendations, trips, baskets and visit orders on small made-up purchases."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from campuscard.operators import products
from campuscard.operators.recommendations import merchant_recommendations
from campuscard.operators.trips import merchant_baskets, merchant_sequences, shopping_trips
from campuscard.sources.tables import ACCOUNTS_SCHEMA, MERCHANTS_SCHEMA, TRADES_SCHEMA

START = datetime(2014, 9, 1, 11, 50)


def frame(spark, rows):
    """Purchases from (card, merchant, minutes after the start, amount)."""
    return spark.createDataFrame([(a, m, 1, None if t is None else START + timedelta(minutes=t), x, 1)
                                  for a, m, t, x in rows], TRADES_SCHEMA)


def random_purchases(seed=3, cards=25):
    rnd = random.Random(seed)
    rows = [(f"c{rnd.randrange(cards)}", f"m{min(rnd.randrange(6), rnd.randrange(6))}", rnd.randrange(4000), 100)
            for _ in range(500)]
    return rows + rows[:20] + [("c1", "m1", None, 5)]


def test_students_get_the_merchants_of_similar_students(spark):
    accounts = spark.createDataFrame([(a, None, None, None, None, None, i) for i, a in enumerate("abcdd")], ACCOUNTS_SCHEMA)
    merchants = spark.createDataFrame([(1, "z", m, m, None) for m in ["m1", "m2", "m3", "m4", "m4"]], MERCHANTS_SCHEMA)
    trades = frame(spark, [("a", "m1", 0, 1), ("a", "m1", 9, 1), ("a", "m2", 0, 1), ("b", "m1", 0, 1), ("b", "m2", None, 1),
                           ("b", "m3", 0, None), ("c", "m1", 0, 1), ("x", "m4", 0, 1), ("c", "m9", 0, 1)])
    found = merchant_recommendations(accounts, merchants, trades).collect()
    # m1 has three visitors, m2 two, m3 one: likeness m1-m2 is 2/sqrt(6), m1-m3 1/sqrt(3), m2-m3 1/sqrt(2).
    assert sorted((r["account_id"], r["rank"], r["merchant_id"], r["score"]) for r in found) == [
        ("a", 1, "m3", round(1 / math.sqrt(3) + 1 / math.sqrt(2), 6)),
        ("c", 1, "m2", round(2 / math.sqrt(6), 6)), ("c", 2, "m3", round(1 / math.sqrt(3), 6))]


def test_recommendations_from_several_bands_of_merchants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(products, "BAND_CELLS", 60)  # three of the 20 merchants in a band
    rnd = random.Random(5)
    shops, cards = [f"m{i:02}" for i in range(20)], [f"c{i}" for i in range(30)]
    visits = {c: set(rnd.sample(shops, rnd.randrange(1, 9))) for c in cards}
    accounts = spark.createDataFrame([(c, None, None, None, None, None, i) for i, c in enumerate(cards)], ACCOUNTS_SCHEMA)
    merchants = spark.createDataFrame([(1, "z", m, m, None) for m in shops], MERCHANTS_SCHEMA)
    trades = frame(spark, [(c, m, 0, 1) for c in cards for m in visits[c]])
    guests = {m: {c for c in cards if m in visits[c]} for m in shops}
    expected = set()
    for c in cards:
        score = {m: round(sum(len(guests[m] & guests[n]) / math.sqrt(len(guests[m]) * len(guests[n])) for n in visits[c]), 6)
                 for m in shops if m not in visits[c] and guests[m]}
        best = sorted((-s, m) for m, s in score.items() if s > 0)[:5]
        expected |= {(c, rank, m, -s) for rank, (s, m) in enumerate(best, 1)}
    assert {tuple(r) for r in merchant_recommendations(accounts, merchants, trades).collect()} == expected


def test_a_gap_of_exactly_the_limit_starts_a_new_trip(spark):
    rows = [("a", "m1", 0, 100), ("a", "m2", 29, -30), ("a", "m1", 58.99, None), ("a", "m3", 88.99, 7), ("a", "m3", 88.99, 7),
            ("a", "m1", None, 50), ("b", "m1", 700, None), ("b", "m1", 729, None)]
    found = {(r["account_id"], r["started"]): tuple(r)[2:] for r in shopping_trips(frame(spark, rows)).collect()}
    at = lambda minutes: START + timedelta(minutes=minutes)
    assert found == {("a", at(0)): (at(58.99), 3, 2, 70), ("a", at(88.99)): (at(88.99), 2, 1, 14),
                     ("b", at(700)): (at(729), 2, 1, 0)}


def trips_of(rows, gap=30):
    trips = []
    for card in {r[0] for r in rows}:
        last = None
        for t, m in sorted((t, m) for a, m, t, _ in rows if a == card and t is not None):
            if last is None or t - last >= gap:
                trips.append(set())
            trips[-1].add(m)
            last = t
    return [t for t in trips if len(t) > 1]


def test_baskets_match_a_count_of_all_subsets(spark):
    rows = random_purchases(cards=6)
    trips = trips_of(rows)
    counts = Counter(c for t in trips for n in range(1, len(t) + 1) for c in combinations(sorted(t), n))
    for one_in in (200, 8):
        least = max(2, len(trips) / one_in)
        expected = {c: (n, round(n / len(trips) / math.prod(counts[m,] / len(trips) for m in c), 9))
                    for c, n in counts.items() if len(c) > 1 and n >= least}
        found = merchant_baskets(frame(spark, rows), one_in=one_in).collect()
        assert len(expected) > 3
        assert {tuple(r["merchants"]): (r["n_trips"], round(r["lift"], 9)) for r in found} == expected


def test_sequences_match_brute_force(spark):
    rows = random_purchases()
    days = {}
    for a, m, t in {(a, m, t) for a, m, t, _ in rows if t is not None}:
        at = START + timedelta(minutes=t)
        days.setdefault((a, at.date()), []).append((at, m))
    lists = [[m for _, m in sorted(v)] for v in days.values() if len(v) > 1]
    counts = Counter(s for v in lists for s in {c for n in range(2, len(v) + 1) for c in combinations(v, n)})
    for one_in in (100, 10):
        expected = {s: n for s, n in counts.items() if n >= max(2, len(lists) / one_in)}
        found = merchant_sequences(frame(spark, rows), one_in=one_in).collect()
        assert len(expected) > 5
        assert {tuple(r["merchants"]): r["n_days"] for r in found} == expected


def test_no_purchases_give_no_habits(spark):
    none = frame(spark, [("a", "m1", None, 1)])
    for job in (shopping_trips, merchant_baskets, merchant_sequences):
        assert job(none).count() == 0
