"""Merchant communities on made-up students who shop in one of two groups of merchants."""

import random
from itertools import combinations, permutations, product

import pytest

from campuscard.operators import communities, products
from campuscard.operators.communities import merchant_communities
from campuscard.sources.tables import ACCOUNTS_SCHEMA, MERCHANTS_SCHEMA, TRADES_SCHEMA


def tables(spark, purchases, students, merchants):
    return (spark.createDataFrame([(a, None, None, None, None, None, 1) for a in students], ACCOUNTS_SCHEMA),
            spark.createDataFrame([(1, "z", m, m, None) for m in merchants], MERCHANTS_SCHEMA),
            spark.createDataFrame([(a, m, 1, None, 5, 1) for a, m in purchases], TRADES_SCHEMA))


def test_two_planted_groups_are_found_and_idle_merchants_stay_alone(spark):
    rnd = random.Random(2)
    purchases = []
    for i in range(60):
        group = "abcd" if i % 2 else "wxyz"
        purchases += [(f"s{i}", rnd.choice(group)) for _ in range(8)] + [(f"s{i}", rnd.choice("abcdwxyz"))]
    purchases += [("unknown", "a"), ("unknown", "z"), ("s1", "elsewhere"), ("single", "quiet")]
    found = merchant_communities(*tables(spark, purchases, [*(f"s{i}" for i in range(60)), "s1", "single"],
                                         [*"abcdwxyz", "a", "quiet", "idle"]))
    assert {r["merchant_id"]: r["community"] for r in found.collect()} == {
        **dict.fromkeys("abcd", "a"), **dict.fromkeys("wxyz", "w"), "quiet": "quiet", "idle": "idle"}


def grouping_quality(purchases, home):
    students = {}
    for a, m in purchases:
        students.setdefault(a, []).append(home[m])
    students = {a: v for a, v in students.items() if len(v) > 1}
    total = sum(map(len, students.values()))
    inside = sum((v.count(h) - 1) / (len(v) - 1) for v in students.values() for h in v) / total
    everywhere = [h for v in students.values() for h in v]
    return inside - sum((everywhere.count(h) / total) ** 2 for h in set(everywhere))


@pytest.mark.parametrize("block_links", [communities.BLOCK_LINKS, 20])
def test_no_merge_and_no_move_makes_the_grouping_better(spark, monkeypatch, block_links):
    monkeypatch.setattr(communities, "BLOCK_LINKS", block_links)
    rnd = random.Random(9)
    shops = "abcdefghij"
    purchases = [(f"s{i % 40}", rnd.choice(shops[i % 3:i % 7 + 4])) for i in range(400)]
    home = {r["merchant_id"]: r["community"] for r in merchant_communities(
        *tables(spark, purchases, {a for a, _ in purchases}, shops)).collect()}
    reached = grouping_quality(purchases, home)
    for one, other in combinations(set(home.values()), 2):
        assert grouping_quality(purchases, {m: one if h == other else h for m, h in home.items()}) <= reached + 1e-9
    for merchant in shops:
        for community in {*home.values(), "new"}:
            assert grouping_quality(purchases, home | {merchant: community}) <= reached + 1e-9


def test_links_from_several_bands_of_merchants_match_all_pairs_of_purchases(spark, monkeypatch):
    monkeypatch.setattr(products, "BAND_CELLS", 36)  # three of the 12 merchants in a band
    rnd = random.Random(4)
    shops = "abcdefghijkl"
    purchases = [(f"s{i % 15}", rnd.choice(shops[i % 5:i % 5 + 6])) for i in range(90)] + [("single", "a")]
    accounts, merchants, trades = tables(spark, [*purchases, (None, "a"), ("s1", None), ("unknown", "b")],
                                         [*{a for a, _ in purchases}, "s1", None], [*shops, "a", None])
    links, shares = communities.shared_student_graph(accounts, merchants, trades)
    students = {}
    for a, m in purchases[:-1]:
        students.setdefault(a, []).append(m)
    weights = dict.fromkeys(product(shops, shops), 0.0)
    for bought in students.values():
        for pair in permutations(bought, 2):
            weights[pair] += 1 / (len(bought) - 1) / 90
    found = {(r["a"], r["b"]): r["weight"] for r in links.collect()}
    assert len(found) == links.count()
    assert {pair: found.get(pair, 0.0) for pair in weights} == pytest.approx(weights, abs=1e-12)
    assert {r["merchant_id"]: r["share"] for r in shares.collect()} == pytest.approx(
        {m: sum(n == m for _, n in purchases[:-1]) / 90 for m in {m for _, m in purchases[:-1]}})


def test_no_purchases(spark):
    assert [tuple(r) for r in merchant_communities(*tables(spark, [], ["s"], ["m"])).collect()] == [("m", "m")]
