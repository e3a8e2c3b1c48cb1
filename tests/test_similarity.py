"""Nearest students, clusters and the cohort classifier against brute force and held-out data."""

import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from campuscard.operators import clustering, similarity
from campuscard.operators.classifier import classifier_accuracy, cohort_classifier


def random_counts(n_students=150, n_slots=12, seed=3):
    """Made-up sparse visit counts with repeated vectors, so distances tie."""
    rnd = random.Random(seed)
    rows = []
    for s in range(n_students):
        account = f"{100000 + s}"
        template = s % 40 if s >= 110 else s
        local = random.Random(template)
        for slot in range(n_slots):
            v = local.choice([0, 0, 0, 1, 2, 5])
            if v:
                rows.append((account, slot, v))
    rnd.shuffle(rows)
    return rows


def dense(rows):
    ids = sorted({r[0] for r in rows})
    width = max(r[1] for r in rows) + 1
    x = np.zeros((len(ids), width), dtype=np.int64)
    pos = {a: i for i, a in enumerate(ids)}
    for a, i, v in rows:
        x[pos[a], i] = v
    return ids, x


def brute_knn(rows, k):
    ids, x = dense(rows)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    out = {}
    for i, a in enumerate(ids):
        order = sorted((int(d[i, j]), ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[a] = order
    return out


def test_exact_neighbours_match_brute_force_with_many_tiles(spark):
    rows = random_counts()
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    got = similarity.nearest_neighbours(df, k=5, tile_rows=16).collect()
    want = brute_knn(rows, 5)
    by_owner = {}
    for r in got:
        by_owner.setdefault(r["account_id"], []).append((r["rank"], r["dist_sq"], r["neighbour_id"]))
    assert set(by_owner) == set(want)
    for owner, lst in by_owner.items():
        assert [(d, n) for _, d, n in sorted(lst)] == want[owner]
        assert [rank for rank, _, _ in sorted(lst)] == list(range(1, 6))


def test_approximate_neighbours_are_exact_distances_with_high_recall(spark):
    rows = random_counts()
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    got = similarity.approximate_neighbours(df, k=5, tile_rows=32, reach=1).collect()
    ids, x = dense(rows)
    pos = {a: i for i, a in enumerate(ids)}
    want = brute_knn(rows, 5)
    hits = total = 0
    for owner, lst in want.items():
        kth = lst[-1][0]
        mine = [r for r in got if r["account_id"] == owner]
        assert 1 <= len(mine) <= 5
        assert len({r["neighbour_id"] for r in mine}) == len(mine)
        for r in mine:
            assert r["neighbour_id"] != owner
            exact = int(((x[pos[owner]] - x[pos[r["neighbour_id"]]]) ** 2).sum())
            assert r["dist_sq"] == exact
        hits += sum(1 for r in mine if r["dist_sq"] <= kth)
        total += len(lst)
    assert hits / total >= 0.9


@pytest.mark.parametrize("tiles", [50, 100])
def test_approximate_neighbours_keep_their_recall_with_many_tiles(spark, tiles):
    rnd = random.Random(8)
    rows = [(f"{100000 + s}", slot, v) for s in range(400) for slot in range(12) if (v := rnd.choice([0, 0, 0, 1, 2, 5]))]
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    got = similarity.approximate_neighbours(df, k=10, tile_rows=400 // tiles).collect()
    want = brute_knn(rows, 10)
    assert sum(r["dist_sq"] <= want[r["account_id"]][-1][0] for r in got) >= 0.9 * 10 * len(want)


def test_students_with_many_merchants_are_compared_in_little_memory():
    rnd = np.random.default_rng(4)
    slots = [np.sort(rnd.choice(60_000, 100, replace=False)).astype(np.int32) for _ in range(60)]
    counts = [rnd.integers(1, 9, 100) for _ in slots]
    # Ten students around each of the 60 patterns, apart in how often they visit.
    group = pd.DataFrame({"student": np.arange(600), "slots": slots * 10,
                          "counts": [c + rnd.integers(0, 3, 100) for _ in range(10) for c in counts]})
    group["norm_sq"] = [int((c * c).sum()) for c in group["counts"]]
    tracemalloc.start()
    try:
        found = similarity._group_kernel(5)(group)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40_000_000  # all merchants visited would take 28 MB for each copy of the group
    x = np.zeros((600, 60_000), dtype=np.float32)
    for i, (s, c) in enumerate(zip(group["slots"], group["counts"])):
        x[i, s] = c
    dist = np.array(group["norm_sq"])[:, None] + np.array(group["norm_sq"]) - 2 * (x @ x.T).astype(np.int64)
    assert (found["dist_sq"] == dist[found["student"], found["neighbour"]]).all()
    np.fill_diagonal(dist, np.iinfo(np.int64).max)
    assert (found["dist_sq"].to_numpy().reshape(600, 5) == np.sort(dist, axis=1)[:, :5]).all()


def test_students_who_share_neighbours_are_compared_many_at_a_time(spark, monkeypatch):
    rnd = random.Random(5)
    rows = [(f"{100000 + s}", slot, v) for s in range(400) for slot in range(12) if (v := rnd.choice([0, 0, 0, 1, 2, 5]))]
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    groups = spark.sparkContext.accumulator(0)
    kernel_of = similarity._group_kernel

    def counting(k):
        kernel = kernel_of(k)

        def counted(group):
            groups.add(1)
            return kernel(group)
        return counted

    monkeypatch.setattr(similarity, "_group_kernel", counting)
    similarity.approximate_neighbours(df, k=10, tile_rows=80).collect()
    assert 0 < groups.value < 400


def test_assigning_a_batch_of_busy_students_takes_little_memory():
    slots, counts = np.arange(1000, dtype=np.int32), np.ones(1000, dtype=np.int64)
    batch = pd.DataFrame({"account_id": [f"s{i}" for i in range(4000)], "slots": [slots] * 4000, "counts": [counts] * 4000})
    assign = clustering._assigner(np.stack([np.zeros(1000), np.ones(1000)]))
    tracemalloc.start()
    try:
        assigned = [set(part["cluster"]) for part in assign(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set().union(*assigned) == {1}
    assert peak < 50_000_000  # the batch has 4 million counts


def test_kmeans_reaches_a_fixed_point(spark):
    rows = random_counts(n_students=120, seed=11)
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    out = clustering.kmeans_fixed_point(df, k=6).collect()
    ids, x = dense(rows)
    label = {r["account_id"]: r["cluster"] for r in out}
    lab = np.array([label[a] for a in ids])
    assert set(lab) == set(range(6))
    centres = np.stack([x[lab == c].mean(axis=0) for c in range(6)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    assert np.allclose(d[np.arange(len(ids)), lab], best)
    dist = {r["account_id"]: r["dist_sq"] for r in out}
    assert np.allclose([dist[a] for a in ids], best)


def test_cohort_classifier_learns_shopping_patterns_on_held_out_students(spark):
    """Made-up students whose cohort shows in when and where they shop, plus odd rows."""
    from datetime import datetime

    from campuscard.functions.cohorts import COHORTS
    from campuscard.sources.tables import ACCOUNTS_SCHEMA, TRADES_SCHEMA

    rnd = random.Random(5)
    accounts, trades = [], []
    for s in range(600):
        cohort = COHORTS[s % 6]
        degree, gender = cohort[:2], cohort[2:]
        account = f"{200000 + s}"
        accounts.append((account, "x", gender, "1995", "2014", degree, s))
        for _ in range(25):
            if rnd.random() < 0.8:
                hour, zone = 6 + 2 * (s % 6), 30 + 10 * (s % 6)
            else:
                hour, zone = rnd.randint(6, 21), rnd.choice([30, 40, 50, 60, 70, 80])
            trades.append((account, "1000001", zone, datetime(2014, 9, 1 + rnd.randint(0, 20), hour, 5), 500, 1))
    accounts.append(("299999", "x", None, "1995", "2014", "本科", 999))
    trades += [("299999", "1000001", None, None, None, 1), ("399999", "1000002", 0, None, 10, 2)]
    predictions = cohort_classifier(spark.createDataFrame(accounts, ACCOUNTS_SCHEMA),
                                    spark.createDataFrame(trades, TRADES_SCHEMA))
    out = predictions.toPandas()
    held = out[out.held_out]
    assert len(held) > 50
    assert (held.cohort == held.predicted_cohort).mean() >= 0.8
    assert out.account_id.is_unique
    assert "399999" not in set(out.account_id)
    per_cohort = {r["cohort"]: r for r in classifier_accuracy(predictions).collect()}
    assert sum(r["n_held_out"] for r in per_cohort.values()) == len(held)
    for cohort, r in per_cohort.items():
        assert r["n_correct"] == int(((held.cohort == cohort) & (held.predicted_cohort == cohort)).sum())


def test_all_pair_distances_across_tiles_match_brute_force(spark):
    rows = random_counts(n_students=90, seed=21)
    long_counts = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    zero = spark.createDataFrame([("099999", [], [], 0)], "account_id string, slots array<int>, "
                                 "counts array<bigint>, norm_sq bigint")
    vectors = similarity.sparse_vectors(long_counts).unionByName(zero)
    got = {(r["account_a"], r["account_b"]): r["dist_sq"]
           for r in similarity.all_pair_distances(vectors, tile_rows=8).collect()}
    ids, x = dense(rows)
    ids, x = ["099999", *ids], np.vstack([np.zeros((1, x.shape[1]), dtype=np.int64), x])
    want = {(ids[i], ids[j]): int(((x[i] - x[j]) ** 2).sum())
            for i in range(len(ids)) for j in range(len(ids)) if ids[i] < ids[j]}
    assert got == want


def test_exact_neighbours_stay_exact_when_norm_pruning_skips_tiles(spark):
    # Made-up students whose activity grows with their number, so norms spread
    # widely and most tile pairs can be skipped.
    rows = []
    for s in range(200):
        local = random.Random(s)
        for slot in range(8):
            v = local.choice([0, 1, 2]) * (1 + s // 4)
            if v:
                rows.append((f"{300000 + s}", slot, v))
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    got = similarity.nearest_neighbours(df, k=4, tile_rows=10).collect()
    want = brute_knn(rows, 4)
    by_owner = {}
    for r in got:
        by_owner.setdefault(r["account_id"], []).append((r["rank"], r["dist_sq"], r["neighbour_id"]))
    assert {o: [(d, n) for _, d, n in sorted(v)] for o, v in by_owner.items()} == want


@pytest.mark.parametrize("tiles", [1, 2, 3, 4, 10])
def test_exact_neighbours_for_any_number_of_tiles(spark, tiles):
    rows = random_counts(n_students=60, seed=tiles)
    df = spark.createDataFrame(rows, "account_id string, idx int, visits long")
    found = {}
    for r in sorted(similarity.nearest_neighbours(df, k=4, tile_rows=-(-60 // tiles)).collect(), key=lambda r: r["rank"]):
        found.setdefault(r["account_id"], []).append((r["dist_sq"], r["neighbour_id"]))
    assert found == brute_knn(rows, 4)


def test_comparing_long_vectors_takes_less_than_a_plain_pass_over_their_slots():
    rnd = np.random.default_rng(3)
    slots = [np.sort(rnd.choice(30_000, 20_000, replace=False)).astype(np.int32) for _ in range(40)]
    students = pd.DataFrame({"account_id": [f"s{i:02}" for i in range(40)], "slots": slots,
                             "counts": [np.ones(20_000, np.int64)] * 40, "norm_sq": 20_000})
    compare, plain = [], []
    for _ in range(3):
        start = time.perf_counter()
        found = similarity._tile_kernel(1)(students, students)
        compare.append(time.perf_counter() - start)
        start = time.perf_counter()
        assert len({int(slot) for some in slots * 2 for slot in some}) == 30_000
        plain.append(time.perf_counter() - start)
    assert min(compare) < min(plain)
    first = found.iloc[0]
    assert first["dist_sq"] == min(len(np.setxor1d(slots[0], other)) for other in slots[1:])
