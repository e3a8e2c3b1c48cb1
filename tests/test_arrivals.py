"""Repeats, alerts and card counts stay right while made-up purchases arrive late, twice and across restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from types import SimpleNamespace

import pandas as pd

from campuscard.sources.tables import TRADES_SCHEMA
from campuscard.streaming import bursts, card_counts, deliveries, incremental
from campuscard.streaming import jobs as stream_jobs
from test_streaming import run_in_two_parts

NOON = datetime(2014, 9, 1, 12, 0)


def test_repeats_are_dropped_even_after_a_restart(spark, tmp_path):
    at = lambda minutes: NOON + timedelta(minutes=minutes)
    rows = [(f"c{i % 3}", "m1", [35, None][i % 2], at(i), [5, None][i % 2], 1) for i in range(24)]
    late = [("c9", "m1", 35, at(-9000), 5, 3), ("c0", "m1", 35, None, 5, 1)]
    again = [(*r[:5], 2) for r in rows[:15]] + late * 2
    out = run_in_two_parts(tmp_path, rows[:24] + again[:5] + again[5:], lambda src, work: stream_jobs.streaming_trade_dedup(
        spark, src, work, max_files_per_trigger=1))
    found = Counter(tuple(r)[:5] for r in out.collect())
    assert found == Counter({**dict.fromkeys((r[:5] for r in rows), 1), late[0][:5]: 1, late[1][:5]: 2})


def bursts_of(rows):
    found = set()
    for card in {r[0] for r in rows}:
        runs = []
        for t, m in sorted({(r[3], r[1]) for r in rows if r[0] == card and r[3]}):
            if not runs or t - runs[-1][-1][0] >= timedelta(minutes=10):
                runs.append([])
            runs[-1].append((t, m))
        found |= {(card, r[0][0], r[4][0], r[-1][0], len(r), len({m for _, m in r})) for r in runs if len(r) >= 5}
    return found


def test_alerts_follow_late_purchases_that_lengthen_and_join_bursts(spark, tmp_path):
    rnd = random.Random(11)
    rows = [(f"c{i % 2}", f"m{rnd.randrange(3)}", 35, NOON + timedelta(seconds=rnd.randrange(80_000)), 5, 1) for i in range(300)]
    # One burst of twelve purchases over midnight; its middle arrives last and joins two alerts.
    burst = [("c7", "m1", 35, NOON.replace(hour=23, minute=20) + timedelta(minutes=6 * i), 5, 1) for i in range(12)]
    rows = burst[:5] + burst[7:] + rows + rows[:30] + burst[5:7] + [("c7", "m1", 35, None, 5, 1)]
    out = run_in_two_parts(tmp_path, rows, lambda src, work: bursts.misuse_alerts(
        stream_jobs.read_trade_stream(spark, src, max_files_per_trigger=5), work))
    found = [tuple(r) for r in out.collect()]
    assert len(found) == len(set(found)) and set(found) == bursts_of(rows)
    assert ("c7", burst[0][3], burst[4][3], burst[11][3], 12, 1) in found


def test_a_term_of_purchases_takes_few_calls_for_state():
    calls = []

    class State:
        """Stands in for the stored state of a new card."""

        def __getattr__(self, name):
            return lambda *values: calls.append(name)

    tracker = bursts.BurstTracker(600_000_000, 2)
    tracker.init(SimpleNamespace(getMapState=lambda *schema: State()))
    times = [datetime(2014, 9, 1, 12) + timedelta(days=day, minutes=minute) for day in range(140) for minute in (0, 5)]
    found = list(tracker.handleInputRows(("c",), iter([pd.DataFrame({"ts": times, "merchant_id": "m"})]), None))
    assert len(found[0]) == 140
    assert len(calls) < 20


def test_purchases_exactly_ten_minutes_apart_are_two_bursts():
    minute = 60_000_000
    purchases = [(i * minute, "m") for i in (0, 1, 2, 12, 13, 14)]
    assert set(bursts.bursts(purchases, 10 * minute, 3)) == {0, 12 * minute}
    assert set(bursts.bursts(purchases, 10 * minute + 1, 3)) == {0}


def test_card_counts_come_from_stored_summaries_and_batches_count_once(spark, tmp_path):
    rnd = random.Random(4)
    rows = [(f"c{rnd.randrange(3000)}", f"m{i % 3}", 35, NOON + timedelta(hours=i % 14), 5, 1 + i % 2) for i in range(9000)]
    trades = spark.createDataFrame([*rows, ("c1", "m7", 35, None, 5, 1)], TRADES_SCHEMA)
    root = str(tmp_path / "sketches")
    for batch in (1, 2, 2, 3):
        card_counts.add_batch(trades, root, batch)
    found = {(r["merchant_id"], r["hour"]): r["n_cards"] for r in card_counts.card_counts(spark, root).collect()}
    exact = {}
    for card, shop, _, ts, *_ in rows:
        if 1 <= ts.hour <= 22:
            for key in ((shop, ts.hour), (shop, None), (None, ts.hour), (None, None)):
                exact.setdefault(key, set()).add(card)
    assert set(found) == set(exact)
    assert all(abs(found[key] - len(cards)) <= 0.05 * len(cards) + 1 for key, cards in exact.items())
    assert card_counts.card_counts(spark, str(tmp_path / "none")).count() == 0


def test_a_batch_without_counted_purchases_is_merged_once(spark, tmp_path):
    trades = spark.createDataFrame([("c", "m", 35, NOON, 5, 1), ("c", "m", -1, NOON, 5, 2)], TRADES_SCHEMA)
    root = str(tmp_path / "totals")
    for _ in range(2):
        assert [tuple(r) for r in incremental.incremental_batch_revenue(spark, trades, root).collect()] == [(12, 5)]
    assert sorted(p.name for p in (tmp_path / "totals").iterdir()) == ["load=1", "load=2"]


def test_a_corrected_batch_replaces_the_faulty_one_and_no_other(spark, tmp_path):
    def trades(*rows):
        return spark.createDataFrame([("c", m, 35, NOON, amount, 9) for m, amount in rows], TRADES_SCHEMA)

    root = str(tmp_path)
    deliveries.deliver_batch(trades(("m1", 5), ("wrong", 5)), root, 1)
    deliveries.deliver_batch(trades(("m1", 7), ("m2", None)), root, 2)
    other = {p.name for p in (tmp_path / "purchases" / "load=2").iterdir()}
    for _ in range(2):
        deliveries.deliver_batch(trades(("m1", 5), ("m1", -2)), root, 1)
        assert sorted(map(tuple, deliveries.merchant_totals(spark, root).collect())) == [
            (1, "m1", 2, 3), (2, "m1", 1, 7), (2, "m2", 1, 0)]
    assert {p.name for p in (tmp_path / "purchases" / "load=2").iterdir()} == other
    deliveries.deliver_batch(trades().limit(0), root, 1)
    assert {r["batch"] for r in deliveries.merchant_totals(spark, root).collect()} == {2}
