"""The trie of conversation openings against brute force over all prefixes."""

import hashlib
import random

import pytest

from campuscard.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def conversations():
    """Made-up chats: shared openings, copies, one inside another, null roles and texts, texts that differ by role."""
    rnd = random.Random(4)
    chats = {i: [("user", f"é{rnd.randrange(2)}"), *(("assistant", "ab"[rnd.randrange(2)] * rnd.randrange(3))
                                                     for _ in range(rnd.randrange(7)))] for i in range(120)}
    chats |= {i: [("user", "hello"), ("assistant", "hi"), ("user", "bye")] for i in range(200, 260)}
    chats |= {300: [("user", "hello")], 301: [(None, None)], 302: [("", "")], 303: [("us", "erhello")], 9: []}
    return chats


def rows_of(chats):
    rows = [(conv, turn or None, role, text, "other") for conv, turns in chats.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def expected(chats):
    members = {}
    for conv, turns in chats.items():
        turns = [(role or "", text or "") for role, text in turns]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv, len(turns)))
    found = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and m != n for m in below)]
        ends = ",".join(str(c) for c, size in sorted(convs) if size == len(node))
        found[min(convs)[0], len(node)] = (
            min(members[node[:-1]])[0] if node else None, len(convs), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest())
    return found


def result(df):
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                         r["saved_bytes"], r["ends_sha256"]) for r in df.collect()}


@pytest.mark.parametrize("most", [1, 12, 1000])
def test_nodes_match_brute_force_whether_containers_burst_or_not(spark, most):
    chats = conversations()
    turns = spark.createDataFrame(rows_of(chats), SCHEMA)
    names = spark.createDataFrame([(c, "x") for c in chats], "conv_id long, role string")
    found = prefix_trie(turns, names, most=most)
    assert found.count() == len(expected(chats))
    assert result(found) == expected(chats)


def test_equal_turn_numbers_and_repeated_rows_have_one_order(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "b", ""), (1, 0, "user", "a", ""), (None, 0, "user", "a", "")]
    rows += [(2, *row[1:]) for row in reversed(rows[:3])]
    found = result(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert {depth: node[1] for (_, depth), node in found.items()} == {0: 2, 1: 2, 2: 2, 3: 2}


def test_empty_table_and_very_long_text(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    long = [(i, 0, "user", "word " * 400_000, "") for i in (1, 2)]
    assert result(prefix_trie(spark.createDataFrame(long, SCHEMA)))[1, 1][4] == 2_000_000
    only = prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(5,)], "conv_id long"))
    assert result(only) == {(5, 0): (None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())}
