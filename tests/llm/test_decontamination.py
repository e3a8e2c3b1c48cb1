"""Benchmark passages in texts against a brute-force search."""

import re

import pytest

from campuscard.llm.decontamination import benchmark_hits, decontaminate
from tests.llm.made_up import SCHEMA, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(docs, items, width):
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text))
        size = min(width, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item) if item is not None else "")
    found = {}
    for doc_id, text, *_ in docs:
        w, hit, names = WORD.findall(lower(text)), set(), set()
        for size in range(1, width + 1):
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(w[i:i + size])]
        found[doc_id] = (len(w), len(hit), sorted(names))
    return found


def made_up():
    """Texts with a passage of 12 words in other case and punctuation, short items, and clean ones."""
    passage = prose(50, 12)
    docs = documents() + [
        (100, f"{prose(51)} {passage.upper().replace(' ', ' -- ')}. {prose(52)}", "en", "a", "x"),
        (101, f"{passage}; {prose(53)}", "en", "a", "x"), (102, " ".join(passage.split()[:9]), "en", "a", "x"),
        (103, "Ünder the brídge", "en", None, None), (104, f"É{passage}", "en", "b", "x"), (105, passage, "en", "b", "")]
    items = [(1, passage), (1, passage), (2, "the brídge"), (3, None), (4, ""), (5, " ".join(docs[0][1].split()[20:45])),
             (None, prose(53)), (10, passage + " " + prose(54))]
    return docs, items


@pytest.mark.parametrize("most", [500_000, 15])
def test_hits_match_brute_force_with_the_benchmark_whole_or_in_parts(spark, most):
    docs, items = made_up()
    found = benchmark_hits(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"),
                           most=most)
    assert found.columns == ["doc_id", "lang", "source", "score", "n_words", "n_hit", "hits", "items"]
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == expected(docs, items, 10)


def test_documents_or_passages_go(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = [(1, f"Before. {passage.title()}! After é {passage}", "x"), (2, "nothing of it", "y"), (2, "nothing of it", "y"),
            (3, None, None), (4, passage, "z")]
    df = spark.createDataFrame(docs, "doc_id long, text string, hits string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert sorted(map(tuple, decontaminate(df, items).collect()), key=str) == [docs[1], docs[1], docs[3]]
    cut = decontaminate(df, items, remove="passages")
    assert cut.columns == df.columns
    assert sorted(map(tuple, cut.collect()), key=str) == [
        (1, "Before. ! After é ", "x"), docs[1], docs[1], docs[3], (4, "", "z")]


def test_empty_tables(spark):
    docs, items = made_up()
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_hits(none, benchmark).count() == 0
    assert decontaminate(some, benchmark.limit(0)).count() == len(docs)
