"""Exact and near duplicates and repeated passages against brute force."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from campuscard.llm.components import components
from campuscard.llm.exact_dedup import _with_group, drop_exact_duplicates, exact_duplicates
from campuscard.llm.near_duplicates import drop_near_duplicates, near_duplicates
from campuscard.llm.passages import remove_repeats
from tests.llm.made_up import SCHEMA, documents, prose

BLANKS = re.compile(r"[\x20\x09-\x0D]+")


def words(text, lower=False):
    text = text or ""
    if lower:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def expected_groups(docs):
    groups = {}
    for doc_id, text, *_ in docs:
        groups.setdefault(BLANKS.sub(" ", text or ""), []).append(doc_id)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_exact_duplicates_match_brute_force_even_when_hashes_collide(spark):
    docs = documents()
    df = spark.createDataFrame(docs, SCHEMA)
    for fingerprint in (F.md5, lambda text: (F.length(text) % 2).cast("string")):
        found = exact_duplicates(df, fingerprint=fingerprint).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == \
            expected_groups(docs)


def test_one_of_repeated_rows_stays(spark):
    df = spark.createDataFrame(documents()[:3] * 3, SCHEMA)
    kept = drop_exact_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def similar(docs, width, percent):
    sets = {}
    for doc_id, text, *_ in docs:
        w = words(text, lower=True)
        sets[doc_id] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    home = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    home[a] = home[b] = min(home[a], home[b])
    return {i: (len(s), home[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    chain = prose(20, 120).split()
    docs = documents()
    for i in range(8):  # each is similar to the next, the ends are not
        docs.append((100 + (i * 5) % 8, " ".join(chain[i * 6:i * 6 + 70]), "en", "c", ""))
    found = near_duplicates(spark.createDataFrame(docs, SCHEMA), width=4, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == similar(docs, 4, 80)


def test_dropping_near_duplicates_keeps_one_of_each_group_and_all_columns(spark):
    docs = documents()
    df = spark.createDataFrame(docs, SCHEMA)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, (_, home) in similar(docs, 5, 80).items() if i == home}


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(50, i) for i in range(51, 70)] + [(80, 81), (81, 82), (82, 80)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 31), 10), **dict.fromkeys(range(50, 70), 50), 80: 80, 81: 80, 82: 80}


def test_repeated_passages_match_brute_force(spark):
    docs, width = documents(), 12
    starts = Counter(tuple(w[i:i + width]) for _, t, *_ in docs for w in [words(t)] for i in range(len(w) - width + 1))
    expected = {}
    for doc_id, text, *_ in docs:
        w = words(text)
        gone = {j for i in range(len(w) - width + 1) if starts[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[doc_id] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = remove_repeats(spark.createDataFrame(docs, SCHEMA), width).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_repeated_rows_and_ids_keep_a_row_each(spark):
    copied, other, passage = prose(21, 60), prose(22, 70), prose(23, 40)
    docs = [(1, copied), (1, copied), (2, other), (2, f"{other[:9]} {passage}"), (3, f"{passage} end"), (4, None), (4, None)]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), 35).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in found) == sorted(
        [(1, 60, 60)] * 2 + [(2, 70, 0), (2, len(docs[3][1].split()), 40), (3, 41, 40)] + [(4, 0, 0)] * 2)
    rows = spark.createDataFrame([(5, "same words", "en", "a", "")] * 3, SCHEMA)
    assert [r["component_id"] for r in near_duplicates(rows).collect()] == [5, 5, 5]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, near_duplicates, remove_repeats):
        assert operator(none).count() == 0


def test_the_rows_of_a_large_group_are_split_over_tasks(spark):
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
              "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in limits}
    for name, value in limits.items():
        spark.conf.set(name, value)
    try:
        docs = spark.range(0, 8000, 1, 8).select("id", F.md5(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast(
            "string")).alias("even"), F.monotonically_increasing_id().alias("tag"), F.struct("id").alias("row"),
            F.lit("").alias("text_sha256"))
        joined = _with_group(docs, "even")
        assert joined.where("kept").count() == 4001
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
