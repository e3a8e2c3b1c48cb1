"""Mixing and packing: word budgets, exact pieces and full sequences."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from campuscard.llm.mixing import mix_documents, mixing_plan, source_targets
from campuscard.llm.packing import pack_documents, packing_plan
from tests.llm.made_up import SCHEMA, documents, prose


def test_targets_stop_at_twice_the_source_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 40)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # a takes 20 and the last 80; b and c share the other 275 by 2 to 1.
    assert found == pytest.approx({"a": 20, "b": 275 * 2 / 3, "c": 275 / 3, None: 80})


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = [(i, prose(i, 20 + i % 50), "en", f"s{i % 4}", "") for i in range(400)] + documents()[6:9]
    df = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(docs)], SCHEMA)
    plan = mixing_plan(df).toPandas()
    assert plan.equals(mixing_plan(df).toPandas())
    assert (plan["taken"] <= 2 * plan["size"]).all()
    plan["source"] = plan["doc_id"].map({i: row[3] or "" for i, row in enumerate(docs)})
    for _, rows in plan[plan["source_size"] > 0].groupby("source"):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 0.01 * rows["target"].iloc[0]
    mixed = mix_documents(df)
    assert mixed.columns == df.columns
    assert mixed.count() == plan["copies"].sum()


def test_packing_fills_sequences():
    counts = {1000: 5, 600: 5, 400: 5, 24: 10, 2048: 3, 7: 1}
    plan = packing_plan(counts, 2048)
    filled = {}
    for row in plan.itertuples():
        for i in range(row.times):
            filled.setdefault(row.sequence + i, []).append((row.offset, row.length))
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(filled) == -(-sum(n * c for n, c in counts.items()) // 2048)


def test_pieces_hold_the_tokenizer_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = documents() + [(50, "Don't STOP, it's 3.5% <|endoftext|> naïve İstanbul ΣΑΣ 漢字 x\x00y", "en", "a", "")]
    expected = set()
    for doc_id, text, *_ in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            part = np.array(ids[start:start + 64], dtype="<u4")
            expected.add((doc_id, start // 64, start, len(part), zlib.crc32(part.tobytes())))
    found = pack_documents(spark.createDataFrame(docs, SCHEMA), capacity=64).toPandas()
    assert set(found.iloc[:, :5].itertuples(index=False, name=None)) == expected
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert (pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
        assert pieces["length"].sum() <= 64
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_are_drawn_with_the_stated_chances(spark):
    # Many sources alike; half of each is wanted once more, and a few documents hold many of its words.
    sizes = [5, 40, 300, 2000] * 10 + [10] * 20
    docs = spark.range(200).select(F.col("id").cast("string").alias("source")).crossJoin(
        spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "place int, n int"))
    docs = docs.select(F.concat_ws("-", "source", "place").alias("doc_id"), F.expr("repeat('w ', n)").alias("text"), "source")
    plan = mixing_plan(docs, weights=[1]).toPandas()
    plan["source"] = plan["doc_id"].str.partition("-")[0]
    assert np.allclose(plan["target"], 1.5 * sum(sizes))
    assert (plan.groupby("source")["taken"].sum() - 1.5 * sum(sizes)).abs().max() <= 0.02 * 1.5 * sum(sizes)
    short = sum(n * 500 / (500 + n) for n in sizes) / sum(sizes)
    for n, copies in plan.groupby("size")["copies"]:
        stated = 0.5 * (1 + 0.5 * (500 / (500 + n) - short))
        assert abs(copies.mean() - 1 - stated) < 0.06, (n, copies.mean() - 1, stated)


def test_mixing_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing_plan(none).count() == mix_documents(none).count() == 0
    rows = [(1, "one two three", "en", "a", "")] * 4 + [(2, "long " * 300_000, "en", "b", ""), (None, None, None, None, None)]
    plan = mixing_plan(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(plan) == 6 and set(plan["size"]) == {3, 300_000, 0}
    assert plan[plan["doc_id"] == 1]["copies"].nunique() == 1
