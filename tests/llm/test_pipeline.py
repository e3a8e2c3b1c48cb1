"""The whole pipeline on made-up documents: planted copies and insults go, clean texts stay and are packed whole."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import prose

INSULTS = ["numbskull", "blockhead", "dimwit"]  # made up for the test


@pytest.fixture()
def folder(spark, tmp_path):
    texts = [prose(i, 120) for i in range(300)]
    texts += [f"{prose(1000 + i, 40)} {INSULTS[i % 3]} {prose(2000 + i, 40)}" for i in range(100)]
    texts += [texts[0].replace(" ", "  ")] * 30 + [f"{texts[1]} more", None, "", "w" * 100_000]
    docs = spark.createDataFrame([(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, int(300 <= i < 400)) for i in range(400)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, folder):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).cache()
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept["toxicity"] == {*range(300), *range(400, 434)}
    assert kept["exact_dedup"] == {*range(300), 430, 431, 433}
    assert kept["near_dedup"] == kept["exact_dedup"] - {430}
    pieces = corpus_pipeline.run(spark, folder)
    ids = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert ids <= kept["near_dedup"] and len(ids) > 200
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_an_empty_collection_passes(spark, folder, tmp_path):
    import corpus_pipeline

    empty = tmp_path / "empty"
    for table in ("documents", "labels"):
        spark.read.parquet(os.path.join(folder, f"{table}.parquet")).limit(0).write.parquet(str(empty / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
