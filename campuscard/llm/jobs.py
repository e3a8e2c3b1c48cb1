"""One job per operator over a folder of tables (``<table>.parquet``).

Each takes ``(spark, folder)``, runs its operator over the whole table and
returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuscard.llm import (
    decontamination,
    exact_dedup,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    passages,
    personal_data,
    toxicity,
)
from campuscard.llm.texts import saved
from campuscard.session import join_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{table}.parquet"))


def exact_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the equal document that stays, the group's size and the text's hash."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).select("doc_id", *exact_dedup.DECISIONS[:3], "text_sha256")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words a mix with weighted sources takes."""
    return mixing.mixing_plan(read(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the smallest id it is linked with by similar 4-word n-grams."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), width=4, percent=85)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Trained on the spelling of all ``docs`` and on labels outside the held-out fifth."""
    return toxicity.train(docs.select("text"), toxicity.training_rows(docs, labels))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely its text is toxic, whether obfuscated or not."""
    docs = read(spark, folder, "documents")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    rows = docs.select("doc_id", (toxicity.fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    return toxicity.score_texts(rows, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, folder: str, most_labels: int = 5_000) -> DataFrame:
    """Per document: its language, learned from documents outside the held-out fourth.

    Each language has at most about ``most_labels`` of them, however rare it is in a large table.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", toxicity.fold(F.col("doc_id"), 4) == 2)
    usable = docs.where("lang is not null and not held_out")
    sizes = saved(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "language-sizes")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("size") < most_labels * 1_000_000
    sample = usable.join(sizes, "lang").where(drawn).drop("size")
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), language.train(sample))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth vector."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words removed because 35 in a row occur elsewhere, and the hash of the rest."""
    return passages.remove_repeats(read(spark, folder, "documents")).drop("kept_text")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its text holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(read(spark, folder, "documents"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in ten-word windows of the benchmark, and a hash of the items held."""
    found = decontamination.benchmark_hits(read(spark, folder, "documents").select("doc_id", "text"),
                                           read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
