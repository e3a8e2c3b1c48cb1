"""Prepare a document collection for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on everything the stage
before it kept and returns what it keeps; the last returns the packed pieces.
``folder`` holds the side tables, such as the toxicity labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuscard.llm import exact_dedup, jobs, mixing, near_duplicates, packing, toxicity
from campuscard.llm.texts import discard, saved


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose restored text does not score as toxic."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, jobs.read(spark, folder, "labels")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar five-word n-grams."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, each with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage in turn to the documents in ``folder``."""
    docs, before = jobs.read(spark, folder, "documents"), None
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
        if before is not None:
            discard(before)
        before = docs
    return docs
