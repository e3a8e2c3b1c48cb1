"""Exact duplicates: group by a 128-bit content hash, keep the smallest id.

Texts are equal when they agree after every run of blanks is replaced by one
space.  Rows meet by the MD5 hash of that form; the smallest id of each group
stays.  Inside every group of two or more, each text is then compared byte by
byte with the text that stays, so two texts that only share a hash are told
apart: their groups are formed again by the text itself.

A hot group never gathers in one task: group sizes and smallest ids combine
map-side and are stored.  Every later step joins many rows with one stored row
per group, and Spark splits such a join where one group has most of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.llm.texts import saved, single_spaced

DECISIONS = ["keep_id", "group_size", "kept", "text_sha256"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fingerprint: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (hash of the single-spaced text); columns of ``docs`` with
    these names are replaced, all others are kept.  A null text counts as
    empty.  Null ids sort last.  Of rows that repeat the smallest id, exactly
    one is kept.  An empty table gives an empty result.
    """
    even = single_spaced(F.col(text_col))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), even.alias("even"),
                       F.monotonically_increasing_id().alias("tag"))
    rows = rows.select("row", "id", "tag", fingerprint(F.col("even")).alias("print"),
                       F.sha2("even", 256).alias("text_sha256"))
    grouped = saved(_with_group(rows, "print"), "exact-duplicates")

    text = single_spaced(F.col(f"row.{text_col}"))
    repeated = grouped.where("group_size > 1")
    stays = repeated.where("kept").select("print", text.alias("kept_text"))
    mixed = saved(repeated.where("not kept").select("print", text.alias("even"))
                  .join(stays, "print").where("even <> kept_text").select("print"),
                  "exact-duplicates-collisions")
    if not mixed.isEmpty():
        apart = grouped.join(mixed, "print", "left_semi").select(
            "row", "id", "tag", text.alias("print"), "text_sha256")
        grouped = grouped.join(mixed, "print", "left_anti").unionByName(_with_group(apart, "print"))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in DECISIONS]
    return grouped.select(*others, *DECISIONS)


def _with_group(rows: DataFrame, key: str) -> DataFrame:
    """Rows with the size of their group by ``key`` and the id of its first row."""
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "tag")).alias("first")
    groups = saved(rows.groupBy(key).agg(first, F.count(F.lit(1)).alias("group_size")), "exact-duplicates-groups")
    return rows.join(groups, key).select(
        "row", "id", "tag", key, "text_sha256", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("tag") == F.col("first.tag")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, columns unchanged."""
    return exact_duplicates(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"),
                                        F.col(text_col).alias("text")),
                            "id", "text").where("kept").select("doc.*")
