"""Spending per student for publication, with personal traits blurred into groups.

Students are cut into groups of at least ``k`` along one trait at a time, and
each row shows only the range of traits in its group.  A group is cut for as
long as some trait leaves at least ``k`` students on either side.

Students with equal traits always stay together, so the work is on distinct
trait combinations with their number of students, however common one is.
Large parts are cut by Spark in rounds; a part of at most ``most``
combinations is finished inside one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.operators.ordering import with_position
from campuscard.session import ship_package
from campuscard.sources.sinks import stored

TRAITS = ("gender", "degree", "attr3", "attr4")


def _sortable(trait: str) -> Column:
    """Text whose order puts null before all other values."""
    return F.coalesce(F.concat(F.lit("="), trait), F.lit(""))


def _readable(value: Column) -> Column:
    return F.when(value != "", F.regexp_replace(value, "^=", ""))


def students_with_spend(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """``traits, n_purchases, amount`` of every student; traits come from the student's last registration."""
    last = F.max(F.struct("src_order", F.array(*map(_sortable, TRAITS)).alias("traits")))
    spend = trades.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("amount"))
    return (accounts.groupBy("account_id").agg(last["traits"].alias("traits")).join(spend, "account_id", "left")
            .select("traits", F.coalesce("n_purchases", F.lit(0)).cast("long").alias("n_purchases"),
                    F.coalesce("amount", F.lit(0)).cast("long").alias("amount")))


def cut_once(parts: DataFrame, k: int, most: int, turn: int) -> DataFrame | None:
    """``parts`` (part, traits, n) with each part of more than ``most`` rows cut in two; None if there is none.

    The cut goes next to a trait of a row drawn at random, wherever it leaves
    the most even number of rows.  A part whose drawn row gives no
    cut stays whole until the next turn draws another.
    """
    drawn = F.min_by("traits", F.xxhash64("traits", F.lit(turn))).alias("drawn")
    large = stored(parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("students"), drawn)
                   .where(F.col("rows") > most), "release-parts")
    if large.isEmpty():
        return None
    above = {(i, equal): (F.col("traits")[i] > F.col("drawn")[i]) | (F.lit(equal) & (F.col("traits")[i] == F.col("drawn")[i]))
             for i in range(len(TRAITS)) for equal in (False, True)}
    counts = parts.join(large, "part").groupBy("part", "rows", "students", "drawn").agg(*[
        F.struct(F.count_if(cut).alias("rows"), F.coalesce(F.sum(F.when(cut, F.col("n"))), F.lit(0)).alias("students"))
        .alias(f"{i}{equal}") for (i, equal), cut in above.items()])
    options = F.array(*[
        F.struct(F.least(F.col(f"{i}{equal}.rows"), F.col("rows") - F.col(f"{i}{equal}.rows")).alias("even"),
                 F.least(F.col(f"{i}{equal}.students"), F.col("students") - F.col(f"{i}{equal}.students")).alias("fewest"),
                 F.lit(i).alias("trait"), F.lit(equal).alias("equal")) for i, equal in above])
    cuts = stored(counts.select("part", "drawn", F.array_max(F.filter(options, lambda o: o["fewest"] >= k)).alias("cut"))
                  .where("cut is not null").select("part", F.get("drawn", F.col("cut.trait")).alias("value"), "cut"),
                  "release-cuts")
    own = F.get("traits", F.col("cut.trait"))
    upper = (own > F.col("value")) | (F.col("cut.equal") & (own == F.col("value")))
    side = F.when(F.col("cut").isNull(), "").when(upper, "1").otherwise("0")
    return parts.join(cuts, "part", "left").select(F.concat("part", side).alias("part"), "traits", "n")


def finest_groups(traits: np.ndarray, n: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Row numbers of each group; ``traits`` has one row per combination, ``n`` its number of students."""
    codes = np.stack([np.unique(column, return_inverse=True)[1] for column in traits.T], axis=1)
    waiting = [np.arange(len(n))] if n.sum() >= k else []
    while waiting:
        rows = waiting.pop()
        best = (0, None)
        for column in codes[rows].T:
            order = np.argsort(column, kind="stable")
            below = np.cumsum(n[rows][order])
            fewest = np.minimum(below, below[-1] - below)[:-1]
            fewest[column[order][1:] == column[order][:-1]] = 0
            if len(fewest) and fewest.max() >= max(k, best[0] + 1):
                at = int(fewest.argmax()) + 1
                best = (fewest.max(), (rows[order[:at]], rows[order[at:]]))
        if best[1]:
            waiting.extend(best[1])
        else:
            yield rows


def trait_groups(combinations: DataFrame, k: int, most: int) -> DataFrame:
    """``group_id, low, high, members`` of groups of trait combinations (traits, n).

    ``members`` is short: a group that cannot be cut has fewer than ``k``
    students on either side of the main value of each trait.  That
    also bounds ``most`` from below, so that every larger part can be cut.
    """
    ship_package(combinations.sparkSession)
    most = max(most, 2 * len(TRAITS) * k)
    parts, turn = stored(combinations.select(F.lit("").alias("part"), "traits", "n"), "release-rows"), 0
    while (cut := cut_once(parts, k, most, turn)) is not None:
        parts, turn = stored(cut, "release-rows"), turn + 1

    def finish(part: pd.DataFrame) -> pd.DataFrame:
        traits = np.array([list(t) for t in part["traits"]], dtype=object)
        groups = [traits[rows] for rows in finest_groups(traits, part["n"].to_numpy(), k)]
        return pd.DataFrame({"low": [list(g.min(axis=0)) for g in groups], "high": [list(g.max(axis=0)) for g in groups],
                             "members": [[list(row) for row in g] for g in groups]}, dtype=object)

    groups = parts.groupBy("part").applyInPandas(
        finish, "low array<string>, high array<string>, members array<array<string>>")
    return with_position(groups, ["low", "high"], "group_id")


def anonymous_release(accounts: DataFrame, trades: DataFrame, k: int = 5, most: int = 10_000) -> DataFrame:
    """One row per student: the group, the range of each trait in it, and the student's purchases and spend.

    ``gender_from`` and ``gender_to`` are the smallest and largest gender of
    the group by code point, null first, and so on for the other traits.  With
    fewer than ``k`` students there are no rows.  Rows are sorted by what they
    show, so that their order tells nothing about the account file.
    """
    students = stored(students_with_spend(accounts, trades), "release-students")
    groups = trait_groups(students.groupBy("traits").agg(F.count(F.lit(1)).alias("n")), k, most)
    ranges = [_readable(F.col(end)[i]).alias(f"{trait}_{name}")
              for i, trait in enumerate(TRAITS) for end, name in (("low", "from"), ("high", "to"))]
    members = stored(groups.select("group_id", *ranges, F.explode("members").alias("traits")), "release-groups")
    return (students.join(members, "traits").select(*members.columns[:-1], "n_purchases", "amount")
            .orderBy("group_id", "n_purchases", "amount"))
