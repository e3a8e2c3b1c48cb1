"""Groups of merchants that serve the same students.

Two purchases of one student link their merchants.  A grouping is good when such
links stay inside its groups more often than if students shopped at random; this
quality is the modularity of the merchants' graph.  The graph is summed from
all purchases once, with at most one row per pair of merchants that share a
student.  Communities then grow in rounds of plain joins and sums over it:

* moving: merchants move one by one to the community they fit best.  They are
  dealt to blocks of a few million links each, which work side by side; where
  blocks got in each other's way, only the most gainful one's moves are made;
* merging: every community names the partner that raises the quality most, and
  pairs that name each other become one.

It ends when neither a merge nor a move is left that raises the quality.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuscard.operators.dimensions import distinct_keys
from campuscard.operators.merchants import merchant_index
from campuscard.operators.products import column_products
from campuscard.session import ship_package
from campuscard.sources.sinks import stored

#: Gains below this count as rounding.
LEAST_GAIN = 1e-10
#: Links in a block of merchants, about.
BLOCK_LINKS = 4_000_000


def shared_student_graph(accounts: DataFrame, merchants: DataFrame, trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b, weight) between merchants and the share of purchases of each (merchant_id, share).

    ``weight`` is the chance to draw ``a`` and then ``b`` when one purchase is
    drawn from all and another one from the same student's.  Students with a
    single purchase are left out.
    """
    index = stored(merchant_index(merchants), "merchant-index")
    counts = (trades.groupBy("account_id", "merchant_id").agg(F.count(F.lit(1)).alias("n"))
              .join(distinct_keys(accounts, "account_id"), "account_id", "left_semi").join(index, "merchant_id"))
    students = stored(counts.groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("slot"), "n"))).alias("shops"),
        F.sum("n").alias("total")).where("total > 1"), "students-merchants")
    everything = students.agg(F.sum("total")).first()[0] or 1
    rows = students.select(F.col("shops.slot").alias("slots"), F.col("shops.n").alias("counts"),
                           (1 / (F.col("total") - 1) / everything).alias("factor"))
    visits = (rows.select("factor", F.explode(F.arrays_zip("slots", "counts")).alias("shop"))
              .groupBy(F.col("shop.slots").alias("slot"))
              .agg((F.sum("shop.counts") / everything).alias("share"), F.sum(F.col("shop.counts") * F.col("factor")).alias("same")))
    named = stored(visits.join(index, visits["slot"] == index["idx"]).select("slot", "merchant_id", "share", "same"),
                   "merchant-shares")
    one, other = (named.select(F.col("slot").alias(f"slot_{side}"), F.col("merchant_id").alias(side), "same") for side in "ab")
    # A purchase is not drawn twice, which the product of a merchant with itself includes.
    weight = F.col("weight") - F.when(F.col("slot_a") == F.col("slot_b"), F.col("same")).otherwise(0.0)
    links = (column_products(rows, index.count())
             .select(F.col("slot").alias("slot_a"), F.explode(F.arrays_zip("slots", "counts")).alias("link"))
             .select("slot_a", F.col("link.slots").alias("slot_b"), F.col("link.counts").alias("weight"))
             .join(one, "slot_a").join(other.drop("same"), "slot_b").select("a", "b", weight.alias("weight")))
    return stored(links, "merchant-links"), named.select("merchant_id", "share")


def _between(links: DataFrame, home: DataFrame) -> DataFrame:
    """(a, community, weight): how strongly each merchant is linked with each community, itself left out."""
    to = home.select(F.col("merchant_id").alias("b"), "community")
    return links.where("a <> b").join(to, "b").groupBy("a", "community").agg(F.sum("weight").alias("weight"))


def _sizes(home: DataFrame) -> DataFrame:
    return home.groupBy("community").agg(F.sum("share").alias("size"))


def quality(links: DataFrame, home: DataFrame) -> float:
    """How much more often two purchases of a student meet in one community than two purchases at random."""
    one, other = (home.select(F.col("merchant_id").alias(side), F.col("community").alias(f"home_{side}")) for side in "ab")
    inside = links.join(one, "a").join(other, "b").where("home_a = home_b").agg(F.sum("weight")).first()[0] or 0.0
    return inside - (_sizes(home).agg(F.sum(F.col("size") ** 2)).first()[0] or 0.0)


def _merges(links: DataFrame, home: DataFrame) -> DataFrame:
    """(community, target) of communities that are each other's best partner."""
    sizes = _sizes(home)
    linked = (_between(links, home).withColumnRenamed("community", "target")
              .join(home.select(F.col("merchant_id").alias("a"), "community"), "a").where("community <> target")
              .groupBy("community", "target").agg(F.sum("weight").alias("weight")))
    gain = 2 * (F.col("weight") - F.col("size") * F.col("target_size"))
    pair = F.struct(gain.alias("gain"), F.greatest("community", "target").alias("high"),
                    F.least("community", "target").alias("low"))
    best = (linked.join(sizes, "community")
            .join(sizes.select(F.col("community").alias("target"), F.col("size").alias("target_size")), "target")
            .where(gain > LEAST_GAIN).groupBy("community").agg(F.max(pair).alias("pair")))
    # Both sides of a pair named it when it appears twice.  Gains may differ in the last digit between the sides.
    return (best.groupBy("pair.high", "pair.low").agg(F.count(F.lit(1)).alias("sides")).where("sides = 2")
            .select(F.col("high").alias("community"), F.col("low").alias("target")))


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """(merchant_id, target, gain): where the merchants of one block end up when each in turn moves to its best place.

    ``rows`` has the block's links (a, b, weight) with the community and its
    size on both sides, and ``share`` of ``a``.  Merchants of other blocks stay.
    """
    names = pd.concat([rows["home_a"], rows["home_b"]]).unique().tolist()
    sizes = dict(zip([*rows["home_a"], *rows["home_b"]], [*rows["size_a"], *rows["size_b"]]))
    merchants = rows.drop_duplicates("a").sort_values("a")
    # Every merchant may also found a community of its own; these come after the ones that exist.
    size = np.array([*(sizes[name] for name in names), *[0.0] * len(merchants)])
    number = {name: i for i, name in enumerate(names)}
    others = rows.drop_duplicates("b")
    place = dict(zip(others["b"], others["home_b"].map(number))) | dict(zip(merchants["a"], merchants["home_a"].map(number)))
    index = {name: i for i, name in enumerate(place)}
    home = np.array(list(place.values()))
    start, gains = home.copy(), np.zeros(len(home))
    links = {a: (group["b"].map(index).to_numpy(), group["weight"].to_numpy()) for a, group in rows.groupby("a")}
    moved = True
    while moved:
        moved = False
        for own, (a, share) in enumerate(zip(merchants["a"], merchants["share"])):
            me, (near, weight) = index[a], links[a]
            size[home[me]] -= share
            fit = np.bincount(home[near], weight, len(size)) - share * size
            fit[len(names):][size[len(names):] == 0] = -np.inf
            fit[len(names) + own] = max(fit[len(names) + own], 0.0)
            best = int(np.argmax(fit))
            gain = 2 * (fit[best] - fit[home[me]]) if np.isfinite(fit[home[me]]) else 0.0
            if gain > LEAST_GAIN:
                home[me], moved = best, True
                gains[me] += gain
            size[home[me]] += share
    names += [f"alone:{a}" for a in merchants["a"]]
    me = merchants["a"].map(index).to_numpy()
    found = pd.DataFrame({"merchant_id": merchants["a"].to_numpy(), "target": [names[i] for i in home[me]],
                          "gain": gains[me]})
    return found[home[me] != start[me]]


def _with_targets(home: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """The merchants in their new communities, each named after its smallest merchant."""
    moved = home.join(targets, key, "left").withColumn("community", F.coalesce("target", "community"))
    named = F.min("merchant_id").over(Window.partitionBy("community"))
    return stored(moved.select("merchant_id", "share", named.alias("community")), "merchant-communities")


def _merge_all(links: DataFrame, home: DataFrame) -> DataFrame:
    """Communities merged until no merge raises the quality."""
    while True:
        merges = stored(_merges(links, home), "merchant-merges")
        if merges.isEmpty():
            return home
        home = _with_targets(home, merges, "community")


def _move_all(links: DataFrame, home: DataFrame) -> tuple[DataFrame, bool]:
    """Merchants moved until no move raises the quality, and whether any was moved."""
    moved, now = False, None
    blocks = -(-home.count() ** 2 // BLOCK_LINKS) or 1
    while True:
        placed = home.join(_sizes(home), "community")
        one, other = (placed.select(F.col("merchant_id").alias(side), F.col("community").alias(f"home_{side}"),
                                    F.col("size").alias(f"size_{side}"), "share") for side in "ab")
        rows = (links.where("a <> b").join(one, "a").join(other.drop("share"), "b")
                .withColumn("block", F.pmod(F.xxhash64("a"), F.lit(blocks))))
        moves = stored(rows.groupBy("block").applyInPandas(
            lambda block: settle(block).assign(block=block["block"].iloc[0]),
            "merchant_id string, target string, gain double, block long"), "merchant-moves")
        best = moves.groupBy("block").agg(F.sum("gain").alias("gain")).orderBy(F.desc("gain"), "block").first()
        if best is None:
            return home, moved
        targets = moves.select("merchant_id", "target")
        tried = _with_targets(home, targets, "merchant_id")
        if blocks > 1:
            now = quality(links, home) if now is None else now
            reached = quality(links, tried)
            if reached <= now + LEAST_GAIN:
                tried = _with_targets(home, targets.where(moves["block"] == best["block"]), "merchant_id")
                reached = quality(links, tried)
            now = reached
        home, moved = tried, True


def merchant_communities(accounts: DataFrame, merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """(merchant_id, community): each listed merchant with the smallest merchant id of its community.

    Purchases of unknown cards or merchants do not count, repeated ones count
    each time.  A merchant without counted purchases is alone.
    """
    ship_package(trades.sparkSession)
    links, shares = shared_student_graph(accounts, merchants, trades)
    home = stored(shares.withColumn("community", F.col("merchant_id")), "merchant-communities")
    home, moved = _move_all(links, home)
    while moved:
        home, moved = _move_all(links, _merge_all(links, home))
    return (distinct_keys(merchants, "merchant_id").join(home.select("merchant_id", "community"), "merchant_id", "left")
            .select("merchant_id", F.coalesce("community", "merchant_id").alias("community")))
