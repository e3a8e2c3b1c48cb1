"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  ``target / size`` is the number
of copies each of its documents should have on average.  The whole part is
certain: every document is taken that many times.  The fraction is the share of
the source's words that is wanted once more.  It gives each document an
inclusion probability ``p``, higher for shorter documents, because a source of
many small pieces meets its target more exactly.  Documents are ranked by their
random odds ``u / (1 - u)`` divided by the inclusion odds ``p / (1 - p)``.  The
first ones are taken once more until the next would be too much.  Then up to
three documents next to this cut change sides, those that bring the source
nearest to its target.

Where the ranking is cut is found from word sums per source and rank bucket,
so no source, however large, is sorted as a whole.  What remains is a table
with one row per source; documents read their number of copies from it and are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuscard.llm.texts import saved, word_count

BUCKETS = 1 << 14
#: Documents on each side of the cut that may change sides.
NEAR_CUT = 15
#: Words at which a document counts as half short, half long.
MIDDLING = 500
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words for each row of ``sizes`` (source, source_size).

    Sources in code point order, null last, take the weights in turn.  They
    share ``share`` times all words by weight; no target exceeds ``most``
    times its source, and what is cut off is shared again by weight among the
    others.  Filled from the source with the least room per unit of weight,
    the common level of words per weight is the highest one met on the way.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most
    level = (F.sum("source_size").over(everything) * share - spent) / F.sum("weight").over(after)
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select(*sizes.columns,
                    F.least(F.col("source_size") * most, F.col("weight") * F.col("level")).alias("target")))


def _draw(docs: DataFrame, id_col: str, text_col: str, seed: int) -> Column:
    """A number in (0, 1) that depends on the document's id alone (its text, if the id is null)."""
    name = F.coalesce(docs[id_col].cast("string"), F.concat(F.lit("text "), docs[text_col]), F.lit(""))
    return (F.pmod(F.xxhash64(name, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _rank(draw: Column, part: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1)."""
    odds = draw / (1 - draw) * (1 - part) / part
    return F.when(part > 0, odds / (1 + odds))


def _bucket(rank: Column) -> Column:
    return F.floor(rank * BUCKETS)


def _shortness(size: Column) -> Column:
    """Between 0 and 1, higher for shorter documents."""
    return MIDDLING / (MIDDLING + size)


def inclusion(size: Column, part: Column, shortness: Column) -> Column:
    """The chance of a document to be taken once more, when ``part`` of its source's words are wanted.

    ``shortness`` is the source's mean, weighted by words, so that the wanted
    words are met on average; the chance lies between ``part`` squared and 1.
    """
    return part * (1 + (1 - part) * (_shortness(size) - shortness))


def _ranked(draw: Column, size: Column, plan: str = "") -> Column:
    return _rank(draw, inclusion(size, F.col(f"{plan}part"), F.col(f"{plan}shortness")))


def _taken(draw: Column, size: Column, plan: str = "") -> Column:
    """Copies of a document with this draw and size under its source's row of the plan."""
    rank = _ranked(draw, size, plan)
    changed = F.coalesce(F.array_contains(f"{plan}changed", draw), F.lit(False))
    return F.col(f"{plan}whole") + F.when(_before_cut(rank, plan) != changed, 1).otherwise(0)


def _before_cut(rank: Column, plan: str = "") -> Column:
    before = (_bucket(rank) < F.col(f"{plan}cut_bucket")) | (rank <= F.col(f"{plan}cut_rank"))
    return F.coalesce(before, F.lit(False))


def _best_change(docs: Column, missing: Column) -> Column:
    """Draws of the up to three ``docs`` (draw, words) whose words together come nearest to those missing.

    ``words`` are negative for a document that would go.  The array begins
    with three empty entries, so every choice is one of three places in order.
    """
    def choice(x: Column, i: Column, y: Column, j: Column, z: Column, k: Column) -> Column:
        off = F.abs(missing - x["words"] - y["words"] - z["words"])
        changes = sum(F.when(d["draw"].isNull(), 0).otherwise(1) for d in (x, y, z))
        return F.when((i < j) & (j < k), F.struct(off.alias("off"), changes.alias("changes"), F.array(
            x["draw"], y["draw"], z["draw"]).alias("draws")))

    every = F.transform(docs, lambda x, i: F.array_min(F.transform(docs, lambda y, j: F.array_min(
        F.transform(docs, lambda z, k: choice(x, i, y, j, z, k))))))
    return F.array_compact(F.array_min(every)["draws"])


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """One narrow row per document, the only thing the plan is made from."""
    return saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size"),
                             _draw(docs, id_col, text_col, seed).alias("draw")), "mixing-sizes")


def _plan(sized: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row per source: its target, certain copies and where its ranking is cut."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        (F.sum(F.col("size") * _shortness(F.col("size"))) / F.greatest(
                                            F.sum("size"), F.lit(1))).alias("shortness"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = saved(source_targets(sizes, weights).withColumn("whole", F.floor(copies))
                    .withColumn("part", copies - F.floor(copies))
                    .withColumn("goal", F.col("part") * F.col("source_size")), "mixing-targets")

    def with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
        plan = plan.withColumnRenamed("source", "plan_source")
        return rows.join(plan, rows["source"].eqNullSafe(plan["plan_source"])).drop("plan_source")

    ranked = with_source(sized.where("size > 0"), targets.where("part > 0")).withColumn(
        "rank", _ranked(F.col("draw"), F.col("size"))).withColumn("bucket", _bucket(F.col("rank")))
    sums = ranked.groupBy("source", "goal", "bucket").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("bucket")
    cuts = (sums.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
            .where("before <= goal and goal < before + words")
            .select("source", F.col("bucket").alias("cut_bucket"), "before"))

    at_cut = with_source(ranked, cuts).where("bucket = cut_bucket")
    so_far = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    fits = F.col("so_far") <= F.col("goal")
    closed = (at_cut.withColumn("so_far", so_far).groupBy("source", "cut_bucket", "before")
              .agg(F.max(F.when(fits, F.col("rank"))).alias("cut_rank"),
                   F.max(F.when(fits, F.col("so_far"))).alias("used"))
              .withColumn("used", F.coalesce("used", "before")))
    closed = with_source(targets, closed.drop("before"))

    # Rows that repeat an id share its draw and change sides together.
    before = _before_cut(F.col("rank"))
    place = F.row_number().over(Window.partitionBy("source", before).orderBy(F.when(before, -F.col("rank")).otherwise(
        F.col("rank"))))
    near = (with_source(ranked.select("source", "draw", "size", "rank"), closed.select("source", "cut_bucket", "cut_rank", (
                F.col("goal") - F.col("used")).alias("missing")))
            .withColumn("place", place).where(F.col("place") <= NEAR_CUT)
            .groupBy("source", "missing", "draw").agg(F.sum(F.when(before, -F.col("size")).otherwise(
                F.col("size"))).alias("words"))
            .groupBy("source", "missing").agg(F.sort_array(F.collect_list(F.struct("draw", "words"))).alias("docs")))
    empty = F.struct(F.lit(None).cast("double").alias("draw"), F.lit(0).cast("long").alias("words"))
    changes = near.withColumn("docs", F.concat(F.array(empty, empty, empty), "docs")).select(
        "source", _best_change(F.col("docs"), F.col("missing")).alias("changed"))

    def matched(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "right_source")
        return left.join(right, left["source"].eqNullSafe(right["right_source"]), "left").drop("right_source")

    return saved(matched(matched(targets, closed.select("source", "cut_bucket", "cut_rank")), changes), "mixing-plan")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """Per document: its size in words and how many words of it the mix takes.

    Returns ``doc_id, size, source_size, target, copies, taken``; ``taken`` is
    ``copies * size``.  A null source is a source of its own; a null text has
    size 0.  The choice depends on ids and ``seed`` only, so reruns agree;
    rows that repeat an id share its fate.
    """
    sized = _sized(docs, id_col, text_col, source_col, seed)
    plan = _plan(sized, weights).withColumnRenamed("source", "plan_source")
    return (sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"]))
            .withColumn("copies", _taken(F.col("draw"), F.col("size")).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: Sequence[float] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the plan takes it, columns unchanged."""
    plan = _plan(_sized(docs, id_col, text_col, source_col, seed), weights)
    plan = plan.select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"), _draw(docs, id_col, text_col, seed).alias("draw"))
    copies = rows.join(plan, rows["source"].eqNullSafe(plan["plan.source"])).withColumn(
        "copies", _taken(F.col("draw"), F.col("size"), "plan.").cast("int"))
    return (copies.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
