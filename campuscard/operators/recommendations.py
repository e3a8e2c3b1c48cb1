"""Merchants a student may like, judged by where students with the same merchants shop.

Two merchants are alike when many students visit both: the cosine of their
columns in the table of students by merchants.  That table is multiplied with
itself and then with the likeness, in bands of merchants that tasks share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuscard.operators.dimensions import distinct_keys
from campuscard.operators.merchants import merchant_index
from campuscard.operators.products import band_columns, column_products, dense_chunks
from campuscard.sources.sinks import stored


def visited_merchants(accounts: DataFrame, index: DataFrame, trades: DataFrame) -> DataFrame:
    """(account_id, slots): every known student with the numbers of the known merchants they visited."""
    pairs = trades.select("account_id", "merchant_id").distinct()
    return (pairs.join(distinct_keys(accounts, "account_id"), "account_id", "left_semi").join(index, "merchant_id")
            .groupBy("account_id").agg(F.sort_array(F.collect_list(F.col("idx").cast("int"))).alias("slots")))


def merchant_likeness(visited: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """(slot, slots, counts): each merchant's likeness to all merchants with a common student, itself included."""
    ones = F.transform("slots", lambda slot: F.lit(1.0))
    both = column_products(visited.select("slots", ones.alias("counts"), F.lit(1.0).alias("factor")), width)
    visitors = visited.select(F.explode("slots").alias("idx")).groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    # One row with a number per merchant.
    every = index.select("idx").join(visitors, "idx", "left").agg(
        F.sort_array(F.collect_list(F.struct("idx", F.coalesce("n", F.lit(0)).alias("n"))))["n"].alias("visitors"))
    share = F.zip_with("slots", "counts", lambda slot, n: n / F.sqrt(F.get("visitors", F.col("slot")) * F.get("visitors", slot)))
    return both.join(F.broadcast(every)).select("slot", "slots", share.alias("counts"))


def _best_unvisited(width: int, k: int):
    """Per band of merchants, which come first, the ``k`` best (account_id, idx, score) of every student that follows."""
    columns = band_columns(width)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        band, likeness = None, None
        for batch in batches:
            for here, rows in batch.groupby("band"):
                if here != band:
                    band, likeness = here, np.zeros((min(columns, width - here * columns), width))
                merchants = rows["account_id"].isna()
                for part, matrix in dense_chunks(rows[merchants], width):
                    likeness[part["slot"].to_numpy(dtype=int) - band * columns] = matrix
                students = rows[~merchants]
                ones = students.assign(counts=[np.ones(len(slots)) for slots in students["slots"]])
                for part, matrix in dense_chunks(ones, width):
                    scores = np.floor(matrix @ likeness.T * 1e6 + 0.5) / 1e6
                    scores[matrix[:, band * columns:(band + 1) * columns] > 0] = 0.0
                    line = np.arange(len(part))
                    for _ in range(min(k, scores.shape[1])):
                        top = scores.argmax(axis=1)  # the first of equal scores
                        score = scores[line, top]
                        scores[line, top] = 0.0
                        found = pd.DataFrame({"account_id": part["account_id"].to_numpy(), "idx": top + band * columns,
                                              "score": score})
                        yield found[score > 0]
    return best


def merchant_recommendations(accounts: DataFrame, merchants: DataFrame, trades: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` merchants with the highest score that each student has not visited yet.

    A merchant's score is the sum of its likeness to the merchants the student
    visited, to six decimals; equal scores go by merchant id, and merchants that
    score 0 are left out.  Students without visits, or who visited every
    merchant like theirs, get no rows.
    """
    index = stored(merchant_index(merchants), "merchant-index")
    width = index.count()
    visited = stored(visited_merchants(accounts, index, trades), "visited-merchants")
    likeness = stored(merchant_likeness(visited, index, width), "merchant-likeness")
    columns = band_columns(width)
    bands = F.explode(F.sequence(F.lit(0), F.lit(max(width - 1, 0) // columns)))
    rows = (likeness.select(F.floor(F.col("slot") / columns).cast("int").alias("band"), F.lit(None).cast("string").alias("account_id"),
                            "slot", "slots", "counts")
            .unionByName(visited.select(bands.alias("band"), "account_id", "slots"), allowMissingColumns=True))
    scores = (rows.repartition("band").sortWithinPartitions("band", F.col("account_id").asc_nulls_first())
              .mapInPandas(_best_unvisited(width, k), "account_id string, idx long, score double"))
    rank = F.row_number().over(Window.partitionBy("account_id").orderBy(F.desc("score"), "idx"))
    return (scores.withColumn("rank", rank).where(F.col("rank") <= k).join(index, "idx")
            .select("account_id", "rank", "merchant_id", "score"))
