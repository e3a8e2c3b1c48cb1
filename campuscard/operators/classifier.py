"""Predicting a student's cohort from their shopping.

The quota sample exists to train a classification of students from their
purchases.  This module builds one with Spark ML:

* features per student, all shares so that heavy and light shoppers compare:
  purchases per hour of day (24 slots), purchases per zone hashed into a fixed
  number of slots, spend per zone slot, plus the log of the purchase count
  and of the mean absolute amount;
* a multinomial logistic regression trained on the students whose cohort is
  one of the six, with a deterministic hash split holding out a share of
  them for evaluation;
* a prediction for every student with purchases.

The features come from grouped counts (one shuffle of partial aggregates) and
are checkpointed once, so training iterations and scoring read them instead
of recomputing them; training runs as Spark ML's distributed optimiser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.functions.cohorts import COHORTS, is_known_cohort
from campuscard.functions.time import hour_of
from campuscard.operators.dimensions import account_cohort_lookup
from campuscard.session import shared_dir

ZONE_SLOTS = 32
HOUR_SLOTS = 24


def shopping_features(trades: DataFrame, zone_slots: int = ZONE_SLOTS) -> DataFrame:
    """(account_id, features array<double>) for every card with purchases."""
    # One aggregate per (card, hour, zone slot); the three views below are all
    # derived from it, so the purchases are scanned and shuffled once.
    base = (trades.select(
        "account_id",
        hour_of("ts").alias("hour"),
        F.pmod(F.xxhash64("zone_id"), F.lit(zone_slots)).cast("int").alias("zslot"),
        F.abs(F.coalesce(F.col("amount"), F.lit(0))).cast("double").alias("spend"))
        .groupBy("account_id", "hour", "zslot")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("spend").alias("s")))
    totals = base.groupBy("account_id").agg(F.sum("c").alias("n"), F.sum("s").alias("spend"))
    by_hour = (base.where(F.col("hour").isNotNull())
               .groupBy("account_id", "hour").agg(F.sum("c").alias("c"))
               .groupBy("account_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("hour", "c"))).alias("hours")))
    by_zone = (base.groupBy("account_id", "zslot")
               .agg(F.sum("c").alias("c"), F.sum("s").alias("s"))
               .groupBy("account_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("zslot", "c"))).alias("zones"),
                    F.map_from_entries(F.collect_list(F.struct("zslot", "s"))).alias("zspend")))
    joined = totals.join(by_hour, "account_id", "left").join(by_zone, "account_id")

    def shares(m: str, slots: int, denom: str):
        return F.transform(F.sequence(F.lit(0), F.lit(slots - 1)),
                           lambda i: F.coalesce(F.try_element_at(F.col(m), i).cast("double"), F.lit(0.0))
                           / F.greatest(F.col(denom).cast("double"), F.lit(1.0)))

    scalars = F.array(F.log1p(F.col("n").cast("double")),
                      F.log1p(F.col("spend") / F.greatest(F.col("n").cast("double"), F.lit(1.0))))
    features = F.concat(shares("hours", HOUR_SLOTS, "n"), shares("zones", zone_slots, "n"),
                        shares("zspend", zone_slots, "spend"), scalars)
    return joined.select("account_id", features.alias("features"))


def cohort_classifier(accounts: DataFrame, trades: DataFrame,
                      cohorts: Sequence[str] = COHORTS, holdout_share: float = 0.2,
                      max_iter: int = 100) -> DataFrame:
    """Predicted cohort of every student with purchases.

    Returns (account_id, cohort, predicted_cohort, confidence, held_out):
    ``cohort`` is the recorded cohort when it is one of the six (else null),
    ``held_out`` marks the labelled students kept out of training, on which
    accuracy is measured.
    """
    shared_dir(accounts.sparkSession)
    labels = F.create_map(*[x for i, c in enumerate(cohorts) for x in (F.lit(c), F.lit(float(i)))])
    names = F.array(*[F.lit(c) for c in cohorts])
    dims = (account_cohort_lookup(accounts)
            .withColumn("cohort", F.when(is_known_cohort("cohort", tuple(cohorts)), F.col("cohort"))))
    data = (shopping_features(trades)
            .join(dims, "account_id")
            .withColumn("label", F.try_element_at(labels, F.col("cohort")))
            .withColumn("held_out", F.col("label").isNotNull()
                        & (F.pmod(F.xxhash64("account_id"), F.lit(1000)) < int(holdout_share * 1000)))
            .withColumn("fv", array_to_vector("features"))
            .checkpoint(eager=True))
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    if not train.limit(1).collect():
        raise ValueError("no purchasing student with a recognised cohort to train on")
    model = LogisticRegression(featuresCol="fv", labelCol="label", family="multinomial",
                               maxIter=max_iter, regParam=0.001).fit(train)
    scored = model.transform(data)
    probs = vector_to_array("probability")
    return scored.select(
        "account_id", "cohort",
        F.get(names, F.col("prediction").cast("int")).alias("predicted_cohort"),
        F.array_max(probs).alias("confidence"),
        "held_out",
    )


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy per recorded cohort of :func:`cohort_classifier` output.

    One row per cohort with held-out students: how many were held out, how
    many the model placed in their recorded cohort, and the ratio.
    """
    held = predictions.where(F.col("held_out"))
    return (held.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("n_held_out"),
                 F.count(F.when(F.col("predicted_cohort") == F.col("cohort"), F.lit(1))).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_held_out")))
