"""Joins with large dimension tables split the purchases of a busy card or merchant over several tasks."""

import pytest
from pyspark.sql import functions as F

from campuscard.operators import joins, settlement

# Small made-up tables count as large here: nothing is broadcast, a few kilobytes are a skewed partition.
LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
          "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
          "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture()
def low_limits(spark):
    before = {name: spark.conf.get(name, None) for name in LIMITS}
    for name, value in LIMITS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def tables(spark):
    """Purchases of 400 cards at 400 merchants; the first of each has half of them."""
    ids = spark.range(0, 40_000, 1, 8)
    one_of = lambda seed: F.when(F.xxhash64("id", F.lit(seed)) % 2 == 0, 0).otherwise(F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(400)))
    trades = ids.select(F.format_string("a%03d", one_of(1)).alias("account_id"), F.format_string("m%03d", one_of(3)).alias("merchant_id"),
                        F.lit(35).alias("zone_id"), F.expr("TIMESTAMP_NTZ '2014-09-01 12:00:00' + make_dt_interval(0, 0, 0, id)").alias("ts"),
                        F.when(F.col("id") % 97 == 0, 90_000).otherwise(500).cast("long").alias("amount"), F.lit(1).alias("batch"))
    accounts = spark.range(300).select(F.format_string("a%03d", "id").alias("account_id"), F.lit("本科").alias("degree"),
                                       F.lit("男").alias("gender"))
    merchants = spark.range(300).select(F.format_string("m%03d", "id").alias("merchant_id"), F.lit("shop").alias("merchant_name"))
    return accounts, merchants, trades


@pytest.mark.parametrize("name", ["cards", "merchants", "orphans", "amounts", "held"])
def test_a_hot_key_is_split(spark, low_limits, name):
    accounts, merchants, trades = tables(spark)
    joined = {"cards": lambda: joins.account_trade_join(accounts, trades),
              "merchants": lambda: joins.merchant_trade_join(merchants, trades),
              "orphans": lambda: joins.orphan_trades(accounts, merchants, trades),
              "amounts": lambda: settlement.unusual_amounts(trades),
              "held": lambda: settlement.held_purchases(merchants, trades)}[name]()
    assert joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
