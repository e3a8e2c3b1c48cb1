"""Purchases joined to the account and merchant files, orphans included.

A full outer join of every purchase with its dimension would shuffle all
purchases by card or merchant, and a hot key (one merchant can take a large
share of all purchases) would land in a single task.  The joins are written
instead as

* purchases LEFT JOIN the one-row-per-key dimension, stored first -- Spark
  broadcasts it when it is small, and splits the purchases of a hot key over
  several tasks when it is not; plus
* dimension rows whose key never occurs among purchases, found with an anti
  join against the *distinct* purchase keys (an aggregate, so skew-free).

Together these are exactly the full outer join's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuscard.operators.dimensions import account_cohort_lookup, distinct_keys, merchant_name_lookup
from campuscard.sources.sinks import stored


def _outer_join(facts: DataFrame, dim: DataFrame, key: str, dim_only_side: str) -> DataFrame:
    dim = stored(dim, "join-sides")
    flagged = dim.withColumn("_known", F.lit(True))
    matched = (facts.join(flagged, key, "left")
               .withColumn("side", F.when(F.col("_known"), F.lit("both")).otherwise(F.lit("trade_only")))
               .drop("_known"))
    idle = (dim.join(distinct_keys(facts, key), key, "left_anti")
            .withColumn("side", F.lit(dim_only_side)))
    return matched.unionByName(idle, allowMissingColumns=True)


_KEEP = ("full", "left", "right", "inner")


def _restrict(out: DataFrame, how: str, dim_only_side: str) -> DataFrame:
    if how not in _KEEP:
        raise ValueError(f"unknown join type: {how}")
    if how == "left":
        return out.where(F.col("side") != "trade_only")
    if how == "right":
        return out.where(F.col("side") != dim_only_side)
    if how == "inner":
        return out.where(F.col("side") == "both")
    return out


def account_trade_join(accounts: DataFrame, trades: DataFrame, how: str = "full") -> DataFrame:
    """Every purchase with its card's cohort, plus accounts without purchases.

    side is 'both', 'trade_only' (unknown card, null cohort) or
    'account_only' (trade columns null).  A repeated registration never
    multiplies purchases because the accounts are reduced to one row per card.
    ``how`` narrows the full result: 'left' keeps every account (drops unknown
    cards), 'right' keeps every purchase, 'inner' only matched rows; the
    literal ``side`` lets Catalyst drop the branch a narrower join does not need.
    """
    out = _outer_join(trades, account_cohort_lookup(accounts), "account_id", "account_only")
    out = _restrict(out, how, "account_only")
    return out.select("account_id", "cohort", "side", "merchant_id", "zone_id", "ts", "amount", "batch")


def merchant_trade_join(merchants: DataFrame, trades: DataFrame, how: str = "full") -> DataFrame:
    """Every purchase with its merchant's name, plus merchants without purchases.

    ``how`` narrows the result as in :func:`account_trade_join`.
    """
    out = _outer_join(trades, merchant_name_lookup(merchants), "merchant_id", "merchant_only")
    out = _restrict(out, how, "merchant_only")
    return out.select("merchant_id", "merchant_name", "side", "account_id", "zone_id", "ts", "amount", "batch")


def orphan_trades(accounts: DataFrame, merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """Purchases whose card or merchant is missing from its file, with flags saying which."""
    # Unknown ids are found among the distinct keys, so full purchase rows only meet these short lists.
    cards = (distinct_keys(trades, "account_id").join(distinct_keys(accounts, "account_id"), "account_id", "left_anti")
             .withColumn("unknown_account", F.lit(True)))
    shops = (distinct_keys(trades, "merchant_id").join(distinct_keys(merchants, "merchant_id"), "merchant_id", "left_anti")
             .withColumn("unknown_merchant", F.lit(True)))
    flagged = (trades.join(stored(cards, "join-sides"), "account_id", "left")
               .join(stored(shops, "join-sides"), "merchant_id", "left")
               .withColumn("unknown_account", F.col("unknown_account").isNotNull() | F.col("account_id").isNull())
               .withColumn("unknown_merchant", F.col("unknown_merchant").isNotNull() | F.col("merchant_id").isNull()))
    return (flagged.where(F.col("unknown_account") | F.col("unknown_merchant"))
            .select("account_id", "merchant_id", "zone_id", "ts", "amount", "batch",
                    "unknown_account", "unknown_merchant"))
