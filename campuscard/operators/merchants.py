"""Merchant revenue, directory, index and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuscard.functions.cohorts import REPORTING_HOURS
from campuscard.functions.text import strip_control
from campuscard.operators.dimensions import merchant_name_lookup
from campuscard.operators.ordering import dense_index, with_position
from campuscard.operators.spending import reporting_hour_trades


def revenue_by_merchant(names: DataFrame, trades: DataFrame) -> DataFrame:
    """Total revenue per merchant of ``names`` (merchant_id, merchant_name).

    Purchases are summed per merchant first (a hot merchant collapses map-side)
    and then attached to the one-row-per-merchant names, so unknown merchants
    drop and idle ones get 0.
    """
    totals = trades.groupBy("merchant_id").agg(F.sum("amount").alias("revenue"))
    return (names.join(totals, "merchant_id", "left")
            .select("merchant_id", "merchant_name",
                    F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue")))


def merchant_revenue(merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """Revenue per listed merchant over all hours and batches; 0 when idle.

    Merchants sharing a name stay apart: the key is the id.
    """
    return revenue_by_merchant(merchant_name_lookup(merchants), trades)


def hourly_revenue_by_merchant(names: DataFrame, hourly: DataFrame,
                               hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Revenue per merchant of ``names`` and hour, every merchant in every hour.

    ``hourly`` holds (hour, merchant_id, amount) rows already restricted to
    the reporting hours.  No zone filter.
    """
    totals = hourly.groupBy("merchant_id", "hour").agg(F.sum("amount").alias("revenue"))
    grid = names.select("merchant_id", "merchant_name",
                        F.explode(F.array(*[F.lit(int(h)) for h in hours])).alias("hour"))
    return (grid.join(totals, ["merchant_id", "hour"], "left")
            .select("hour", "merchant_id", "merchant_name",
                    F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue")))


def merchant_hourly_revenue(merchants: DataFrame, trades: DataFrame,
                            hours: Sequence[int] = REPORTING_HOURS) -> DataFrame:
    """Revenue per listed merchant and reporting hour, zeros included."""
    return hourly_revenue_by_merchant(merchant_name_lookup(merchants),
                                      reporting_hour_trades(trades, hours), hours)


def merchant_index(merchants: DataFrame) -> DataFrame:
    """Distinct merchant ids numbered 0..n-1 in text (code point) order."""
    return dense_index(merchants, "merchant_id", "idx")


def directory_order():
    """Zones compared as text ('120' before '35'), then id, name, zone name."""
    return [F.col("zone_id").cast("string").asc_nulls_first(),
            F.col("merchant_id").asc_nulls_first(),
            F.col("merchant_name").asc_nulls_first(),
            F.col("zone_name").asc_nulls_first()]


def directory_listing(rows: DataFrame) -> DataFrame:
    """Number (zone_id, zone_name, merchant_id, merchant_name) rows in directory order."""
    return (with_position(rows, directory_order(), "position")
            .select("position", "zone_id", "zone_name", "merchant_id", "merchant_name"))


def merchant_directory(merchants: DataFrame) -> DataFrame:
    """Every merchant row, zone by zone in text order, names trimmed, repeats kept."""
    rows = merchants.select("zone_id",
                            strip_control("zone_name").alias("zone_name"),
                            "merchant_id",
                            strip_control("merchant_name").alias("merchant_name"))
    return directory_listing(rows)


def revenue_order():
    return [F.col("revenue").desc_nulls_last(), F.col("merchant_id").asc_nulls_last()]


def rank_merchants(revenue: DataFrame) -> DataFrame:
    """All merchants ranked 1..n by revenue, highest first, ties by id."""
    return (with_position(revenue, revenue_order(), "rank")
            .select(F.col("rank").cast("int").alias("rank"), "merchant_id", "merchant_name", "revenue"))


def top_k_merchants(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest revenue, ranked, ties by id.

    ``orderBy().limit(k)`` plans a distributed top-k (each task keeps k rows);
    the rank is then numbered over those k rows only.
    """
    top = revenue.orderBy(*revenue_order()).limit(int(k))
    w = Window.orderBy(*revenue_order())
    return top.select(F.row_number().over(w).alias("rank"), "merchant_id", "merchant_name", "revenue")


def top_merchants(merchants: DataFrame, trades: DataFrame, k: int = 10) -> DataFrame:
    return top_k_merchants(merchant_revenue(merchants, trades), k)


def merchant_loyalty(merchants: DataFrame, trades: DataFrame, min_visits: int = 10) -> DataFrame:
    """How much of each listed merchant's revenue comes from its regulars.

    A regular is a card with at least ``min_visits`` purchases at the merchant
    (all hours, repeats included).  One row per listed merchant: its
    purchasing cards, its regulars, total revenue, the regulars' revenue and
    their share of it (null when the total is 0).  Purchases are first summed
    per (card, merchant), so a card with a huge number of purchases is one
    row before anything is shuffled by merchant.
    """
    per_card = (trades.groupBy("merchant_id", "account_id")
                .agg(F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("amount"), F.lit(0)).alias("spend")))
    regular = F.col("visits") >= F.lit(int(min_visits))
    per_merchant = per_card.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count(F.when(regular, F.lit(1))).alias("n_regulars"),
        F.sum("spend").alias("revenue"),
        F.sum(F.when(regular, F.col("spend")).otherwise(F.lit(0))).alias("regular_revenue"))
    out = merchant_name_lookup(merchants).join(per_merchant, "merchant_id", "left")
    revenue = F.coalesce("revenue", F.lit(0)).cast("bigint")
    regular_revenue = F.coalesce("regular_revenue", F.lit(0)).cast("bigint")
    return out.select(
        "merchant_id", "merchant_name",
        F.coalesce("n_cards", F.lit(0)).cast("bigint").alias("n_cards"),
        F.coalesce("n_regulars", F.lit(0)).cast("bigint").alias("n_regulars"),
        revenue.alias("revenue"),
        regular_revenue.alias("regular_revenue"),
        F.when(revenue != 0, regular_revenue / revenue).alias("regular_share"))
