"""Fixed-offset parsing of account and hour-split lines.

Some consumers of the exports cut fields at character offsets instead of
splitting on tabs.  Offsets count code points from 0 (Spark's ``substring``
counts code points too) and are end-exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.functions.text import clean_line, first_failure, is_digits, is_long_text, strip_control
from campuscard.sources.landing import ACCOUNT_PREFIX, HOURLY_PREFIX, under


def _cut(s: Column, start: int | Column, end: int | Column | None = None) -> Column:
    """Characters [start, end) of ``s``; to the end when ``end`` is None."""
    start_col = F.lit(start) if isinstance(start, int) else start
    if end is None:
        return s.substr(start_col + 1, F.lit(1 << 30))
    end_col = F.lit(end) if isinstance(end, int) else end
    return s.substr(start_col + 1, end_col - start_col)


def checked_positional_accounts(lines: DataFrame) -> DataFrame:
    """Account lines cut at id [0,6), gender [16,17) and degree [28, end).

    A line is malformed if it has fewer than 29 characters ('length') or the
    id is not six digits ('account_id').
    """
    s = F.col("clean")
    return (under(lines, ACCOUNT_PREFIX)
            .withColumn("clean", clean_line("line", strip_bom=True))
            .where(F.col("clean") != "")
            .withColumn("account_id", _cut(s, 0, 6))
            .withColumn("gender", _cut(s, 16, 17))
            .withColumn("degree", F.regexp_replace(_cut(s, 28), "[\\x00-\\x20]+\\z", ""))
            .withColumn("reason", first_failure([
                ("length", F.length(s) >= 29),
                ("account_id", is_digits("account_id", 6)),
            ])))


def parse_positional_accounts(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNull())
            .select("path", "line_no", "account_id", "gender", "degree"))


def checked_positional_hourly(lines: DataFrame) -> DataFrame:
    """Hour-split lines cut at offsets that move with the widths of hour and zone.

    hour [0,2); with d = 1 for a two-digit hour: account [2+d,8+d), merchant
    [9+d,16+d), zone [17+d,20+d), amount from 20+d (21+d for a three-digit
    zone).  Pieces are trimmed like Java's ``trim``.  Reasons: 'hour' (not
    0-23), 'zone_id', 'amount' (not integers).

    The hour is two-digit exactly when its two characters are a digit 1-9 and
    a digit, so ``d`` is read from the line itself; every piece then depends
    on the line and at most one earlier piece, which keeps the generated code
    small.
    """
    s = F.col("clean")
    two_digit = s.substr(1, 2).rlike("^[1-9][0-9]\\z")
    shift = F.when(two_digit, F.lit(1)).otherwise(F.lit(0))

    def piece(start: int, length: int) -> Column:
        return F.when(two_digit, strip_control(s.substr(start + 2, length))).otherwise(
            strip_control(s.substr(start + 1, length)))

    integer = "^[+-]?[0-9]+\\z"
    hour_txt = strip_control(s.substr(1, 2))
    zone_txt = F.col("_zone_txt")
    wide = F.when(F.col("zone_id") >= 100, F.lit(1)).otherwise(F.lit(0))
    return (under(lines, HOURLY_PREFIX)
            .withColumn("clean", clean_line("line", strip_bom=False))
            .where(F.col("clean") != "")
            .select("*",
                    F.when(hour_txt.rlike(integer), hour_txt.try_cast("int")).alias("hour"),
                    piece(2, 6).alias("account_id"),
                    piece(9, 7).alias("merchant_id"),
                    piece(17, 3).alias("_zone_txt"),
                    shift.alias("_d"))
            .withColumn("zone_id", F.when(zone_txt.rlike(integer), zone_txt.try_cast("int")))
            .withColumn("amount_txt", strip_control(s.substr(F.lit(21) + F.col("_d") + wide, F.lit(1 << 30))))
            .withColumn("reason", first_failure([
                ("hour", F.col("hour").between(0, 23)),
                ("zone_id", F.col("zone_id").isNotNull()),
                ("amount", is_long_text("amount_txt")),
            ])))


def parse_positional_hourly(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNull())
            .select("path", "line_no", "hour", "account_id", "merchant_id", "zone_id",
                    F.col("amount_txt").cast("bigint").alias("amount")))
