"""Raw export lines: validation, parsing and quarantine.

The text exports arrive as lines tagged with their file path and line number
(``path, line_no, line``), either read from files by
:func:`campuscard.sources.textfiles.read_text_lines` or kept as a table.  The
folder layout relative to the export root is:

* ``account/<file>``                    accounts, six tab-separated fields
* ``merchant.txt``                      merchants, four fields then extras
* ``tradejia/<batch>/<file>``           purchases, five fields
* ``tradejia/merchant.txt``             a copy of the merchant file
* ``gettxtbyhour/<batch>/<hour>-m-<n>`` purchases split by batch and hour

Every reader below cleans lines (one trailing CR and a leading BOM go, blank
lines are skipped), splits them like Java's ``String.split("\\t")``, and checks
each line against an ordered list of rules.  The first rule a line breaks is
its quarantine reason; valid lines are parsed into typed rows.  Valid rows and
quarantined lines come from the same checked frame, so each rule is written
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.functions.text import (
    clean_line,
    field,
    first_failure,
    is_digits,
    is_int_text,
    is_long_text,
    is_timestamp_text,
    last_field,
    parse_timestamp,
    split_fields,
    strip_control,
)

ACCOUNT_PREFIX = "account/"
MERCHANT_PATH = "merchant.txt"
TRADE_PREFIX = "tradejia/"
HOURLY_PREFIX = "gettxtbyhour/"

HOURLY_FILE = "^gettxtbyhour/([0-9]+)/([0-9]+)-m-[0-9]+\\z"
TRADE_FILE = "^tradejia/([0-9]+)/[^/]+\\z"

QUARANTINE_COLUMNS = ["path", "line_no", "line", "reason"]


# --------------------------------------------------------------------------
# selecting and preparing lines


def under(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` (pushed to the scan)."""
    return lines.where(F.col("path").startswith(prefix))


def at_path(lines: DataFrame, path: str) -> DataFrame:
    return lines.where(F.col("path") == path)


def hourly_files(lines: DataFrame, batches=None, hours=None) -> DataFrame:
    """Lines of hour-split files, tagged with the batch and hour of their path.

    ``batches`` and ``hours`` choose files by their path; ``None`` keeps all.
    """
    tagged = under(lines, HOURLY_PREFIX).select(
        "*",
        F.regexp_extract("path", HOURLY_FILE, 1).try_cast("int").alias("file_batch"),
        F.regexp_extract("path", HOURLY_FILE, 2).try_cast("int").alias("file_hour"))
    keep = F.col("file_batch").isNotNull() & F.col("file_hour").isNotNull()
    if batches is not None:
        keep = keep & F.col("file_batch").isin([int(b) for b in batches])
    if hours is not None:
        keep = keep & F.col("file_hour").isin([int(h) for h in hours])
    return tagged.where(keep)


def trade_files(lines: DataFrame) -> DataFrame:
    """Lines of ``tradejia/<batch>/<file>``, tagged with the batch of their path."""
    return (under(lines, TRADE_PREFIX)
            .select("*", F.regexp_extract("path", TRADE_FILE, 1).try_cast("int").alias("file_batch"))
            .where(F.col("file_batch").isNotNull()))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    Every rule refers to the fields, and Catalyst substitutes a projected
    expression into each reference (and into filters pushed below it), which
    would split each line once per rule.  Produced by a generator instead,
    the column is an input of the expressions above it and is computed once.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def prepare(lines: DataFrame, strip_bom: bool = True) -> DataFrame:
    """Add ``clean`` and ``fields`` and drop blank lines."""
    cleaned = (lines.select("*", clean_line("line", strip_bom=strip_bom).alias("clean"))
               .where(F.col("clean") != ""))
    return _once(cleaned, "fields", split_fields("clean"))


def with_trimmed_merchant_fields(prepared: DataFrame) -> DataFrame:
    """Add ``mfields``: the fields with the first four trimmed, as merchant rules need."""
    return _once(prepared, "mfields", trimmed_first_four("fields"))


def trimmed_first_four(fields: str | Column = "fields") -> Column:
    """The merchant fields with the first four trimmed like Java's ``trim``."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.transform(f, lambda x, i: F.when(i < 4, strip_control(x)).otherwise(x))


# --------------------------------------------------------------------------
# rules, in the order they are checked


def account_rules(fields: str = "fields") -> list[tuple[str, Column]]:
    return [
        ("fields", F.size(fields) == 6),
        ("account_id", is_digits(field(fields, 1), 6)),
    ]


def hourly_rules(fields: str = "fields") -> list[tuple[str, Column]]:
    hour = field(fields, 1)
    return [
        ("fields", F.size(fields) == 5),
        ("hour", is_int_text(hour) & hour.try_cast("int").between(0, 23)),
        ("account_id", is_digits(field(fields, 2), 6)),
        ("merchant_id", is_digits(field(fields, 3), 7)),
        ("zone_id", is_int_text(field(fields, 4), 2, 3)),
        ("amount", is_long_text(field(fields, 5))),
    ]


def trade_rules(fields: str = "fields") -> list[tuple[str, Column]]:
    return [
        ("fields", F.size(fields) == 5),
        ("account_id", is_digits(field(fields, 1), 6)),
        ("merchant_id", is_digits(field(fields, 2), 7)),
        ("zone_id", is_int_text(field(fields, 3))),
        ("ts", is_timestamp_text(field(fields, 4))),
        ("amount", is_long_text(field(fields, 5))),
    ]


def merchant_rules(fields: str = "mfields", with_date: bool = False) -> list[tuple[str, Column]]:
    """Rules for merchant lines; ``fields`` must already be trimmed.

    ``with_date`` adds the warning that the last field is not a 10-character
    date, the shape that tells merchant lines from hour-split lines.
    """
    rules = [
        ("fields", F.size(fields) >= 4),
        ("zone_id", is_int_text(field(fields, 1))),
        ("merchant_id", is_digits(field(fields, 3), 7)),
    ]
    if with_date:
        rules.append(("date", F.length(last_field(fields)) == 10))
    return rules


def check(prepared: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the first rule broken, null for a valid line."""
    return prepared.withColumn("reason", first_failure(rules))


def quarantined(checked: DataFrame) -> DataFrame:
    """The failing lines of a checked frame, as stored."""
    return checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def valid(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull())


# --------------------------------------------------------------------------
# checked frames per file kind


def checked_account_lines(lines: DataFrame, strip_bom: bool = True) -> DataFrame:
    return check(prepare(under(lines, ACCOUNT_PREFIX), strip_bom), account_rules())


def checked_hourly_lines(lines: DataFrame, batches=None, hours=None,
                         strip_bom: bool = True) -> DataFrame:
    return check(prepare(hourly_files(lines, batches, hours), strip_bom), hourly_rules())


def checked_trade_lines(lines: DataFrame, strip_bom: bool = True,
                        require_batch: bool = True) -> DataFrame:
    """Trade lines, checked.  ``require_batch`` keeps only ``tradejia/<batch>/<file>``;
    without it every file under ``tradejia/`` is read (its batch may be null)."""
    if require_batch:
        files = trade_files(lines)
    else:
        files = (under(lines, TRADE_PREFIX)
                 .withColumn("file_batch", F.regexp_extract("path", TRADE_FILE, 1).try_cast("int")))
    return check(prepare(files, strip_bom), trade_rules())


def checked_merchant_lines(lines: DataFrame, strip_bom: bool = True,
                           with_date: bool = False) -> DataFrame:
    prepared = with_trimmed_merchant_fields(prepare(lines, strip_bom))
    return check(prepared, merchant_rules("mfields", with_date))


# --------------------------------------------------------------------------
# typed rows of valid lines


def account_rows(checked: DataFrame) -> DataFrame:
    """Accounts as written, with the file order kept as ``src_path, src_line``."""
    f = "fields"
    return valid(checked).select(
        field(f, 1).alias("account_id"),
        field(f, 2).alias("attr1"),
        field(f, 3).alias("gender"),
        field(f, 4).alias("attr3"),
        field(f, 5).alias("attr4"),
        field(f, 6).alias("degree"),
        F.col("path").alias("src_path"),
        F.col("line_no").alias("src_line"),
    )


def hourly_rows(checked: DataFrame) -> DataFrame:
    """Hour-split purchases: batch and file hour from the path, the rest from the line."""
    f = "fields"
    return valid(checked).select(
        F.col("file_batch").alias("batch"),
        field(f, 1).cast("int").alias("hour"),
        field(f, 2).alias("account_id"),
        field(f, 3).alias("merchant_id"),
        field(f, 4).cast("int").alias("zone_id"),
        field(f, 5).cast("bigint").alias("amount"),
        F.col("file_hour"),
        "path",
        "line_no",
    )


def trade_rows(checked: DataFrame) -> DataFrame:
    f = "fields"
    return valid(checked).select(
        field(f, 1).alias("account_id"),
        field(f, 2).alias("merchant_id"),
        field(f, 3).cast("int").alias("zone_id"),
        parse_timestamp(field(f, 4)).alias("ts"),
        field(f, 5).cast("bigint").alias("amount"),
        F.col("file_batch").alias("batch"),
    )


def merchant_rows(checked: DataFrame) -> DataFrame:
    f = "mfields"
    return valid(checked).select(
        "path",
        "line_no",
        field(f, 1).cast("int").alias("zone_id"),
        field(f, 2).alias("zone_name"),
        field(f, 3).alias("merchant_id"),
        field(f, 4).alias("merchant_name"),
        F.slice(F.col(f), 5, F.greatest(F.size(f) - 4, F.lit(0))).alias("extra"),
    )


# --------------------------------------------------------------------------
# convenience readers over a line table


def load_accounts(lines: DataFrame) -> DataFrame:
    return account_rows(checked_account_lines(lines))


def load_merchants(lines: DataFrame, path: str = MERCHANT_PATH) -> DataFrame:
    return merchant_rows(checked_merchant_lines(at_path(lines, path)))


def load_trades(lines: DataFrame) -> DataFrame:
    return trade_rows(checked_trade_lines(lines))


def scan_hourly(lines: DataFrame, batches=None, hours=None) -> DataFrame:
    return hourly_rows(checked_hourly_lines(lines, batches, hours))
