"""Reading an export folder of text files straight into typed tables.

An export root holds ``account/``, ``merchant.txt``, ``tradejia/<batch>/`` and
``gettxtbyhour/<batch>/<hour>-m-<n>`` files.  These readers number the lines
of the files they need with :func:`~campuscard.sources.textfiles.read_text_lines`
and parse them with the same rules as the line table readers, so a job can
start from the files themselves.  Each returns (rows, quarantined lines).

``on_error="fail"`` makes a reader raise on the first invalid line instead,
for loads that must be clean; the check is one pass over the files that
stops as soon as a bad line is found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from campuscard.functions.cohorts import EXPORT_BATCHES, REPORTING_HOURS
from campuscard.sources import landing
from campuscard.sources.textfiles import read_text_lines


class InvalidLinesError(ValueError):
    """Raised by a reader with ``on_error="fail"`` when a line breaks a rule."""


def _settle(checked: DataFrame, rows: DataFrame, on_error: str) -> tuple[DataFrame, DataFrame]:
    bad = landing.quarantined(checked)
    if on_error == "fail":
        first = bad.limit(1).collect()
        if first:
            r = first[0]
            raise InvalidLinesError(f"{r['path']}:{r['line_no']}: {r['reason']}")
    elif on_error != "quarantine":
        raise ValueError(f"unknown on_error: {on_error}")
    return rows, bad


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` as (path, line_no, line)."""
    return read_text_lines(spark, root)


def read_account_files(spark: SparkSession, root: str, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Accounts with their file order (src_path, src_line)."""
    checked = landing.checked_account_lines(read_text_lines(spark, root, "account/*"))
    return _settle(checked, landing.account_rows(checked), on_error)


def read_merchant_file(spark: SparkSession, root: str, name: str = landing.MERCHANT_PATH,
                       on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Merchants with trimmed fields and their trailing fields as a list."""
    checked = landing.checked_merchant_lines(read_text_lines(spark, root, name))
    return _settle(checked, landing.merchant_rows(checked), on_error)


def read_trade_files(spark: SparkSession, root: str, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Purchases of ``tradejia/<batch>/<file>``, tagged with their batch."""
    checked = landing.checked_trade_lines(read_text_lines(spark, root, "tradejia/*/*"))
    return _settle(checked, landing.trade_rows(checked), on_error)


def read_hourly_files(spark: SparkSession, root: str, batches: Sequence[int] = EXPORT_BATCHES,
                      hours: Sequence[int] = REPORTING_HOURS,
                      on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Hour-split purchases of the chosen batches and hours, all part files.

    The chosen batches and hours become a path glob, so files of other hours
    are never listed or read.
    """
    batch_glob = "{" + ",".join(str(int(b)) for b in batches) + "}"
    hour_glob = "{" + ",".join(str(int(h)) for h in hours) + "}"
    lines = read_text_lines(spark, root, f"gettxtbyhour/{batch_glob}/{hour_glob}-m-*")
    checked = landing.checked_hourly_lines(lines, batches, hours)
    return _settle(checked, landing.hourly_rows(checked), on_error)
