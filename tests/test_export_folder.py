"""Reading an export folder of files gives the same rows as reading its line table."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from campuscard.sources import export_folder, landing
from campuscard.sources.tables import read_landing_lines
from compare import data_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_files_and_line_table_agree(spark, tmp_path):
    folder = data_dir("odd")
    table = pq.read_table(os.path.join(folder, "landing_lines.parquet")).to_pylist()
    by_path = defaultdict(list)
    for r in table:
        by_path[r["path"]].append((r["line_no"], r["line"]))
    root = tmp_path / "export"
    for path, numbered in by_path.items():
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(numbered)))
    lines = read_landing_lines(spark, folder)

    accounts, _ = export_folder.read_account_files(spark, str(root))
    assert rows(accounts) == rows(landing.load_accounts(lines))
    merchants, _ = export_folder.read_merchant_file(spark, str(root))
    assert rows(merchants) == rows(landing.load_merchants(lines))
    trades, bad_trades = export_folder.read_trade_files(spark, str(root))
    assert rows(trades) == rows(landing.load_trades(lines))
    assert bad_trades.count() == landing.quarantined(landing.checked_trade_lines(lines)).count()
    hourly, _ = export_folder.read_hourly_files(spark, str(root))
    assert rows(hourly) == rows(landing.scan_hourly(lines, range(1, 8), range(1, 23)))


def test_strict_reading_fails_on_the_first_bad_line(spark, tmp_path):
    # A made-up account file with one truncated line.
    (tmp_path / "account").mkdir()
    (tmp_path / "account" / "a.txt").write_text("100001\tx\t男\t1\t2\t本科\n100002\tx\n", encoding="utf-8")
    rows, bad = export_folder.read_account_files(spark, str(tmp_path))
    assert rows.count() == 1 and bad.count() == 1
    with pytest.raises(export_folder.InvalidLinesError, match="account/a.txt:2: fields"):
        export_folder.read_account_files(spark, str(tmp_path), on_error="fail")
