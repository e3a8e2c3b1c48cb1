"""Line cleaning, Java-style splitting and trimming, number and time checks, text-file numbering."""

import os

from pyspark.sql import functions as F

from campuscard.functions import text
from campuscard.sources.textfiles import read_text_lines


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr.alias("x")).collect()[0]["x"]


def test_split_drops_trailing_empty_fields_only(spark):
    assert one(spark, text.split_fields("s"), "a\t\tb\t\t") == ["a", "", "b"]
    assert one(spark, text.split_fields("s"), "\ta") == ["", "a"]


def test_clean_line_removes_one_cr_and_a_bom(spark):
    assert one(spark, text.clean_line("s"), "﻿abc\r") == "abc"
    assert one(spark, text.clean_line("s"), "abc\r\r") == "abc\r"
    assert one(spark, text.clean_line("s", strip_bom=False), "﻿abc") == "﻿abc"


def test_strip_control_is_java_trim(spark):
    assert one(spark, text.strip_control("s"), "\t \x01name \r") == "name"
    assert one(spark, text.strip_control("s"), "　name") == "　name"


def test_number_checks(spark):
    assert one(spark, text.is_int_text("s"), "+12") is True
    assert one(spark, text.is_int_text("s"), " 12") is False
    assert one(spark, text.is_int_text("s"), "2147483648") is False
    assert one(spark, text.is_int_text("s", 2, 3), "7") is False
    assert one(spark, text.is_int_text("s", 2, 3), "-1") is True
    assert one(spark, text.is_int_text("s", 2, 3), "1234") is False
    assert one(spark, text.is_long_text("s"), "3.50") is False
    assert one(spark, text.is_digits("s", 6), "123456\n") is False


def test_timestamp_parsing(spark):
    assert one(spark, text.is_timestamp_text("s"), "2014-09-01 07:10:00") is True
    assert one(spark, text.is_timestamp_text("s"), "2014/09/01 07:10") is False
    assert one(spark, text.is_timestamp_text("s"), "2014-02-30 07:10:00") is False
    assert one(spark, text.is_timestamp_text("s"), "2014-09-01 24:00:00") is False
    assert str(one(spark, text.parse_timestamp("s"), "2014-09-01 07:10:05")) == "2014-09-01 07:10:05"


def test_first_failure_takes_rules_in_order(spark):
    df = spark.createDataFrame([(1,), (5,), (20,)], "v int")
    reason = text.first_failure([("small", F.col("v") > 2), ("large", F.col("v") < 10)])
    assert [r["r"] for r in df.select(reason.alias("r")).orderBy("v").collect()] == ["small", None, "large"]


def test_read_text_lines_numbers_every_file_from_one(spark, tmp_path):
    # A made-up export folder: a BOM, a blank line and a CR in one file, many lines in another.
    root = tmp_path / "export"
    (root / "account").mkdir(parents=True)
    (root / "tradejia" / "1").mkdir(parents=True)
    files = {
        "account/a.txt": ["﻿100001\tx", "", "100002\ty\r"],
        "tradejia/1/part-m-00000": [f"line {i}" for i in range(5000)],
    }
    for rel, lines in files.items():
        with open(root / rel, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(root)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # The text reader drops a UTF-8 byte-order mark at the start of a file.
    expected = sorted((rel, i + 1, line.lstrip("\ufeff") if i == 0 else line)
                      for rel, lines in files.items() for i, line in enumerate(lines))
    assert sorted((r["path"], r["line_no"], r["line"]) for r in got) == expected
    assert os.path.exists(root / "account" / "a.txt")
