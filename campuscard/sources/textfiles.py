"""Reading export text files into numbered lines.

Spark's text reader yields lines without their position.  The exports need
file order (the quota sample takes the *first* lines of each cohort) and line
numbers (quarantine reports point at them), so :func:`read_text_lines` numbers
the lines of every file without moving the lines themselves:

1. each line is tagged with its file, the start of the split it was read from
   and ``monotonically_increasing_id()``, which counts up within a task;
2. one small aggregate per split gives its line count and first id;
3. a running sum over the splits of a file gives each split's first line
   number, and the line number is that plus the line's distance from the
   split's first id.

Only the per-split table (one row per file split) is shuffled; the lines stay
in their scan tasks, so this works for files far larger than one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _root_path(root: str) -> str:
    """The path part of ``root``, without scheme or authority."""
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)$", root)
    if m:
        return m.group(1)
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(/.*)$", root)
    if m:
        return m.group(1)
    return root


def read_text_lines(spark: SparkSession, root: str, pattern: str = "**", names: str | None = None) -> DataFrame:
    """Lines of the files under ``root`` matching ``pattern`` as (path, line_no, line).

    With ``names``, ``pattern`` is a folder, and the files below it whose own
    name matches ``names`` are read; there may be none.

    ``path`` is relative to ``root``; ``line_no`` counts from 1 in each file.
    Lines are split on ``\\n`` only, so a carriage return stays part of the
    line for the cleaning rules to remove; the reader itself drops a UTF-8
    byte-order mark at the very start of a file.
    """
    glob = f"{root.rstrip('/')}/{pattern}" if pattern else root
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", pattern == "**" or names is not None)
    if names is not None:
        reader = reader.option("pathGlobFilter", names)
    raw = reader.text(root if pattern == "**" else glob)
    rel = re.escape(_root_path(root).rstrip("/")) + "/(.*)\\z"
    tagged = raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), rel, 1).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("line"),
    )
    splits = tagged.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("first_line", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1)
    numbered = tagged.join(splits.select("path", "block", "first_mid", "first_line"), ["path", "block"])
    return numbered.select(
        "path",
        (F.col("first_line") + F.col("mid") - F.col("first_mid")).cast("bigint").alias("line_no"),
        "line",
    )

