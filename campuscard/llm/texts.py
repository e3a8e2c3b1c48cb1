"""Words of a text, as column expressions, and tables written between steps.

A word is a maximal run of characters other than space and the five control
characters from tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuscard.session import new_output_dir

#: Blanks that are not already one single space.  Replacing only these keeps
#: the regular expression away from the many ordinary spaces.
UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """The text with every run of blanks replaced by one space; null becomes ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_BLANKS, " ")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    even = F.trim(single_spaced(text))
    gaps = F.length(even) - F.length(F.replace(even, F.lit(" "), F.lit("")))
    return F.when(even == "", F.lit(0)).otherwise(gaps + 1).cast("long")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and the
    steps before run once.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.saved_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``saved`` returned and nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(table.saved_path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
