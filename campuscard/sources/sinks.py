"""Report and table writers.

Reports are headerless tab-separated text, sorted by their key, optionally one
folder per value of a partition column (``hour=7/part-...``).  Like the
export folders they refuse to write into an existing path.  Tables are
parquet; partitioned tables are rebalanced before writing so that a hot
partition value is split over several files instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuscard.session import new_output_dir


def tsv_value(df: DataFrame, columns: Sequence[str]) -> Column:
    """The columns joined by tabs; null becomes an empty field, arrays are comma-joined.

    ``concat_ws`` skips nulls, which would shift the fields after them, so
    each value is rendered to text first.
    """
    parts = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, T.ArrayType):
            c = F.array_join(F.transform(c, lambda x: x.cast("string")), ",", "")
        else:
            c = c.cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    return F.concat_ws("\t", *parts)


def write_tsv_report(df: DataFrame, path: str, columns: Sequence[str],
                     sort_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Write ``columns`` as sorted, headerless TSV; fail if ``path`` exists.

    With ``partition_by`` each value gets its own folder and the partition
    columns are not repeated in the lines.  The sort is a range-partitioned
    global sort, so the part files read in key order.
    """
    keys = [*partition_by, *sort_by]
    ordered = df.orderBy(*keys) if keys else df
    out = ordered.select(*partition_by, tsv_value(df, columns).alias("value"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def read_tsv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report back as lines; partition folders become columns."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    What reads it starts from files that outlive any executor.  A join with it
    knows its size, so Spark broadcasts it when small; when it is large, both
    sides come straight from a shuffle and adaptive execution can split a hot
    key.  It can't while a side is still being grouped by the join key.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_table(df: DataFrame, path: str, partition_by: Sequence[str],
                            replace_partitions: bool = True) -> None:
    """Write ``df`` as parquet folders ``col=value/...`` under ``path``.

    ``replace_partitions`` overwrites exactly the partitions present in
    ``df`` (dynamic overwrite), so rerunning a load replaces those folders
    wholly and leaves the others alone.  The rebalance hint lets adaptive
    execution split a hot partition value across several tasks and files.
    """
    balanced = df.hint("rebalance", *partition_by)
    writer = balanced.write.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)
