"""Totals kept as one folder of increments per load.

A load -- a micro-batch of a stream or an export batch -- writes its own sums
to the folder ``load=<number>`` and replaces what an earlier try left there.
The totals are the sums over all folders, so a load that runs again changes
nothing, and its cost follows what arrived, not what is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuscard.session import join_path


def write_increment(sums: DataFrame, root: str, load: int) -> None:
    """Store the sums of one load."""
    sums.write.mode("overwrite").parquet(join_path(root, f"load={int(load)}"))


def read_increments(spark: SparkSession, root: str, columns: str) -> DataFrame:
    """All increments with their ``load``; ``columns`` is their schema. Empty before the first load."""
    schema = f"{columns}, load long"
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _summed(increments: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in increments.columns if c not in (*keys, "load")]
    return increments.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def read_totals(spark: SparkSession, root: str, columns: str, keys: Sequence[str]) -> DataFrame:
    """One row per key: the sums over all loads."""
    return _summed(read_increments(spark, root, columns), keys)


def fold_increments(spark: SparkSession, root: str, target: str, columns: str, keys: Sequence[str]) -> None:
    """Write a stream's table under ``root`` to ``target`` in two folders instead of one per micro-batch.

    For maintenance while the stream is stopped; ``target`` then takes the
    place of ``root``.  The newest micro-batch keeps its own folder, because a
    restarted stream may run it again; all others become one.
    """
    increments = read_increments(spark, root, columns)
    newest = increments.agg(F.max("load")).first()[0]
    if newest is not None:
        folded = increments.withColumn("load", F.greatest("load", F.lit(newest - 1)))
        _summed(folded, [*keys, "load"]).write.partitionBy("load").parquet(target)
