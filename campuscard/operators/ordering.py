"""Global numbering of rows in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`with_position` numbers rows across many tasks instead:

1. sort by the requested order (a range-partitioned shuffle), then tag every
   row with its partition id and ``monotonically_increasing_id()``; the
   latter puts the partition id in the upper 31 bits and the row's index
   within the partition in the lower 33 bits;
2. checkpoint that tagged frame, so both passes below see the same rows in
   the same partitions;
3. count rows per partition (one row per partition, a bounded table) and take
   running sums for each partition's first position;
4. position = first position of the partition + index within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campuscard.session import shared_dir

_PID = "_position_pid"
_MID = "_position_mid"


def with_position(df: DataFrame, order_by: Sequence[Column | str], name: str = "position",
                  start: int = 1) -> DataFrame:
    """``df`` with ``name`` = its 1-based (or ``start``-based) place in ``order_by``.

    Rows equal in every ordering column get distinct, adjacent positions in
    an unspecified order.  With an empty ``order_by`` rows are numbered in
    the order they are stored, without a sort.
    """
    spark = df.sparkSession
    shared_dir(spark)
    ordered = df.orderBy(*order_by) if order_by else df
    tagged = (ordered
              .select("*", F.spark_partition_id().alias(_PID),
                      F.monotonically_increasing_id().alias(_MID))
              .checkpoint(eager=True))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted frame: a bounded broadcast.
    offsets = counts.select(_PID, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    index_in_partition = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("_offset") + index_in_partition + F.lit(start)).cast("bigint"))
            .drop(_PID, _MID, "_offset"))


def dense_index(df: DataFrame, column: str, name: str = "idx") -> DataFrame:
    """The distinct non-null values of ``column`` numbered 0..n-1 in ascending order."""
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    return (with_position(distinct, [F.col(column)], name=name, start=0)
            .select(column, F.col(name).cast("int").alias(name)))
