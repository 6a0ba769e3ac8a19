"""Order-dependent numbering without funnelling rows into one task.

``row_number()`` over an unpartitioned window, or over a window whose
partition is a hot key, sends those rows to a single task.  The helpers
here number rows the way large sorts are numbered in Spark:

1. range-partition and sort on the order columns (many tasks);
2. tag each row with its partition and position inside the partition;
3. count rows per partition (one tiny row per partition) and turn the
   counts into offsets;
4. add the offset of the row's partition (a broadcast of one row per
   partition, a size bounded by the partition count, not the data).

The sorted, tagged rows are checkpointed to the shared checkpoint folder,
so the counting pass and the numbering pass see the same partitions even
if an executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.session import checkpoint_root

_PID = "__pid"
_POS = "__pos"


def _order_exprs(order: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence, name: str = "row_id",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ascending, nulls first).

    Give a total order for a deterministic result.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    exprs = _order_exprs(order)
    tagged = (df.repartitionByRange(n, *exprs)
              .sortWithinPartitions(*exprs)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    # Position inside the partition: monotonically_increasing_id packs the
    # partition id in the upper bits and the row index in the lower 33.
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), _PID, "left")
    return numbered.select(
        *[c for c in df.columns],
        (F.coalesce(F.col("__offset"), F.lit(0)) + local + F.lit(1)).alias(name))


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence,
                         name: str = "row_id") -> DataFrame:
    """Add ``name`` = 1..n inside each group, following ``order``.

    A hot group is spread over many tasks: rows are numbered globally in
    (groups, order) order, and each group's first number, found with a
    partially aggregated ``min``, is subtracted.
    """
    numbered = number_rows(df, [*groups, *order], "__global")
    starts = numbered.groupBy(*[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)]).agg(
        F.min("__global").alias("__start"))
    joined = numbered.join(
        starts, [numbered[g].eqNullSafe(starts[f"__g{i}"]) for i, g in enumerate(groups)], "inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (numbered["__global"] - starts["__start"] + F.lit(1)).alias(name))
