"""Running maxima and sums in a chosen order, without a single-task window.

A window ordered over a whole table (or over one hot key) runs in one task.
``prefix_scan`` splits the ordered rows into balanced ranges instead:

1. range-partition on (groups, order) -- sampling keeps ranges even, so a
   group holding a third of all rows spreads over many ranges;
2. scan each (group, range) chunk locally with a window;
3. scan the small table of chunk totals (one row per chunk) to get what
   every chunk inherits from the chunks before it;
4. combine both.

The ranged rows are checkpointed to the shared folder, so the range of
each row is fixed even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.session import materialize, shared_dir, shuffle_partitions


def prefix_scan(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], value: str,
                out_col: str, how: str = "max", inclusive: bool = False) -> DataFrame:
    """Adds ``out_col``: the max or sum of ``value`` over the rows of the same
    group that come before this row in ``order`` (and the row itself if
    ``inclusive``). Null when there are none (max) or 0 (sum)."""
    spark = df.sparkSession
    shared_dir(spark)
    n = max(1, shuffle_partitions(spark))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = materialize(df.repartitionByRange(n, *[F.col(g) for g in groups], *order_cols)
                         .withColumn("__chunk", F.spark_partition_id()))
    agg = F.max if how == "max" else F.sum
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*groups, "__chunk").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = ranged.withColumn("__local", agg(F.col(value)).over(local_w))
    chunks = ranged.groupBy(*groups, "__chunk").agg(agg(F.col(value)).alias("__total"))
    carry_w = (Window.partitionBy(*groups).orderBy("__chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = chunks.withColumn("__carry", agg(F.col("__total")).over(carry_w)).drop("__total")
    joined = local.join(carried, [*groups, "__chunk"], "left")
    if how == "max":
        combined = F.greatest(F.col("__local"), F.col("__carry"))
    else:
        combined = F.coalesce(F.col("__local"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
    return joined.withColumn(out_col, combined).drop("__local", "__carry", "__chunk")
