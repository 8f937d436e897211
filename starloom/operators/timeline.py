"""The last known value along a timeline, for groups of any size.

A window partitioned by a group sorts the whole group in one task. Here rows are
range-partitioned on (group, order) instead, so one hot group may fill many partitions. The
last value is looked for inside each partition's slice of a group first; where a slice has none
before a row, it comes from the slices before it. Only groups that cross a partition border
have such a carried value, so there are fewer of them than partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.shared import shared_dir

_PART, _VALUE, _CARRIED = "_slice", "_value", "_carried"


def last_before(df: DataFrame, group: Sequence[str], order: str, value: Column, name: str,
                reverse: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the group's rows before this one.

    Rows are taken in ascending ``order`` (descending with ``reverse``, which gives the next
    value instead); it must be unique within a group. NULL groups count as one group. Rows are
    checkpointed once, so that both steps see the same partitions.
    """
    direction = F.col(order).desc() if reverse else F.col(order).asc()
    keys = [F.col(g).asc() for g in group] + [direction]
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = ranged.withColumn(_VALUE, value).withColumn(_PART, F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(_PART, *group).orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(name, F.last(_VALUE, ignorenulls=True).over(earlier))
    newest = (F.min_by if reverse else F.max_by)(_VALUE, F.when(F.col(_VALUE).isNotNull(), F.col(order)))
    slices = ranged.groupBy(_PART, *group).agg(newest.alias("_newest"))
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn(_CARRIED, F.last("_newest", ignorenulls=True).over(before)) \
        .where(F.col(_CARRIED).isNotNull()).drop("_newest")
    joined = local.join(carried, [local[k].eqNullSafe(carried[k]) for k in (_PART, *group)], "left") \
        .select(local["*"], carried[_CARRIED])
    return joined.withColumn(name, F.coalesce(name, _CARRIED)).drop(_PART, _VALUE, _CARRIED)
