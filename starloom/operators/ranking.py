"""Row numbers, ranks and running sums within groups that may be very large.

A window partitioned by a group sorts the whole group in one task, so a
group holding a third of all rows (one dominant category among billions of
products) would run on a single core.  Here the rows are range-partitioned
on (group, order) instead: each range partition holds a contiguous slice of
the global order, possibly several slices of one hot group.  Running sums
(of 1 for a row number) are taken inside each (partition, group) slice, the
slice totals are summed in partition order to give each slice its offset,
and the result is offset + local running sum.  Every step is spread evenly
over the tasks; the only grouped window runs over the slice totals, at most
one row per partition and group.

The ranged rows are checkpointed to the shared folder, so both sides of the
offset join see the same slices.  Were they planned separately, each side could
sample boundaries of its own, and rows would miss their slice or get the offset
of another one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.shared import shared_dir

_PART = "_range_part"
_LOCAL = "_local_pos"
_OFFSET = "_slice_offset"


def cumulative_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str,
                      value: Column | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running sum of ``value`` (or running count of rows) over
    (partition by ``group`` order by ``order``), this row included.

    ``order`` must make the order total (end it with a unique key).
    """
    amount = value if value is not None else F.lit(1)
    sort_keys = [*[F.col(g).asc() for g in group], *order]
    # Without an explicit count, adaptive execution sizes the range partitions and
    # may merge neighbours; merged partitions stay contiguous, so offsets still add up.
    ranged = (df.repartitionByRange(num_partitions, *sort_keys) if num_partitions
              else df.repartitionByRange(*sort_keys))
    shared_dir(df.sparkSession)
    ranged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn("_amount", amount).checkpoint()
    running = Window.partitionBy(_PART, *group).orderBy(*order) \
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_LOCAL, F.sum("_amount").over(running))
    slices = local.groupBy(_PART, *group).agg(F.sum("_amount").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn(_OFFSET, F.sum("_n").over(earlier)).drop("_n")
    keys = [_PART, *group]
    joined = local.join(offsets, [local[k].eqNullSafe(offsets[k]) for k in keys], "inner") \
                  .select(local["*"], offsets[_OFFSET])
    total = F.col(_LOCAL) + F.coalesce(F.col(_OFFSET), F.lit(0).cast(joined.schema[_LOCAL].dataType))
    return joined.withColumn(name, total).drop(_PART, _LOCAL, _OFFSET, "_amount")


def positions_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = row_number() over (partition by ``group`` order by ``order``).

    ``order`` must make the order total (end it with a unique key), as a
    row number needs.
    """
    out = cumulative_within(df, group, order, name, None, num_partitions)
    return out.withColumn(name, F.col(name).cast("int"))


def rank_within(df: DataFrame, group: Sequence[str], value: str, tie_breaker: str, name: str,
                descending: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = rank() over (partition by ``group`` order by ``value``): 1, 2, 2, 4.

    The rank of a row is the first position of its tie group, so positions are
    computed with ``tie_breaker`` completing the order, and the least position
    per (group, value) is taken with an aggregate, which stays spread out even
    when many rows share one value.
    """
    v = F.col(value).desc() if descending else F.col(value).asc()
    positioned = positions_within(df, group, [v, F.col(tie_breaker).asc()], "_pos", num_partitions)
    firsts = positioned.groupBy(*group, value).agg(F.min("_pos").alias(name))
    keys = [*group, value]
    return positioned.join(firsts, [positioned[k].eqNullSafe(firsts[k]) for k in keys], "inner") \
                     .select(positioned["*"], firsts[name]).drop("_pos")
