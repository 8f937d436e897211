"""Pairs of items that occur in the same group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of one group that are paired in one row.
BLOCK_ITEMS = 256


def pairs_within(items: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(a, b) with a < b: once per group for every two items that it holds.

    ``items`` has each (group, item) once, without NULLs. The items of a group larger than
    ``block_items`` are dealt into blocks, and every two blocks meet in a row of their own, so that a
    very large group is paired by many tasks and no row holds more than about two blocks.
    """
    items = items.select(F.col(group).alias("_g"), F.col(item).alias("_i"))
    large = items.groupBy("_g").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_items)).cast("int").alias("_blocks")).where("_blocks > 1")
    dealt = items.join(large, "_g", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64("_i"), F.col("_blocks")).cast("int"))
    # Block x goes to the cells (x, 0) to (x, n - 1), written with the smaller number first.
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cells = dealt.groupBy("_g", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")).agg(
        F.sort_array(F.collect_list(F.when(F.col("_block") <= F.col("_other"), F.col("_i")))).alias("_left"),
        F.sort_array(F.collect_list(F.when(F.col("_block") > F.col("_other"), F.col("_i")))).alias("_right"))
    both = lambda x, y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    inside = F.flatten(F.transform("_left", lambda x, at: F.transform(F.slice("_left", at + 2, F.size("_left")), lambda y: both(x, y))))
    across = F.flatten(F.transform("_left", lambda x: F.transform("_right", lambda y: both(x, y))))
    return cells.select(F.explode(F.when(F.col("_low") == F.col("_high"), inside).otherwise(across)).alias("_p")).select("_p.a", "_p.b")
