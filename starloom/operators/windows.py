"""Rankings, top-k, period-over-period growth and running measures.

These operators run on aggregated rows (one row per product, per month, per
region and year), so a window partition holds one group's summary rows, not
its fact rows.  Top-k filters are written as ``row_number() <= k`` so that
Spark plans a ``WindowGroupLimit``: each task keeps only k rows per group
before the shuffle, and a group holding a third of all rows costs no more to
rank than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def number_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                  name: str, method: str = "row_number") -> DataFrame:
    """Add a position within each partition: ``row_number``, ``rank`` or ``dense_rank``."""
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    return df.withColumn(name, fn().over(w).cast("int"))


def top_k_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                 k: int, name: str = "rank_no") -> DataFrame:
    """The first k rows of each partition by ``order_by``, numbered 1..k in ``name``."""
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k) \
             .withColumn(name, F.col(name).cast("int"))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank_no") -> DataFrame:
    """The first k rows overall, numbered 1..k.

    The limit runs first as a distributed top-k (each task keeps k rows);
    only those k rows are numbered.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def preview(df: DataFrame, order_by: Sequence[Column], n: int, position: str = "preview_pos",
            remaining: str = "remaining_rows") -> DataFrame:
    """The first n rows of ``df`` in ``order_by`` order, numbered, with the number of rows left.

    The head is a distributed top-n (each task keeps n rows) and the total one
    scalar count; the table itself is never gathered.
    """
    total = df.count()
    shown = min(n, total)
    head = top_k(df, order_by, n, position)
    return (head.select(position, *df.columns, F.lit(total - shown).cast("bigint").alias(remaining))
            .orderBy(position))


def previous_period(df: DataFrame, keys: Sequence[str], period: str, value: str,
                    name: str) -> DataFrame:
    """Add the value of the same keys in period - 1, NULL when that period has no row.

    A gap is not bridged: the row after a missing period gets NULL.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(period))
    prev_period = F.lag(F.col(period)).over(w)
    prev_value = F.lag(F.col(value)).over(w)
    return df.withColumn(name, F.when(prev_period == F.col(period) - 1, prev_value))


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over this and all earlier rows of the same keys."""
    w = (Window.partitionBy(*_cols(keys)).orderBy(F.col(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def moving_average(df: DataFrame, keys: Sequence[str], order: str, value: str, rows: int,
                   name: str) -> DataFrame:
    """Add the mean of ``value`` over this row and up to ``rows - 1`` preceding rows."""
    w = (Window.partitionBy(*_cols(keys)).orderBy(F.col(order))
         .rowsBetween(-(rows - 1), Window.currentRow))
    return df.withColumn(name, F.avg(value).over(w))


def share_of_total(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``value`` divided by its total over rows with equal ``keys``."""
    w = Window.partitionBy(*_cols(keys))
    return df.withColumn(name, F.try_divide(F.col(value), F.sum(value).over(w)))
