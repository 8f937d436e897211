"""Exact distinct counts per group, together with other re-aggregable measures.

A hot group (a guest account holding a tenth of all rows, a dominant region)
does not concentrate its distinct values in one task here.  For an aggregate
with one distinct column, Spark plans two shuffles: the first is keyed by
(group, value), so a hot group's values spread over all tasks and are
deduplicated there; the second is keyed by the group alone and carries one
partial count per task and group.  No salting is needed, and adding a salt
would only add a third shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def distinct_count_by(df: DataFrame, keys: Sequence[str], value: str, name: str,
                      extra: Sequence[tuple[str, str, Column]] = ()) -> DataFrame:
    """Per ``keys``: the exact number of distinct non-NULL ``value`` plus other measures.

    ``extra`` holds ``(name, function, expression)`` triples where ``function``
    is ``sum``, ``min`` or ``max``.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(value)).cast("bigint").alias(name),
                                 *[_MERGE[m](e).alias(n) for n, m, e in extra])
