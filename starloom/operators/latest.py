"""The latest version of each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``version``.

    Rows with equal key and version are expected to be identical; any one of
    them is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    keyed = df.where(present)
    best = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
