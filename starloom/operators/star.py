"""Star joins: attach dimension attributes to fact rows.

Fact and dimension tables share column names (``region`` lives in both the
retail sale and the customer), so each dimension contributes only the columns
asked for, under the names asked for.  Keys are compared with ``=``: a NULL
key matches nothing, and a dimension key that occurs on several rows yields
one joined row per match, exactly as SQL does.

No join strategy is forced.  Spark broadcasts a dimension only when the
optimizer's size estimate is under ``spark.sql.autoBroadcastJoinThreshold``
(the fixed calendar, promotion and channel dimensions), and falls back to a
sort-merge join otherwise (customers and products grow with the data).  With
adaptive execution on, a hot key on the fact side (a guest account holding a
tenth of all rows) is split by the skew-join rule instead of landing in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.fs import total_size


@dataclass(frozen=True)
class Dim:
    """One dimension of a star join.

    ``fact_key`` is a fact column or expression, ``dim_key`` the dimension's
    key column or expression, and ``columns`` maps output names to dimension
    columns or expressions.  With ``broadcast_limit`` (bytes) the dimension is
    broadcast when the files it reads total at most that many bytes, and joined
    the ordinary way otherwise; without it Spark's own size threshold decides.
    """

    df: DataFrame
    fact_key: str | Column
    dim_key: str | Column
    columns: Mapping[str, str | Column] = field(default_factory=dict)
    broadcast_limit: int | None = None


def fits_broadcast(df: DataFrame, limit_bytes: int) -> bool:
    """Whether the files ``df`` reads total at most ``limit_bytes``.

    The files are an upper bound of what a projection of them holds, so a
    dimension that passes is safe to send to every executor.  The limit counts
    stored (compressed) bytes; held in memory a table takes several times that,
    so choose it with room to spare.  A DataFrame that reads no files (built in
    memory) does not pass.
    """
    files = df.inputFiles()
    if not files:
        return False
    return total_size(df.sparkSession, list(files)) <= limit_bytes


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def star_join(fact: DataFrame, dims: Sequence[Dim], how: str = "inner",
              fact_columns: Sequence[str] | None = None) -> DataFrame:
    """Join a fact to each dimension in turn.

    ``how`` is ``"inner"`` (orphan and NULL keys drop out) or ``"left"``
    (every fact row is kept; unmatched attributes are NULL).  The result has the
    selected fact columns followed by each dimension's columns.
    """
    if how not in ("inner", "left"):
        raise ValueError("star_join supports inner and left joins")
    keep = list(fact_columns) if fact_columns is not None else list(fact.columns)
    dim_cols = [name for d in dims for name in d.columns]
    clash = set(keep) & set(dim_cols)
    if clash or len(set(dim_cols)) != len(dim_cols):
        raise ValueError(f"star_join output names collide: {sorted(clash) or dim_cols}")
    out = fact.select(*keep, *[_as_col(d.fact_key).alias(f"_fk{i}") for i, d in enumerate(dims)])
    for i, d in enumerate(dims):
        fk = f"_fk{i}"
        pk = f"_pk{i}"
        side = d.df.select(_as_col(d.dim_key).alias(pk),
                           *[_as_col(src).alias(name) for name, src in d.columns.items()])
        if d.broadcast_limit is not None and fits_broadcast(d.df, d.broadcast_limit):
            side = F.broadcast(side)
        out = out.join(side, F.col(fk) == F.col(pk), how).drop(pk)
    return out.select(*keep, *dim_cols)
