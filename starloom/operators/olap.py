"""Summaries, cubes, rollups and grouping sets.

A :class:`Measure` names an aggregate.  Cubes and rollups are computed in two
phases: the rows are first aggregated once at the finest grain (all grouping
columns kept), and only that summary is expanded into the coarser grouping
sets.  Spark's own ``cube`` expands every input row 2^n times before its
partial aggregation; aggregating first does that expansion on the summary,
whose size is bounded by the number of distinct key combinations, not by
the number of fact rows.  The rewrite is exact for sums, counts, minima and
maxima, and for means carried as a sum and a count.  Distinct counts and
sketch estimates carry their own mergeable state (see :class:`Measure`).

``grouping_id`` follows SQL: bit ``n-1-i`` is set when the i-th grouping
column is rolled up, so a real NULL key stays distinct from a subtotal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM = "sum"
COUNT = "count"            # non-NULL values of expr
COUNT_ROWS = "count_rows"  # rows
MIN = "min"
MAX = "max"
MEAN = "mean"              # sum / count of non-NULL values
COUNT_DISTINCT = "count_distinct"
APPROX_DISTINCT = "approx_distinct"
SUM_OF_COUNTS = "sum_of_counts"  # adds partial counts; 0 when there are none
SKETCH_UNION = "sketch_union"    # estimate from a union of HLL sketches held in a column


@dataclass(frozen=True)
class Measure:
    """An aggregate over a column or expression.

    ``cast`` is the output type.  ``lg_k`` sets the sketch size of an
    approximate distinct count (relative standard error about
    1.04 / sqrt(2^lg_k)).
    """

    name: str
    kind: str
    expr: str | Column | None = None
    cast: str | None = None
    lg_k: int = 14

    def column(self) -> Column:
        if self.expr is None:
            return F.lit(1)
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def _typed(m: Measure, c: Column) -> Column:
    return (c.cast(m.cast) if m.cast else c).alias(m.name)


def direct_aggregates(measures: Sequence[Measure]) -> list[Column]:
    """Aggregate expressions computing each measure straight from rows."""
    out = []
    for m in measures:
        x = m.column()
        if m.kind == SUM:
            agg = F.sum(x)
        elif m.kind == COUNT:
            agg = F.count(x)
        elif m.kind == COUNT_ROWS:
            agg = F.count(F.lit(1))
        elif m.kind == MIN:
            agg = F.min(x)
        elif m.kind == MAX:
            agg = F.max(x)
        elif m.kind == MEAN:
            agg = F.avg(x)
        elif m.kind == COUNT_DISTINCT:
            agg = F.count_distinct(x)
        elif m.kind == APPROX_DISTINCT:
            agg = F.hll_sketch_estimate(F.hll_sketch_agg(x, m.lg_k))
        elif m.kind == SUM_OF_COUNTS:
            agg = F.coalesce(F.sum(x), F.lit(0))
        elif m.kind == SKETCH_UNION:
            agg = F.hll_sketch_estimate(F.hll_union_agg(x))
        else:
            raise ValueError(f"unknown measure kind {m.kind!r}")
        out.append(_typed(m, agg))
    return out


def summarize(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[Measure]) -> DataFrame:
    """One row per key combination with every measure (NULL keys form groups)."""
    return df.groupBy(*keys).agg(*direct_aggregates(measures))


def _partial_columns(m: Measure, i: int) -> list[tuple[str, Column]]:
    x = m.column()
    p = f"_p{i}"
    if m.kind in (SUM, SUM_OF_COUNTS):
        return [(p, F.sum(x))]
    if m.kind in (COUNT,):
        return [(p, F.count(x))]
    if m.kind == COUNT_ROWS:
        return [(p, F.count(F.lit(1)))]
    if m.kind == MIN:
        return [(p, F.min(x))]
    if m.kind == MAX:
        return [(p, F.max(x))]
    if m.kind == MEAN:
        return [(p + "s", F.sum(x.cast("double"))), (p + "c", F.count(x))]
    if m.kind == APPROX_DISTINCT:
        return [(p, F.hll_sketch_agg(x, m.lg_k))]
    if m.kind == SKETCH_UNION:
        return [(p, F.hll_union_agg(x))]
    raise ValueError(f"measure kind {m.kind!r} cannot be pre-aggregated")


def _merge_column(m: Measure, i: int) -> Column:
    p = f"_p{i}"
    if m.kind == SUM:
        agg = F.sum(p)
    elif m.kind in (COUNT, COUNT_ROWS, SUM_OF_COUNTS):
        agg = F.coalesce(F.sum(p), F.lit(0))
    elif m.kind == MIN:
        agg = F.min(p)
    elif m.kind == MAX:
        agg = F.max(p)
    elif m.kind == MEAN:
        agg = F.try_divide(F.sum(p + "s"), F.sum(p + "c").cast("double"))
    elif m.kind in (APPROX_DISTINCT, SKETCH_UNION):
        agg = F.hll_sketch_estimate(F.hll_union_agg(p))
    else:
        raise ValueError(m.kind)
    return _typed(m, agg)


_REAGGREGATE = {SUM: SUM, COUNT: COUNT_ROWS, COUNT_ROWS: COUNT_ROWS, MIN: MIN, MAX: MAX,
                APPROX_DISTINCT: SKETCH_UNION, SKETCH_UNION: SKETCH_UNION}


def pre_aggregate(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
                  ) -> tuple[DataFrame, list[Measure]]:
    """Aggregate ``df`` by ``keys`` into partial results; return them with the measures that finish the job.

    Used to aggregate between joins: the partial rows can be joined to a further
    dimension (a repeated dimension row multiplies sums and counts exactly as it
    would the fact rows) and then aggregated with the returned measures.
    Sums, counts, minima, maxima and approximate distinct counts (as HLL
    sketches, which merge) can be carried this way; exact distinct counts cannot.
    """
    cols = []
    finish = []
    for i, m in enumerate(measures):
        if m.kind not in _REAGGREGATE:
            raise ValueError(f"measure kind {m.kind!r} cannot be carried through a pre-aggregate")
        _, agg = _partial_columns(m, i)[0]
        partial = f"_pre_{m.name}"
        cols.append(agg.alias(partial))
        if m.kind in (COUNT, COUNT_ROWS):
            finish.append(Measure(m.name, SUM_OF_COUNTS, partial, m.cast))
        else:
            finish.append(Measure(m.name, _REAGGREGATE[m.kind], partial, m.cast))
    return df.groupBy(*keys).agg(*cols), finish


def _grouping_id(dims: Sequence[str], name: str) -> Column:
    return F.grouping_id(*dims).cast("int").alias(name)


def _distinct_sets(df: DataFrame, dims: list[str], sets: list[list[str]], measures: Sequence[Measure],
                   distinct: Measure, grouping_id: str | None) -> DataFrame:
    """Grouping sets with one distinct count.

    Each row is repeated once per set and sent to the task of its cell and value; only there are
    equal values joined. Joining them before would hold nearly all repeated rows of a task in memory,
    as few are equal.
    """
    others = [(i, m) for i, m in enumerate(measures) if m is not distinct]
    inputs = {f"_x{i}": m.column() for i, m in others}
    types = df.schema
    cells = F.array(*[F.struct(*[(F.col(d) if d in s else F.lit(None).cast(types[d].dataType)).alias(f"_d{j}") for j, d in enumerate(dims)],
                               F.lit(sum(1 << (len(dims) - 1 - j) for j, d in enumerate(dims) if d not in s)).alias("_set"))
                      for s in sets])
    cell = [*(f"_d{j}" for j in range(len(dims))), "_set"]
    rows = df.select(F.explode(cells).alias("_cell"), distinct.column().alias("_value"), *[x.alias(n) for n, x in inputs.items()]) \
        .select("_cell.*", "_value", *inputs)
    partials = [c.alias(n) for i, m in others for n, c in _partial_columns(replace(m, expr=f"_x{i}"), i)]
    per_value = rows.repartition(*cell, "_value").groupBy(*cell, "_value").agg(F.count(F.lit(1)).alias("_rows"), *partials)
    out = per_value.groupBy(*cell).agg(*[_typed(m, F.count("_value")) if m is distinct else _merge_column(m, i)
                                         for i, m in enumerate(measures)])
    return out.select(*[F.col(f"_d{j}").alias(d) for j, d in enumerate(dims)],
                      *([F.col("_set").cast("int").alias(grouping_id)] if grouping_id else []), *[m.name for m in measures])


def grouping_sets(df: DataFrame, dims: Sequence[str], sets: Sequence[Sequence[str]],
                  measures: Sequence[Measure], grouping_id: str | None = "grouping_id",
                  pre_aggregate: bool = True, total_always: bool = False) -> DataFrame:
    """Aggregate ``df`` over each grouping set of ``dims``.

    Columns outside a set are NULL in its rows.  With ``pre_aggregate`` the rows
    are summarized at the finest grain first (see the module notes); distinct
    counts are taken from the rows (see :func:`_distinct_sets`).  With ``total_always`` the empty grouping set
    yields its single row even when ``df`` is empty, as a global aggregate does.
    """
    dims = list(dims)
    sets = [list(s) for s in sets]
    distinct = [m for m in measures if m.kind == COUNT_DISTINCT]
    needs_direct = bool(distinct)
    empty_set_requested = any(len(s) == 0 for s in sets)
    grouped_sets = [s for s in sets if s] if total_always else sets

    if pre_aggregate and not needs_direct:
        partials = [(n, c) for i, m in enumerate(measures) for n, c in _partial_columns(m, i)]
        base = df.groupBy(*dims).agg(*[c.alias(n) for n, c in partials])
        final = [_merge_column(m, i) for i, m in enumerate(measures)]
    else:
        base = df
        final = direct_aggregates(measures)

    gid = [_grouping_id(dims, grouping_id)] if grouping_id else []
    parts: list[DataFrame] = []
    if grouped_sets and len(distinct) == 1:
        parts.append(_distinct_sets(base, dims, grouped_sets, measures, distinct[0], grouping_id))
    elif grouped_sets:
        parts.append(base.groupingSets(grouped_sets, *dims).agg(*final, *gid)
                     .select(*dims, *([grouping_id] if grouping_id else []),
                             *[m.name for m in measures]))
    if total_always and empty_set_requested:
        total = base.agg(*final)
        total = total.select(*[F.lit(None).cast(df.schema[d].dataType).alias(d) for d in dims],
                             *([F.lit((1 << len(dims)) - 1).cast("int").alias(grouping_id)]
                               if grouping_id else []),
                             *[m.name for m in measures])
        parts.append(total)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_subsets(dims: Sequence[str]) -> list[list[str]]:
    """The 2^n grouping sets of a cube, finest first."""
    n = len(dims)
    return [[d for j, d in enumerate(dims) if not (mask >> (n - 1 - j)) & 1]
            for mask in range(1 << n)]


def hierarchy_sets(dims: Sequence[str]) -> list[list[str]]:
    """The n+1 grouping sets of a rollup along a hierarchy, finest first."""
    return [list(dims[:k]) for k in range(len(dims), -1, -1)]


def cube(df: DataFrame, dims: Sequence[str], measures: Sequence[Measure],
         grouping_id: str | None = "grouping_id", pre_aggregate: bool = True,
         total_always: bool = False) -> DataFrame:
    """All 2^n grouping sets of ``dims``; a set appears when it has rows."""
    return grouping_sets(df, dims, all_subsets(dims), measures, grouping_id,
                         pre_aggregate, total_always)


def rollup(df: DataFrame, dims: Sequence[str], measures: Sequence[Measure],
           level: str = "level", pre_aggregate: bool = True) -> DataFrame:
    """Hierarchical subtotals; ``level`` is the number of grouping columns kept."""
    out = grouping_sets(df, dims, hierarchy_sets(dims), measures, "_gid", pre_aggregate)
    n = len(dims)
    return out.select(*dims, (F.lit(n) - F.bit_count("_gid")).cast("int").alias(level),
                      *[m.name for m in measures])


def label_totals(key: str | Column, label: str) -> Column:
    """A subtotal or NULL key shown as a text label, e.g. 'ALL Regions'."""
    c = F.col(key) if isinstance(key, str) else key
    return F.coalesce(c.cast("string"), F.lit(label))
