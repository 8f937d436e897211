"""Property tests on generated input: cube invariants and the lenient number rule."""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.parsing import lenient_bigint, lenient_double, lenient_int
from starloom.operators import olap
from starloom.operators.olap import Measure

KEYS = st.sampled_from(["a", "b", "c", None])
# Non-empty input only: on empty input a cube has no rows, while a global
# aggregate still has one (covered by the operator tests).
ROWS = st.lists(st.tuples(KEYS, KEYS, st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.integers(-1000, 1000))), min_size=1, max_size=40)
MEASURES = [Measure("n", olap.COUNT_ROWS, cast="bigint"), Measure("s", olap.SUM, "v", cast="bigint"),
            Measure("c", olap.COUNT, "v", cast="bigint"), Measure("lo", olap.MIN, "v"),
            Measure("hi", olap.MAX, "v")]
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SLOW
@given(ROWS)
def test_cube_paths_agree_and_levels_sum_to_total(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, k int, v int")
    dims = ["a", "b", "k"]
    pre = olap.cube(df, dims, MEASURES)
    direct = olap.cube(df, dims, MEASURES, pre_aggregate=False)
    assert _rows(pre) == _rows(direct)
    union = None
    for subset in olap.all_subsets(dims):
        gid = sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in subset)
        part = df.groupBy(*subset).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                       F.sum("v").cast("bigint").alias("s"),
                                       F.count("v").cast("bigint").alias("c"),
                                       F.min("v").alias("lo"), F.max("v").alias("hi"))
        part = part.select(*[F.col(d) if d in subset else F.lit(None).cast(df.schema[d].dataType).alias(d)
                             for d in dims], F.lit(gid).cast("int").alias("grouping_id"),
                           "n", "s", "c", "lo", "hi")
        union = part if union is None else union.unionByName(part)
    assert _rows(pre) == _rows(union)
    levels = {}
    for r in pre.collect():
        levels.setdefault(r["grouping_id"], [0, 0])
        levels[r["grouping_id"]][0] += r["n"]
        levels[r["grouping_id"]][1] += r["s"] or 0
    assert all(v == [len(rows), sum(x[3] or 0 for x in rows)] for v in levels.values())


_GRAMMAR = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _expected_int(text, low, high):
    if text is None:
        return None
    t = text.strip(" ")
    if not _GRAMMAR.fullmatch(t):
        return None
    context = decimal.Context(prec=200, rounding=decimal.ROUND_HALF_UP)
    value = context.quantize(decimal.Decimal(t), decimal.Decimal(1))
    return int(value) if low <= value <= high else None


NUMBER_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,4})?([eE][+-]?[0-9])? ?\Z"),
    st.sampled_from(["", " ", "\t7", "1d", "0x1f", "oops", "n/a", "TBD", ".5", "5.", "-.5", "1e", "--1"]),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(str),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=60))
def test_lenient_numbers_match_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(lenient_int("s").alias("i"), lenient_bigint("s").alias("b"),
                    lenient_double("s").alias("d")).collect()
    for v, r in zip(values, got):
        assert r["i"] == _expected_int(v, -2**31, 2**31 - 1), v
        assert r["b"] == _expected_int(v, -2**63, 2**63 - 1), v
        ok = v is not None and _GRAMMAR.fullmatch(v.strip(" "))
        assert (r["d"] is None) == (not ok), v
        if ok:
            assert r["d"] == float(v.strip(" ")), v


VERSIONS = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 5)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(VERSIONS, st.integers(1, 4), st.randoms(use_true_random=False))
def test_merge_result_does_not_depend_on_batches(spark, tmp_path_factory, versions, parts, rnd):
    import datetime as dt
    from starloom.operators.merge import merge_latest
    from starloom.sources.store import KeyedTable, range_buckets
    # Rows equal in key and load time are copies, as in real re-sent files.
    rows = [(k, f"v{k}-{t}", dt.datetime(2024, 1, 1, t)) for k, t in versions]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    batches = [shuffled[i::parts] for i in range(parts)]
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("merge")), "k", range_buckets(4))
    schema = "k bigint, v string, t timestamp"
    for batch in batches:
        if batch:
            merge_latest(table, spark.createDataFrame(batch, schema), "t")
    merge_latest(table, spark.createDataFrame(batches[0] or rows[:1], schema), "t")  # a replayed batch
    latest = {}
    for k, v, t in rows:
        if k not in latest or t > latest[k][1]:
            latest[k] = (v, t)
    got = {r["k"]: (r["v"], r["t"]) for r in table.read().collect()}
    assert got == latest
