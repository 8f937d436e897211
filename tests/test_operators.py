"""Operators on small rows built here, including NULLs, repeats, ties and empty input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.measures import growth, percent, safe_ratio
from starloom.operators import olap
from starloom.operators.merge import latest_per_key, merge_latest
from starloom.operators.olap import Measure
from starloom.operators.star import Dim, star_join
from starloom.operators.windows import number_within, previous_period, top_k, top_k_within
from starloom.plans import retail
from starloom.plans.stars import RetailStar, with_sale_day
from starloom.sources.store import KeyedTable, hash_buckets

SALES = Measure("sales", olap.SUM, "v", cast="double")
ROWS = Measure("n", olap.COUNT_ROWS, cast="bigint")


def test_cube_on_empty_input(spark):
    empty = spark.createDataFrame([], "a string, b string, v double")
    assert olap.cube(empty, ["a", "b"], [SALES, ROWS]).count() == 0
    total = olap.cube(empty, ["a", "b"], [SALES, ROWS], total_always=True).collect()
    assert len(total) == 1
    assert (total[0]["a"], total[0]["b"], total[0]["grouping_id"], total[0]["sales"], total[0]["n"]) == \
        (None, None, 3, None, 0)


def test_cube_keeps_real_null_apart_from_subtotal(spark):
    df = spark.createDataFrame([("x", None, 1.0), ("x", "p", 2.0), ("y", "p", 4.0)], "a string, b string, v double")
    rows = {(r["a"], r["b"], r["grouping_id"]): r["sales"] for r in olap.cube(df, ["a", "b"], [SALES]).collect()}
    assert rows[("x", None, 0)] == 1.0      # a real NULL b
    assert rows[("x", None, 1)] == 3.0      # b rolled up
    assert rows[(None, None, 3)] == 7.0
    for pre in (True, False):
        direct = olap.cube(df, ["a", "b"], [SALES, ROWS], pre_aggregate=pre)
        assert sorted(map(tuple, direct.collect()), key=str) == \
            sorted(map(tuple, olap.cube(df, ["a", "b"], [SALES, ROWS]).collect()), key=str)


def test_rollup_levels_sum_to_total(spark):
    df = spark.createDataFrame([("c1", "s1", "b1", 1.0), ("c1", "s2", "b1", 2.0), ("c2", None, "b2", 3.0)],
                               "c string, s string, b string, v double")
    out = olap.rollup(df, ["c", "s", "b"], [SALES]).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r["level"], 0.0)
        by_level[r["level"]] += r["sales"]
    assert by_level == {3: 6.0, 2: 6.0, 1: 6.0, 0: 6.0}


def test_star_join_nulls_orphans_and_repeats(spark):
    fact = spark.createDataFrame([(1, 10.0), (2, 20.0), (None, 30.0), (9, 40.0)], "k int, v double")
    # Key 1 occurs twice in the dimension; key 9 is an orphan.
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n")], "k int, name string")
    inner = star_join(fact, [Dim(dim, "k", "k", {"name": "name"})]).collect()
    assert sorted(r["name"] for r in inner) == ["a", "a2", "b"]
    left = star_join(fact, [Dim(dim, "k", "k", {"name": "name"})], how="left").collect()
    assert len(left) == 5 and sum(1 for r in left if r["name"] is None) == 2


def test_rankings_ties_and_top_k(spark):
    df = spark.createDataFrame([("c", 1, 5), ("c", 2, 7), ("c", 3, 7), ("c", 4, 1), ("d", 5, 2)],
                               "cat string, id int, units int")
    ranked = number_within(df, ["cat"], [F.col("units").desc()], "r", "rank").where("cat = 'c'")
    assert sorted((r["id"], r["r"]) for r in ranked.collect()) == [(1, 3), (2, 1), (3, 1), (4, 4)]
    rows = top_k_within(df, ["cat"], [F.col("units").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r["cat"], r["rank_no"], r["id"]) for r in rows) == [("c", 1, 2), ("c", 2, 3), ("d", 1, 5)]
    overall = top_k(df, [F.col("units").desc(), F.col("id").asc()], 3).orderBy("rank_no").collect()
    assert [r["id"] for r in overall] == [2, 3, 1]


def test_previous_period_gap_and_zero(spark):
    df = spark.createDataFrame([("a", 2022, 0.0), ("a", 2023, 5.0), ("a", 2025, 6.0), (None, 2023, 1.0),
                                (None, 2024, 2.0)], "k string, year int, v double")
    out = previous_period(df, ["k"], "year", "v", "prev").withColumn("g", growth("v", "prev"))
    rows = {(r["k"], r["year"]): (r["prev"], r["g"]) for r in out.collect()}
    assert rows[("a", 2023)] == (0.0, None)       # previous year of zero
    assert rows[("a", 2025)] == (None, None)      # gap year not bridged
    assert rows[(None, 2024)] == (1.0, 1.0)       # NULL key is a group


def test_safe_ratio_and_rounding(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (1.0, 8.0)], "a double, b double")
    out = df.select(safe_ratio("a", "b").alias("r"), percent("a", "b", 2).alias("p")).collect()
    assert [r["r"] for r in out] == [None, None, 0.125]
    assert out[2]["p"] == 12.5


def test_latest_per_key_and_merge_replay(spark, tmp_path):
    ts = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, "old", ts[0]), (1, "new", ts[2]), (2, "only", ts[1]), (None, "dropped", ts[2]),
            (2, "only", ts[1])]
    df = spark.createDataFrame(rows, "k bigint, v string, t timestamp")
    latest = {r["k"]: r["v"] for r in latest_per_key(df, "k", "t").collect()}
    assert latest == {1: "new", 2: "only"}
    table = KeyedTable(spark, str(tmp_path / "t"), "k", hash_buckets(4))
    assert merge_latest(table, df.where("v = 'new'"), "t", table_version=1) == 1
    assert merge_latest(table, df.where("v != 'new'"), "t", table_version=2) == 2
    # Replaying batch 1 is a no-op; the stored table keeps the latest versions.
    assert merge_latest(table, df.where("v = 'new'"), "t", table_version=1) == 2
    assert {r["k"]: r["v"] for r in table.read().collect()} == {1: "new", 2: "only"}


def _star(spark, sales_rows):
    sales = spark.createDataFrame(sales_rows, "sale_id bigint, customer_id bigint, product_id bigint, "
                                  "sale_date string, quantity bigint, unit_price double, total_amount double, "
                                  "discount_percent double, sales_rep string, region string")
    # Made-up customers and products; customer 2 occurs twice.
    customers = spark.createDataFrame([(1, "Ann", "X", "R1", "C", "25-34", "S1"),
                                       (2, "Bo", "Y", "R2", "C", None, "S2"),
                                       (2, "Bo", "Y", "R2", "C", None, "S2")],
                                      "customer_id bigint, customer_name string, city string, region string, "
                                      "country string, age_group string, segment string")
    products = spark.createDataFrame([(10, "P", "Cat", "Sub", "B", 5.0, 2.0), (11, "Q", "Cat", "Sub", "B", 5.0, None)],
                                     "product_id bigint, product_name string, category string, "
                                     "subcategory string, brand string, unit_price double, cost double")
    return RetailStar(with_sale_day(sales), customers, products)


def test_retail_edge_cases(spark):
    star = _star(spark, [
        (1, 1, 10, "2024-03-01", 2, 5.0, 10.0, 0.0, "r", "R9"),
        (2, 2, 10, "2024-03-02", 1, 5.0, 0.0, None, "r", "R2"),       # zero amount
        (3, 1, 11, "2024-13-01", 1, 5.0, 490.0, 5.0, "r", "R1"),      # invalid date, NULL cost
        (4, None, 10, None, 1, 5.0, 5.0, 5.0, "r", None),              # NULL customer
        (5, 7, 10, "2023-12-31", 1, 5.0, 5.0, 5.0, "r", None),         # unknown customer
    ])
    detail = {r["total_amount"]: r for r in retail.sales_detail(star).collect()}
    assert set(detail) == {10.0, 0.0}
    assert detail[0.0]["profit_margin_pct"] is None and detail[10.0]["profit_margin_pct"] == 60.0
    kpis = retail.sales_kpis(star, threshold=500.0).collect()
    # Customer 1 in R1 has revenue 500 exactly, which is not above the threshold.
    assert kpis == []
    kpis = retail.sales_kpis(star, threshold=-1.0).collect()
    r1 = [r for r in kpis if r["region"] == "R1"][0]
    assert r1["total_revenue"] == 500.0 and r1["estimated_profit"] == 6.0 and r1["number_of_orders"] == 2
    assert r1["first_sale_date"] == dt.date(2024, 3, 1) and r1["discounted_orders"] == 1
    r2 = [r for r in kpis if r["region"] == "R2"][0]
    assert r2["number_of_orders"] == 1 and r2["total_units_sold"] == 2   # repeated customer row
    cube = {(r["region"], r["category"], r["age_group"], r["grouping_id"]): r["total_orders"]
            for r in retail.sales_cube(star).collect()}
    assert cube[("R2", "Cat", None, 0)] == 2 and cube[(None, None, None, 7)] == 4


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    import os
    from starloom.sources.store import range_buckets
    ts = dt.datetime(2024, 1, 1)
    first = spark.createDataFrame([(k, "a", ts) for k in range(0, 40)], "k bigint, v string, t timestamp")
    table = KeyedTable(spark, str(tmp_path / "t"), "k", range_buckets(10))
    merge_latest(table, first, "t")
    later = spark.createDataFrame([(35, "b", dt.datetime(2024, 1, 2)), (41, "c", ts)],
                                  "k bigint, v string, t timestamp")
    merge_latest(table, later, "t")
    written = sorted(n for n in os.listdir(tmp_path / "t" / "version=2") if n.startswith("bucket="))
    assert written == ["bucket=3", "bucket=4"]
    rows = {r["k"]: r["v"] for r in table.read().collect()}
    assert len(rows) == 41 and rows[35] == "b" and rows[41] == "c" and rows[5] == "a"


def test_range_partitioned_positions_match_window(spark):
    from pyspark.sql import Window
    from starloom.operators.ranking import positions_within, rank_within
    # Made-up rows: one hot group, ties, a NULL group and a NULL value.
    rows = [("hot", i, float(i % 7)) for i in range(300)] + [("small", 1000 + i, 1.0) for i in range(3)] \
        + [(None, 2000, 5.0), (None, 2001, None)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = positions_within(df, ["g"], order, "pos", num_partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    got_rank = rank_within(df, ["g"], "v", "id", "r", num_partitions=5)
    want_rank = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert sorted(map(tuple, got_rank.collect()), key=str) == sorted(map(tuple, want_rank.collect()), key=str)


def test_checked_broadcast_follows_the_size_limit(spark, tmp_path):
    from starloom.operators.star import fits_broadcast
    dim_path = str(tmp_path / "dim")
    spark.createDataFrame([(i, f"n{i}") for i in range(100)], "k int, name string").write.parquet(dim_path)
    dim = spark.read.parquet(dim_path)
    fact = spark.range(1000).select((F.col("id") % 100).cast("int").alias("k"))
    assert fits_broadcast(dim, 10_000_000) and not fits_broadcast(dim, 10)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = star_join(fact, [Dim(dim, "k", "k", {"name": "name"}, broadcast_limit=10_000_000)])
        big = star_join(fact, [Dim(dim, "k", "k", {"name": "name"}, broadcast_limit=10)])
        assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
        assert small.count() == big.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_positions_with_adaptively_sized_ranges(spark):
    from pyspark.sql import Window
    from starloom.operators.ranking import positions_within
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        # Made-up rows: one group far larger than the others.
        rows = [("hot", i, float(i % 11)) for i in range(2000)] + [("cold", 5000 + i, 1.0) for i in range(5)]
        df = spark.createDataFrame(rows, "g string, id int, v double")
        order = [F.col("v").desc(), F.col("id").asc()]
        got = positions_within(df, ["g"], order, "pos")
        want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_merges_do_not_write_large_buckets_again(spark, tmp_path):
    from starloom.operators.merge import MOST_LAYERS
    # Made-up rows: one large load, then small ones that all touch its only bucket.
    table = KeyedTable(spark, str(tmp_path / "t"), "k", hash_buckets(1))
    loads = [[(k, 0) for k in range(1000)]] + [[(n, n), (1000 + n, n), (n + 1, -1)] for n in range(1, MOST_LAYERS + 3)]
    for load in loads:
        merge_latest(table, spark.createDataFrame(load, "k bigint, t bigint"), "t")
    written = sum(spark.read.parquet(str(tmp_path / "t" / f"version={n}")).count() for n in range(1, len(loads) + 1))
    assert written < 1000 + 2 * sum(map(len, loads[1:]))
    assert len(table.layers()[0]) <= MOST_LAYERS
    want = {}
    for k, t in sum(loads, []):
        want[k] = max(t, want.get(k, t))
    assert {r["k"]: r["t"] for r in table.read().collect()} == want and table.read().count() == len(want)


def test_cube_with_distinct_count_repeats_rows_without_holding_them(spark):
    from starloom.operators import olap
    from starloom.operators.olap import Measure
    rows = [("x", 1, 7, 2), ("x", 2, 7, 3), ("y", 1, 7, 1), (None, 1, 8, 1), ("x", 1, None, 5)]
    df = spark.createDataFrame(rows, "a string, b int, v int, n int")
    out = olap.cube(df, ["a", "b"], [Measure("values", olap.COUNT_DISTINCT, "v"), Measure("n", olap.SUM, "n")])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]
    want = df.cube("a", "b").agg(F.grouping_id().cast("int"), F.count_distinct("v"), F.sum("n"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
