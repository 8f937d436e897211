"""The customer history under any order of merges, and sales by tier."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.timeline import last_before
from starloom.plans import customers
from starloom.plans.stars import web_star
from starloom.sources.tables import read_table
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _same(a, b):
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_history_of_all_deliveries(spark, folder_name, tmp_path):
    extract = read_table(spark, dataset(folder_name), "customer_extract")
    table = customers.history_table(spark, str(tmp_path / "history"), 4)
    history = customers.customer_dim_history(table, extract)
    assert_same_rows(history, dataset(folder_name), customers.CUSTOMER_DIM_HISTORY_SQL)
    # A second run finds nothing new and writes nothing.
    _same(customers.customer_dim_history(table, extract), history)
    assert table.current_version() == 1


def test_merge_order_and_repeats_do_not_matter(spark, tmp_path):
    extract = read_table(spark, dataset("odd"), "customer_extract")
    batches = [extract.where(F.pmod(F.xxhash64("customer_key", "loaded_at"), F.lit(3)) == i) for i in (2, 0, 1)]
    table = customers.history_table(spark, str(tmp_path / "history"), 4)
    for batch in [*batches, batches[0]]:
        customers.merge_deliveries(table, batch)
    assert_same_rows(customers.customer_versions(table), dataset("odd"), customers.CUSTOMER_DIM_HISTORY_SQL)


def test_late_delivery_splits_a_period(spark, tmp_path):
    # Made-up deliveries of one customer: Gold is confirmed on the 3rd, then Silver on the 2nd turns up.
    def delivery(day: int, tier: str):
        return spark.sql(f"SELECT 7L AS customer_key, 'n' AS customer_full_name, NULL AS gender, NULL AS age, 'r' AS region, 'c' AS city, "
                         f"'p' AS postal_code, '{tier}' AS loyalty_tier, 'card' AS preferred_payment, TIMESTAMP '2024-01-0{day}' AS loaded_at")

    table = customers.history_table(spark, str(tmp_path / "history"), 1)
    periods = lambda: [(r.loyalty_tier, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
                       for r in customers.customer_versions(table).orderBy("valid_from").collect()]
    customers.merge_deliveries(table, delivery(1, "Gold").union(delivery(3, "Gold")))
    assert periods() == [("Gold", 1, None, True)]
    customers.merge_deliveries(table, delivery(2, "Silver"))
    assert periods() == [("Gold", 1, 2, False), ("Silver", 2, 3, False), ("Gold", 3, None, True)]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_sales_by_tier(spark, folder_name):
    folder = dataset(folder_name)
    fact = web_star(spark, folder).fact
    result = customers.sales_by_tier_at_sale(fact, read_table(spark, folder, "customer_extract"))
    assert_same_rows(result, folder, customers.SALES_BY_TIER_AT_SALE_SQL)
    assert sum(r.line_count for r in result.collect()) == fact.count()


@pytest.mark.parametrize("reverse", [False, True])
def test_last_value_crosses_partitions(spark, reverse):
    # One hot group over many partitions, with long stretches that carry no value.
    rows = [(None if i % 10 == 9 else i % 10 == 8, i, i if i % 97 == 0 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "g boolean, t int, v int")
    got = {r.t: r.before for r in last_before(df, ["g"], "t", F.col("v"), "before", reverse, num_partitions=7).collect()}
    for g, t, _ in rows:
        others = [(u, v) for h, u, v in rows if h == g and v is not None and (u > t if reverse else u < t)]
        assert got[t] == ((min if reverse else max)(others)[1] if others else None)
