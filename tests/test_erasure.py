"""Customers are erased from every stored version, and sales stay."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans.erasure import erase_customers, store_customer_tables
from starloom.plans.stars import web_star
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from tests.conftest import dataset


def test_erasure_leaves_no_trace_and_no_gap(spark, tmp_path):
    folder = dataset("odd")
    web, extract = web_star(spark, folder), read_table(spark, folder, "customer_extract")
    store = TableStore(spark, str(tmp_path / "wh"), "erasure_test")
    store_customer_tables(web, extract, store)
    keys = web.customer.where("customer_key % 3 = 0").select("customer_key").union(spark.createDataFrame([(-99,), (None,)], "k int"))
    report = {r.table_name: tuple(r)[1:] for r in erase_customers(keys, store).collect()}
    assert report["customer_dim"][1] > 0 and report["web_sales_fact"][1] > 0
    for name, table in (("customer_dim", web.customer), ("customer_extract", extract), ("web_sales_fact", web.fact)):
        before, erased, after = report[name]
        assert before == table.count() and after == before - (0 if name == "web_sales_fact" else erased)
        assert os.listdir(tmp_path / "wh" / "erasure_test" / name) == ["version=2"]
        assert store.table(name).where("customer_key % 3 = 0").join(keys, "customer_key").count() == 0
    fact = store.table("web_sales_fact")
    total = lambda df: df.agg(F.sum(F.col("sales_amount").cast("decimal(20,4)"))).first()[0]
    assert total(fact) == total(web.fact) and fact.columns == web.fact.columns
    again = {r.table_name: r for r in erase_customers(keys, store).collect()}
    assert all(r.rows_erased == 0 and r.rows_before == r.rows_after for r in again.values())


def test_versions_of_other_runs_fail_the_erasure(spark, tmp_path):
    folder = dataset("odd")
    web, extract = web_star(spark, folder), read_table(spark, folder, "customer_extract")
    store_customer_tables(web, extract, TableStore(spark, str(tmp_path / "wh"), "erasure_other"))
    with pytest.raises(RuntimeError, match="versions"):
        erase_customers(web.customer, TableStore(spark, str(tmp_path / "wh"), "erasure_other"))
    assert len(os.listdir(tmp_path / "wh" / "erasure_other" / "customer_dim")) == 2


def test_amounts_that_are_no_money_fail_a_sum(spark):
    from starloom.functions.measures import exact_sum
    amounts = spark.createDataFrame([(0.1,), (0.2,), (None,)], "v double")
    assert amounts.agg(exact_sum("v")).first()[0] == 0.3
    with pytest.raises(Exception, match="no amount of money"):
        amounts.union(spark.createDataFrame([(1e30,)], "v double")).agg(exact_sum("v")).collect()
