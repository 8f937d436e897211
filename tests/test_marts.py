"""A star from a flat extract, and the sales mart with its audit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import marts
from starloom.plans.stars import WebStar, web_star
from starloom.sources.store import TableStore
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows


def _flat(spark):
    # Made-up sales: members that differ only in where a NULL stands, and a repeated row.
    customers = [("Ann", None, "N"), ("Ann", "N", None), (None, None, None), ("ann", None, "N")]
    rows = [(i, 1.5 * i, *customers[i % 4], "x", "y", "z", f"p{i % 3}" if i % 5 else None, "c", None, "b") for i in range(60)]
    columns = ", ".join(f"{c} string" for c in (*marts.FLAT_CUSTOMER, *marts.FLAT_PRODUCT))
    return spark.createDataFrame(rows + rows[:7], f"sale_id long, total_amount double, {columns}").repartition(5)


def test_star_from_flat_sales_gives_the_extract_back(spark, tmp_path):
    flat = _flat(spark)
    store = TableStore(spark, str(tmp_path / "wh"), "flat_star")
    star = marts.star_from_flat_sales(flat, store)
    back = star.select(*flat.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, flat.collect()))
    for key, attributes, members in (("customer_key", marts.FLAT_CUSTOMER, 4), ("product_key", marts.FLAT_PRODUCT, 4)):
        assert star.select(key).distinct().count() == star.select(key, *attributes).distinct().count() == members
    assert set(spark.table("flat_star.flat_sales_fact").columns) == {"sale_id", "total_amount", "customer_key", "product_key"}
    # The same extract, dealt out differently, gets the same keys.
    again = marts.star_from_flat_sales(flat.repartition(3), store)
    assert sorted(map(str, again.collect())) == sorted(map(str, star.collect()))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_trusted_sales_mart(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    web, name = web_star(spark, folder), "trusted_" + folder_name.replace(".", "_")
    store = TableStore(spark, str(tmp_path / "wh"), name)
    audit = marts.trusted_sales_mart(web, store)
    assert_same_rows(audit, folder, marts.TRUSTED_SALES_MART_SQL)
    mart = spark.table(f"{name}.trusted_sales")
    assert mart.count() == mart.select("sales_key").distinct().count() == sum(r.loaded_rows for r in audit.collect())
    rejected = spark.table(f"{name}.trusted_sales_rejected")
    assert rejected.count() == sum(r.rejected_rows for r in audit.collect()) and rejected.where("reason IS NULL").count() == 0


def test_delivering_again_leaves_the_mart_unchanged(spark, tmp_path):
    web = web_star(spark, dataset("odd"))
    twice = WebStar({**web.tables(), "web_sales_fact": web.fact.union(web.fact)})
    marts.trusted_sales_mart(web, TableStore(spark, str(tmp_path / "a"), "trusted_once"))
    marts.trusted_sales_mart(twice, TableStore(spark, str(tmp_path / "b"), "trusted_twice"))
    once, again = spark.table("trusted_once.trusted_sales"), spark.table("trusted_twice.trusted_sales")
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_outcomes_that_do_not_add_up_fail_the_run(spark, tmp_path, monkeypatch):
    web = web_star(spark, dataset("odd"))
    store = TableStore(spark, str(tmp_path / "wh"), "trusted_broken")
    outcomes = marts.sales_outcomes
    monkeypatch.setattr(marts, "sales_outcomes", lambda star: outcomes(star).where(F.col("sales_key") % 50 != 0))
    with pytest.raises(RuntimeError, match="do not add up"):
        marts.trusted_sales_mart(web, store)
    assert not spark.catalog.tableExists("trusted_broken.trusted_sales")
