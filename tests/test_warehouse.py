"""Warehouse jobs: stored tables, reruns, summaries and keyed merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import warehouse
from starloom.plans.stars import conform_web, web_staging
from starloom.sources.store import KeyedTable, TableStore, range_buckets
from starloom.sources.tables import RETAIL_TABLES, read_tables
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_warehouse_build_counts_and_rerun(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    store = TableStore(spark, str(tmp_path / "wh"), "wb_" + folder_name.replace(".", "_"))
    first = warehouse.warehouse_build(web_staging(spark, folder), store)
    assert_same_rows(first, folder, warehouse.WAREHOUSE_BUILD_SQL, ordered=True)
    again = warehouse.warehouse_build(web_staging(spark, folder), store)
    assert first.collect() == again.collect()
    stored = spark.table(store.qualified("date_dim"))
    assert dict(stored.dtypes)["is_holiday"] == "boolean"


def test_strict_key_failure_fails_the_build(spark, tmp_path):
    folder = dataset("sf0.001")
    raw = dict(web_staging(spark, folder))
    # A made-up broken key that the strict rule must reject.
    raw["product_dim"] = raw["product_dim"].withColumn(
        "product_key", F.when(F.col("product_key") == "1", F.lit("x1")).otherwise(F.col("product_key")))
    store = TableStore(spark, str(tmp_path / "wh"), "wb_strict")
    with pytest.raises(Exception, match="strict conversion"):
        warehouse.warehouse_build(raw, store).collect()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_retail_star_load(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    store = TableStore(spark, str(tmp_path / "wh"), "rs_" + folder_name.replace(".", "_"))
    out = warehouse.retail_star_load(read_tables(spark, folder, RETAIL_TABLES), store)
    assert_same_rows(out, folder, warehouse.RETAIL_STAR_LOAD_SQL, ordered=True)
    assert dict(store.table("retail_sale").dtypes)["sale_date"] == "date"


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_monthly_category_summary(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    store = TableStore(spark, str(tmp_path / "wh"), "mcs_" + folder_name.replace(".", "_"))
    out = warehouse.monthly_category_summary(conform_web(web_staging(spark, folder)), store)
    assert_same_rows(out, folder, warehouse.MONTHLY_CATEGORY_SUMMARY_SQL, ordered=True)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_sales_wide_table(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    store = TableStore(spark, str(tmp_path / "wh"), "wide_" + folder_name.replace(".", "_"))
    out = warehouse.sales_wide_table(conform_web(web_staging(spark, folder)), store)
    assert_same_rows(out, folder, warehouse.SALES_WIDE_TABLE_SQL)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_partitioned_fact_store_prunes(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    store = TableStore(spark, str(tmp_path / "wh"), "part_" + folder_name.replace(".", "_"))
    out = warehouse.partitioned_fact_store(conform_web(web_staging(spark, folder)).fact, store)
    assert_same_rows(out, folder, warehouse.PARTITIONED_FACT_STORE_SQL)
    plan = out.where((F.col("sale_year") == 2023) & (F.col("sale_month") == 5))._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "sale_year" in plan


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_fact_upsert_latest_batches_and_replay(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    fact = conform_web(web_staging(spark, folder)).fact
    one = KeyedTable(spark, str(tmp_path / "one"), "sales_key")
    whole = warehouse.fact_upsert_latest(fact, one)
    assert_same_rows(whole, folder, warehouse.FACT_UPSERT_LATEST_SQL)
    # Small buckets, so that batches touch and rewrite only some of them.
    many = KeyedTable(spark, str(tmp_path / "many"), "sales_key", range_buckets(5000))
    batches = list(reversed(warehouse.yearly_batches(fact)))
    split = warehouse.fact_upsert_latest(fact, many, batches)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
    # Merging a batch again changes nothing.
    again = warehouse.fact_upsert_latest(fact, many, batches[:1])
    assert again.exceptAll(whole).count() == 0 and again.count() == whole.count()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_summary_incremental_refresh_equals_rebuild(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    web = conform_web(web_staging(spark, folder))
    table = warehouse.summary_table(spark, str(tmp_path / "summary"))
    out = warehouse.summary_incremental_refresh(web, table)
    assert_same_rows(out, folder, warehouse.MONTHLY_CATEGORY_SUMMARY_SQL)
    # Rerunning the same loads changes nothing.
    again = warehouse.summary_incremental_refresh(web, table)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_summary_refresh_rewrites_only_touched_months(spark, tmp_path):
    import os
    web = conform_web(web_staging(spark, dataset("sf0.001")))
    table = warehouse.summary_table(spark, str(tmp_path / "summary"))
    warehouse.refresh_summary(web, web.fact.where("date_key < 20230000"), table)
    warehouse.refresh_summary(web, web.fact.where("date_key between 20230101 and 20230131"), table)
    written = sorted(n for n in os.listdir(tmp_path / "summary" / "version=2") if n.startswith("bucket="))
    assert written == ["bucket=202301"]


def test_reports_read_the_stored_star(spark, tmp_path):
    from starloom.plans import web
    from starloom.plans.stars import stored_web_star, web_star
    folder = dataset("odd")
    store = TableStore(spark, str(tmp_path / "wh"), "stored_star")
    warehouse.warehouse_build(web_staging(spark, folder), store)
    from_store = web.profit_cube(stored_web_star(store))
    from_raw = web.profit_cube(web_star(spark, folder))
    assert from_store.exceptAll(from_raw).count() == 0 and from_raw.exceptAll(from_store).count() == 0


def test_store_keeps_versions_and_never_drops_managed_tables(spark, tmp_path):
    import os
    store = TableStore(spark, str(tmp_path / "wh"), "guarded")
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.save(df, "t")
    store.save(df.union(df), "t")
    assert sorted(os.listdir(tmp_path / "wh" / "guarded" / "t")) == ["version=1", "version=2"]
    assert store.table("t").count() == 2 and spark.table("guarded.t").count() == 2
    df.write.saveAsTable("guarded.managed_one")
    with pytest.raises(ValueError, match="managed"):
        store.save(df, "managed_one")
    assert spark.table("guarded.managed_one").count() == 1


@pytest.mark.parametrize("split", ["by_file", "by_month_parity_reversed", "single"])
def test_summary_refresh_any_split_equals_rebuild(spark, tmp_path, split):
    web = conform_web(web_staging(spark, dataset("odd")))
    fact = web.fact
    if split == "by_file":
        loads = [fact.where(F.pmod(F.xxhash64("source_file"), F.lit(3)) == i) for i in range(3)]
    elif split == "by_month_parity_reversed":
        parity = F.pmod(F.month("loaded_at"), F.lit(2))
        loads = [fact.where(parity == 1), fact.where(parity == 0)]
    else:
        loads = [fact]
    table = warehouse.summary_table(spark, str(tmp_path / "summary"))
    for load in loads:
        warehouse.refresh_summary(web, load, table)
    stored = table.read()
    assert_same_rows(stored.select("year", "month", "category", "row_count", "qty", "sales", "cost", "profit"),
                     dataset("odd"), warehouse.MONTHLY_CATEGORY_SUMMARY_SQL)
