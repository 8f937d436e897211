"""Data-quality jobs: reference SQL, brute-force profiles and row-count laws."""

from __future__ import annotations

import pytest

from starloom.plans import quality
from starloom.plans.stars import conform_web, retail_star, web_staging
from starloom.sources.store import TableStore
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_staging_quality_report(spark, folder_name):
    folder = dataset(folder_name)
    df = quality.staging_quality_report(web_staging(spark, folder))
    assert_same_rows(df, folder, quality.STAGING_QUALITY_REPORT_SQL)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_dimension_duplicate_keys(spark, folder_name):
    folder = dataset(folder_name)
    df = quality.dimension_duplicate_keys(conform_web(web_staging(spark, folder)), retail_star(spark, folder))
    assert_same_rows(df, folder, quality.DIMENSION_DUPLICATE_KEYS_SQL)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_orphan_fact_keys(spark, folder_name):
    folder = dataset(folder_name)
    df = quality.orphan_fact_keys(conform_web(web_staging(spark, folder)), retail_star(spark, folder))
    assert_same_rows(df, folder, quality.ORPHAN_FACT_KEYS_SQL)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_fact_exact_dedup_matches_and_is_idempotent(spark, folder_name):
    folder = dataset(folder_name)
    raw = web_staging(spark, folder)["web_sales_fact"]
    once = quality.fact_exact_dedup(raw)
    assert_same_rows(once, folder, quality.FACT_EXACT_DEDUP_SQL)
    assert quality.fact_exact_dedup(once).count() == once.count()


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_fact_quarantine_partitions_every_row(spark, folder_name, tmp_path):
    folder = dataset(folder_name)
    web = conform_web(web_staging(spark, folder))
    store = TableStore(spark, str(tmp_path / "wh"), "quarantine_test")
    bad = quality.fact_quarantine(web, store)
    assert_same_rows(bad, folder, quality.FACT_QUARANTINE_SQL)
    clean = spark.table("quarantine_test.web_sales_fact_clean")
    assert clean.count() + bad.count() == web.fact.count()
    rejected = spark.table("quarantine_test.web_sales_fact_quarantine")
    assert rejected.count() == bad.count() and rejected.where("reason IS NULL").count() == 0
    assert clean.where("reason IS NOT NULL").count() == 0
    tables = {t.name: t.tableType for t in spark.catalog.listTables("quarantine_test")}
    assert tables["web_sales_fact_clean"] == tables["web_sales_fact_quarantine"] == "EXTERNAL"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_compares_rows_only_where_equal_ones_meet(spark):
    raw = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), (" a", 1)], "x string, y int")
    out = quality.fact_exact_dedup(raw)
    assert "Aggregate" not in _plan(out).rsplit("Exchange", 1)[1]
    assert sorted(map(tuple, out.collect()), key=str) == [(" a", 1), ("a", 1), ("a", None)]


def test_rows_of_a_frequent_key_are_not_sorted(spark):
    from starloom.operators.quality import key_exists
    rows = spark.createDataFrame([(1,)] * 50 + [(2,), (None,)], "k int")
    out = key_exists(rows, "k", spark.createDataFrame([(1,), (1,), (None,)], "d int"), "d", "known")
    assert "ShuffledHashJoin" in _plan(out) and "SortMergeJoin" not in _plan(out)
    assert sorted(map(tuple, out.distinct().collect()), key=str) == [(1, True), (2, False), (None, False)] and out.count() == 52
