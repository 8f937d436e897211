"""Streaming loads: final results equal the batch results, and restarts lose or repeat nothing."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans.stars import web_staging
from starloom.plans.warehouse import FACT_UPSERT_LATEST_SQL
from starloom.sources.store import KeyedTable, VersionedTable, range_buckets
from starloom.streaming import fact_stream as fs
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows

def _split_fact_files(spark, folder, target, parts):
    """Write the raw fact of ``folder`` as ``parts`` files in arrival (loaded_at) order."""
    raw = web_staging(spark, folder)["web_sales_fact"]
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "sales_key")))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{target}/_tmp_{p}"))
    return raw


def _move_part(target, p):
    import glob
    import shutil
    src = glob.glob(f"{target}/_tmp_{p}/*.parquet")[0]
    shutil.copy(src, f"{target}/web_sales_fact_{p:03d}.parquet")


def test_incremental_load_resumes_without_loss(spark, tmp_path):
    folder = dataset("odd")
    landing = str(tmp_path / "landing")
    _split_fact_files(spark, folder, landing, 3)
    table = KeyedTable(spark, str(tmp_path / "table"), "sales_key", range_buckets(2000))
    checkpoint = str(tmp_path / "cp")
    for p in (1, 2):
        _move_part(landing, p)
    fs.incremental_fact_load(fs.fact_stream(spark, landing, max_files_per_trigger=1), table, checkpoint)
    first_version = table.current_version()
    # A restart after new files arrive continues with them only.
    _move_part(landing, 3)
    out = fs.incremental_fact_load(fs.fact_stream(spark, landing, max_files_per_trigger=1), table, checkpoint)
    assert table.current_version() == first_version + 1
    assert_same_rows(out, folder, FACT_UPSERT_LATEST_SQL)


def test_streaming_daily_sales_and_resume(spark, tmp_path):
    folder = dataset("odd")
    landing = str(tmp_path / "landing")
    _split_fact_files(spark, folder, landing, 2)
    table = VersionedTable(spark, str(tmp_path / "table"))
    checkpoint = str(tmp_path / "cp")
    _move_part(landing, 1)
    fs.streaming_daily_sales(fs.fact_stream(spark, landing), table, checkpoint)
    _move_part(landing, 2)
    out = fs.streaming_daily_sales(fs.fact_stream(spark, landing), table, checkpoint)
    assert_same_rows(out, folder, fs.DAILY_SALES_SQL)


def test_streaming_arrival_windows(spark, tmp_path):
    folder = dataset("sf0.01")
    table = VersionedTable(spark, str(tmp_path / "table"))
    out = fs.streaming_arrival_windows(fs.fact_stream(spark, folder), table, str(tmp_path / "cp"))
    assert_same_rows(out, folder, fs.ARRIVAL_WINDOWS_SQL)


def test_continuous_mode_returns_a_running_query(spark, tmp_path):
    folder = dataset("sf0.001")
    query = fs.streaming_daily_sales(fs.fact_stream(spark, folder), VersionedTable(spark, str(tmp_path / "t")),
                                     str(tmp_path / "cp"), every="1 second")
    try:
        query.processAllAvailable()
        assert VersionedTable(spark, str(tmp_path / "t")).read().count() > 0
    finally:
        query.stop()
