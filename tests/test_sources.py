"""Shared work folder, file listing and stored-table registration."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.sources.fs import exists, list_names, touch
from starloom.sources.shared import run_folder, shared_dir
from starloom.sources.store import TableStore, VersionedTable


def test_shared_dir_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder.startswith(spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/"))
    assert run_folder(spark, "x") != run_folder(spark, "x")


def test_listing_and_markers(spark, tmp_path):
    touch(spark, str(tmp_path / "a.txt"), "hello")
    os.makedirs(tmp_path / "sub")
    names = {(n, is_dir) for n, _, is_dir in list_names(spark, str(tmp_path))}
    assert names == {("a.txt", False), ("sub", True)}
    assert exists(spark, str(tmp_path / "a.txt")) and not exists(spark, str(tmp_path / "b.txt"))
    assert list_names(spark, str(tmp_path / "missing")) == []
    assert (tmp_path / "a.txt").read_text() == "hello"


def test_partitioned_table_is_registered_with_its_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"), "parts")
    df = spark.createDataFrame([(1, 2023), (2, 2024), (3, None)], "k int, y int")
    store.save(df, "by_year", partition_by=["y"])
    table = spark.table("parts.by_year")
    assert table.count() == 3 and table.where(F.col("y") == 2024).count() == 1
    assert table.where(F.col("y").isNull()).count() == 1


def test_versioned_table_ignores_uncommitted_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None and table.current_version() is None
    table.write_version(spark.createDataFrame([(1,)], "a int"), 1)
    # A version folder without a success marker, as a stopped write leaves it.
    os.makedirs(tmp_path / "t" / "version=2")
    (tmp_path / "t" / "version=2" / "part-0.parquet").write_bytes(b"partial")
    assert table.current_version() == 1 and table.read().count() == 1
