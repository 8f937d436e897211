"""Comparing report runs, and uneven CSV deliveries. All rows and files are made up for the tests."""

from __future__ import annotations

import pytest

from starloom.plans.runs import compare_runs, csv_delivery_load, report_run_comparison
from starloom.sources.csv import write_csv
from starloom.sources.store import TableStore

SCHEMA = "region string, shop int, units long, revenue double"


def _changes(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_between_two_runs(spark, tmp_path):
    earlier = spark.createDataFrame([("N", 1, 5, 10.0), ("N", 2, 1, 0.1), (None, 3, 7, None), ("S", None, 2, 2.0), ("W", 9, 1, 1.0)], SCHEMA)
    new = spark.createDataFrame([("N", 1, 6, 10.0), ("N", 2, 1, 0.1 + 1e-17), (None, 3, 7, 0.0), ("S", None, 2, 2.0), ("E", 4, None, 3.0)], SCHEMA)
    expected = _changes(spark.createDataFrame([
        ("N", 1, "units", "changed", 5.0, 6.0), (None, 3, "revenue", "changed", None, 0.0), ("W", 9, "units", "removed", 1.0, None),
        ("W", 9, "revenue", "removed", 1.0, None), ("E", 4, "units", "added", None, None), ("E", 4, "revenue", "added", None, 3.0)],
        "region string, shop int, measure string, change string, earlier_value double, new_value double"))
    assert _changes(compare_runs(earlier, new, ["region", "shop"])) == expected
    write_csv(earlier, str(tmp_path / "earlier.csv"))
    assert _changes(report_run_comparison(new, str(tmp_path / "earlier.csv"), ["region", "shop"])) == expected
    assert compare_runs(new, new, ["region", "shop"]).count() == 0
    assert compare_runs(earlier, new, ["region", "shop"], tolerance=0.2).where("measure = 'units' AND change = 'changed'").count() == 0


def test_repeated_key_fails_the_comparison(spark):
    once = spark.createDataFrame([(None, 1, 5, 1.0)], SCHEMA)
    with pytest.raises(Exception, match="more than once in the new run"):
        compare_runs(once, once.union(once), ["region", "shop"]).collect()


def test_deliveries_with_different_columns(spark, tmp_path):
    (tmp_path / "in" / "late").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_text('id,name,n\n1,"x, ""y""",\n2,"",5\n3,"a,b",6,surplus\n4,short\n', "utf-8")
    (tmp_path / "in" / "late" / "b.csv").write_text('n,"the id",id\n7,k,8\n1,2,3,"4,\n5"\n"l\n1",m,9\n', "utf-8")
    (tmp_path / "in" / "c.csv").write_text("id,name,n\n", "utf-8")
    store = TableStore(spark, str(tmp_path / "wh"), "deliveries")
    loaded = csv_delivery_load(spark, str(tmp_path / "in"), store, "orders")
    assert loaded.columns == ["id", "name", "n", "the id"]
    expected = sorted([("1", 'x, "y"', None, None), ("2", None, "5", None), ("4", "short", None, None), ("8", None, "7", "k"),
                       ("9", None, "l\n1", "m")], key=str)
    assert _changes(loaded) == _changes(spark.table("deliveries.orders")) == expected
    broken = {r[0].rsplit("/", 1)[1]: r[1] for r in spark.table("deliveries.orders_broken_lines").collect()}
    assert broken == {"a.csv": '3,"a,b",6,surplus', "b.csv": '1,2,3,"4,\n5"'}


def test_folder_without_deliveries(spark, tmp_path):
    with pytest.raises(ValueError, match="no CSV delivery"):
        csv_delivery_load(spark, str(tmp_path), TableStore(spark, str(tmp_path / "wh"), "deliveries"), "orders")
