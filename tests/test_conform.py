"""Conforming: typed tables equal their reference SQL; lenient and strict parsing rules."""

from __future__ import annotations

import pytest

from starloom.functions import parsing as P
from starloom.plans import conformed
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows

CASES = [
    ("date_dim", conformed.conform_date_dim_job, conformed.CONFORM_DATE_DIM_SQL),
    ("customer_dim", conformed.conform_customer_dim_job, conformed.CONFORM_CUSTOMER_DIM_SQL),
    ("product_dim", conformed.conform_product_dim_job, conformed.CONFORM_PRODUCT_DIM_SQL),
    ("promotion_dim", conformed.conform_promotion_dim_job, conformed.CONFORM_PROMOTION_DIM_SQL),
    ("web_channel_dim", conformed.conform_web_channel_dim_job, conformed.CONFORM_WEB_CHANNEL_DIM_SQL),
    ("web_sales_fact", conformed.conform_web_sales_fact_job, conformed.CONFORM_WEB_SALES_FACT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_conformed_tables_match_reference(spark, folder_name, name, job, sql):
    folder = dataset(folder_name)
    df = job(spark, folder)
    assert_same_rows(df, folder, sql)
    assert df.count() == spark.read.parquet(f"{folder}/{name}.parquet").count()


def test_lenient_and_strict_rules(spark):
    # Values made up for the test, covering the lenient number grammar.
    values = [" 7", "\t7", "7.5", "-7.5", "1e2", ".5", "abc", "", None, "2147483648", "1d", " 41.0 "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(P.lenient_int("s").alias("i"), P.lenient_double("s").alias("d"),
                     P.lenient_bigint("s").alias("b")).collect()
    assert [r["i"] for r in rows] == [7, None, 8, -8, 100, 1, None, None, None, None, None, 41]
    assert [r["b"] for r in rows][9] == 2147483648
    assert [r["d"] for r in rows][:3] == [7.0, None, 7.5]
    flags = spark.createDataFrame([(v,) for v in ["1", "TRUE", "t", "Y", "yes", " yes", "0", "", None]],
                                  "f string").select(P.truthy_flag("f").alias("x")).collect()
    assert [r["x"] for r in flags] == [True] * 5 + [False] * 4
    with pytest.raises(Exception, match="strict conversion"):
        df.select(P.strict_int("s")).collect()
    dates = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-2-3",)], "d string")
    assert [r[0] for r in dates.select(P.lenient_iso_date("d")).collect()][1:] == [None, None]
