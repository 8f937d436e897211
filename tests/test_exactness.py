"""Results that must not depend on data size, on how loads are split, or on how numbers are written."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions import parsing
from starloom.operators.ranking import cumulative_within, positions_within
from starloom.plans import retail, warehouse
from starloom.plans.stars import RetailStar, WebStar, conform_web, retail_star, web_staging
from starloom.sources import csv
from tests.conftest import dataset


@pytest.mark.parametrize("partitions", [16, 200])
def test_running_sums_over_many_rows_equal_a_window(spark, partitions):
    rows = spark.range(50_000).select(
        "id", (F.col("id") % 3).alias("g"), (F.xxhash64("id") % 1000).alias("v"), F.repeat(F.lit("wide"), 50).alias("extra"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        order = [F.col("v").desc(), F.col("id").asc()]
        window = Window.partitionBy("g").orderBy(*order)
        want = rows.select("id", F.sum("v").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                           F.row_number().over(window).alias("p")).collect()
        sums = cumulative_within(rows, ["g"], order, "s", F.col("v")).select("id", "s").collect()
        places = positions_within(rows, ["g"], order, "p").select("id", "p").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, sums)) == sorted((r.id, r.s) for r in want)
    assert sorted(map(tuple, places)) == sorted((r.id, r.p) for r in want)


def test_refresh_adds_rows_that_arrive_later_in_an_applied_year(spark, tmp_path):
    web = conform_web(web_staging(spark, dataset("sf0.001")))
    table = warehouse.summary_table(spark, str(tmp_path / "summary"))
    early = WebStar({"date_dim": web.date, "product_dim": web.product,
                     "web_sales_fact": web.fact.where("loaded_at < '2025-06-15'")})
    warehouse.summary_incremental_refresh(early, table)
    got = warehouse.summary_incremental_refresh(web, table)
    want = warehouse.summarize_month_category(web)
    assert got.agg(F.sum("row_count")).first()[0] == want.agg(F.sum("row_count")).first()[0]
    keys = ["year", "month", "category", "row_count"]
    assert got.select(keys).exceptAll(want.select(keys)).count() == 0
    version = table.current_version()
    warehouse.summary_incremental_refresh(web, table)
    assert table.current_version() == version


def test_refresh_equals_a_rebuild_whatever_arrives_or_goes(spark, tmp_path):
    web = conform_web(web_staging(spark, dataset("sf0.001")))
    table = warehouse.summary_table(spark, str(tmp_path / "summary"))
    same_time = web.fact.withColumn("loaded_at", F.lit("2025-01-01").cast(web.fact.schema["loaded_at"].dataType))
    undated = web.fact.withColumn("loaded_at", F.lit(None).cast(web.fact.schema["loaded_at"].dataType))
    half = F.col("sales_key") % 2 == 0
    columns = ["year", "month", "category", "row_count", "checksum"]
    for fact in (same_time.where(half), same_time, undated.where(half), undated, web.fact.where("date_key < 20240000"),
                 web.fact.withColumn("cost_amount", F.col("cost_amount") + 1), web.fact.limit(0), web.fact):
        star = WebStar({"date_dim": web.date, "product_dim": web.product, "web_sales_fact": fact})
        got = warehouse.summary_incremental_refresh(star, table)
        want = warehouse.summarize_month_category(star, checksum=True)
        assert sorted(map(tuple, got.select(columns[:4]).collect())) == sorted(map(tuple, want.select(columns[:4]).collect()))
        if stored := table.read():
            assert stored.select(columns).exceptAll(want.select(columns)).count() == 0


def test_refresh_writes_only_changed_months(spark, tmp_path):
    web = conform_web(web_staging(spark, dataset("sf0.001")))
    table = warehouse.summary_table(spark, str(tmp_path / "summary"))
    without = web.fact.where("date_key is null or date_key not between 20230110 and 20230131")
    warehouse.summary_incremental_refresh(WebStar({"date_dim": web.date, "product_dim": web.product, "web_sales_fact": without}), table)
    warehouse.summary_incremental_refresh(web, table)
    assert [b for b, version in table.bucket_versions().items() if version == 2] == [202301]


def test_number_text_that_ends_in_a_line_break_is_not_a_number(spark):
    texts = spark.createDataFrame([("41\n",), ("5\r",), ("1.5\n",), ("41",)], "t string")
    got = texts.select(parsing.lenient_int("t"), parsing.lenient_double("t")).collect()
    assert [tuple(r) for r in got] == [(None, None)] * 3 + [(41, 41.0)]


def test_exported_numbers_read_back_equal(spark, tmp_path):
    values = [1e-20, 0.0012345678901234567, 1e21, -1.25e-7, 12345678.5, 1.5e7, 123456789012.25, 0.1, 18.0, -0.0, 5e-324,
              1.7976931348623157e308, None]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    back = csv.export_result(frame, str(tmp_path), "s", "numbers")
    assert [r.v for r in back.orderBy("i").collect()] == values
    assert "E" not in "".join(r[0] for r in frame.select(F.coalesce(csv.plain_number_text(F.col("v")), F.lit(""))).collect())


def test_one_column_result_keeps_its_null_rows(spark, tmp_path):
    for kind, values in (("string", ["a", None, "b"]), ("double", [1.0, None, 2.5])):
        frame = spark.createDataFrame([(v,) for v in values], f"v {kind}")
        back = csv.export_result(frame, str(tmp_path), "s", kind)
        assert sorted(r.v for r in back.collect() if r.v is not None) == [v for v in values if v is not None]
        assert back.count() == 3


def test_other_errors_fail_a_csv_load(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("x\n1\n")
    def lost(text):
        raise RuntimeError("a storage fault made up for this test")
    monkeypatch.setattr(csv, "scan_text", lost)
    with pytest.raises(RuntimeError):
        csv.load_folder(spark, str(tmp_path))


def _split_amounts(spark) -> RetailStar:
    """Products 1 and 2 both sell 0.3 by representatives x and y, product 1 in two sales of 0.1 and 0.2."""
    sales = spark.sql("""
        SELECT * FROM VALUES (1, 1, 1, 0.1D, 'x'), (2, 1, 1, 0.2D, 'x'), (3, 2, 2, 0.3D, 'y')
        AS t(sale_id, customer_id, product_id, total_amount, sales_rep)""").selectExpr(
        "*", "1L AS quantity", "total_amount AS unit_price", "0D AS discount_percent", "DATE'2024-01-01' AS sale_day")
    customers = spark.sql("SELECT * FROM VALUES (1, 'R1', 'S', 'c1'), (2, 'R2', 'S', 'c2') AS t(customer_id, region, segment, city)")
    products = spark.sql("SELECT * FROM VALUES (1, 'p1', 'A', 'b', 0D), (2, 'p2', 'A', 'b', 0D) "
                         "AS t(product_id, product_name, category, brand, cost)")
    return RetailStar(sales, customers, products)


def test_equal_revenues_tie_however_they_are_split_into_sales(spark):
    star = _split_amounts(spark)
    assert [r.revenue_rank for r in retail.sales_rep_performance(star).collect()] == [1, 1]
    assert [r.revenue_rank for r in retail.sales_dashboard(star).collect()] == [1, 1]
    assert [r.product_id for r in retail.top_products(star).collect()] == [1, 2]
    assert {r.product_id: r.row_num for r in retail.product_revenue_rank(star).collect()} == {1: 1, 2: 2}


def test_a_group_exactly_at_the_threshold_is_left_out(spark):
    star = _split_amounts(spark)
    assert retail.sales_kpis(star, threshold=0.3).count() == 0
    assert retail.sales_kpis(star, threshold=0.29).count() == 2


def test_kpis_by_other_dimensions(spark):
    star = retail_star(spark, dataset("sf0.001"))
    by_brand = retail.sales_kpis(star, threshold=0.0, dimensions=["city", "brand"])
    assert by_brand.columns[:2] == ["city", "brand"]
    total = retail.sales_kpis(star, threshold=0.0).agg(F.sum("number_of_orders"), F.sum("total_units_sold")).first()
    assert by_brand.agg(F.sum("number_of_orders"), F.sum("total_units_sold")).first() == total
