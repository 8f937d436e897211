"""Physical plans: filters reach the scan, no Python UDFs and no cartesian products."""

from __future__ import annotations

import pytest

from starloom.plans import quality, retail, warehouse, web
from starloom.plans.stars import retail_star, web_staging, web_star
from tests.conftest import dataset

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_sales_detail_pushes_date_filter(spark):
    plan = _plan(retail.sales_detail(retail_star(spark, dataset("sf0.01"))))
    scan = [part for part in plan.split("\n\n") if "retail_sale.parquet" in part][0]
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in scan.split("PushedFilters:")[1]


def test_scans_read_only_used_columns(spark):
    plan = _plan(web.brand_margin(web_star(spark, dataset("sf0.01"))))
    assert "ReadSchema: struct<product_key:string,quantity:string,unit_price:string," \
           "discount_amount:string,cost_amount:string,sales_amount:string>" in plan


def test_cube_aggregates_before_expand(spark):
    plan = _plan(web.profit_cube(web_star(spark, dataset("sf0.01"))))
    tree = plan.split("\n\n")[0]
    below_expand = tree[tree.index("Expand"):]
    # Under the Expand there is an aggregate of the joined rows, then the joins.
    assert below_expand.index("HashAggregate") < below_expand.index("BroadcastHashJoin")


def test_top_k_per_group_limits_before_shuffle(spark):
    plan = _plan(web.top_customers_per_region(web_star(spark, dataset("sf0.01"))))
    tree = plan.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("WindowGroupLimit") < tree.index("Exchange") < tree.rindex("WindowGroupLimit")


JOBS = [
    lambda s, f: retail.sales_cube(retail_star(s, f)),
    lambda s, f: retail.sales_kpis(retail_star(s, f)),
    lambda s, f: retail.sales_dashboard(retail_star(s, f)),
    lambda s, f: retail.running_monthly_sales(retail_star(s, f)),
    lambda s, f: web.customer_count_cube(web_star(s, f)),
    lambda s, f: web.approx_customer_count_cube(web_star(s, f)),
    lambda s, f: web.labeled_profit_cube(web_staging(s, f)),
    lambda s, f: web.customer_rfm(web_star(s, f)),
    lambda s, f: web.promotion_sales_summary(web_star(s, f)),
    lambda s, f: web.approx_sales_quantiles_by_category(web_star(s, f)),
    lambda s, f: quality.staging_quality_report(web_staging(s, f)),
    lambda s, f: quality.orphan_fact_keys(web_star(s, f), retail_star(s, f)),
    lambda s, f: warehouse.sales_wide(web_star(s, f)),
    lambda s, f: web.promotion_lift(web_star(s, f)),
    lambda s, f: web.correction_impact(web_star(s, f)),
    lambda s, f: web.late_data_restatement(web_star(s, f)),
    lambda s, f: retail.product_abc_classes(retail_star(s, f)),
    lambda s, f: retail.customer_cohort_retention(retail_star(s, f)),
    lambda s, f: retail.product_units_rank(retail_star(s, f)),
]


@pytest.mark.parametrize("i", range(len(JOBS)))
def test_no_python_or_cartesian_operators(spark, i):
    plan = _plan(JOBS[i](spark, dataset("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_single_table_reports_read_only_that_table(spark):
    tree = _plan(web.order_totals(web_star(spark, dataset("sf0.01")))).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    tree = _plan(retail.sales_by_month(retail_star(spark, dataset("sf0.01")))).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


def test_cube_joins_products_after_aggregating(spark):
    tree = _plan(web.profit_cube(web_star(spark, dataset("sf0.01")))).split("\n\n")[0]
    lines = tree.splitlines()
    # The product join (printed first) takes as its fact side an aggregate of the
    # customer-joined facts, not the fact rows themselves.
    first_join = next(i for i, l in enumerate(lines) if "HashJoin" in l)
    assert "HashAggregate" in lines[first_join + 1]


def test_kpis_do_not_copy_rows_for_distinct_counts(spark):
    assert "Expand" not in _plan(retail.sales_kpis(retail_star(spark, dataset("sf0.01"))))
