"""Retail reports against their DuckDB reference SQL, on generated and on dirty data."""

from __future__ import annotations

import pytest

from starloom.plans import retail
from starloom.plans.stars import retail_star
from tests.duckdb_check import assert_same_rows, assert_sorted

CASES = [
    ("sales_cube", retail.sales_cube, retail.SALES_CUBE_SQL, True),
    ("sales_detail", retail.sales_detail, retail.SALES_DETAIL_SQL, False),
    ("sales_kpis", retail.sales_kpis, retail.SALES_KPIS_SQL, False),
    ("revenue_by_region", retail.revenue_by_region, retail.REVENUE_BY_REGION_SQL, False),
    ("sales_by_month", retail.sales_by_month, retail.SALES_BY_MONTH_SQL, True),
    ("sales_rep_performance", retail.sales_rep_performance, retail.SALES_REP_PERFORMANCE_SQL, False),
    ("discount_band_summary", retail.discount_band_summary, retail.DISCOUNT_BAND_SUMMARY_SQL, True),
    ("sales_region_mismatch", retail.sales_region_mismatch, retail.SALES_REGION_MISMATCH_SQL, False),
    ("top_products", retail.top_products, retail.TOP_PRODUCTS_SQL, True),
    ("product_revenue_rank", retail.product_revenue_rank, retail.PRODUCT_REVENUE_RANK_SQL, False),
    ("product_units_rank", retail.product_units_rank, retail.PRODUCT_UNITS_RANK_SQL, False),
    ("category_brand_rollup", retail.category_brand_rollup, retail.CATEGORY_BRAND_ROLLUP_SQL, False),
    ("yoy_growth_by_category", retail.yoy_growth_by_category, retail.YOY_GROWTH_BY_CATEGORY_SQL, False),
    ("running_monthly_sales", retail.running_monthly_sales, retail.RUNNING_MONTHLY_SALES_SQL, False),
    ("sales_dashboard", retail.sales_dashboard, retail.SALES_DASHBOARD_SQL, False),
    ("monthly_new_customers", retail.monthly_new_customers, retail.MONTHLY_NEW_CUSTOMERS_SQL, False),
    ("customer_cohort_retention", retail.customer_cohort_retention, retail.CUSTOMER_COHORT_RETENTION_SQL, True),
    ("product_abc_classes", retail.product_abc_classes, retail.PRODUCT_ABC_CLASSES_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, fn, sql, ordered):
    from tests.conftest import dataset
    folder = dataset(folder_name)
    df = fn(retail_star(spark, folder))
    # Sorted reports break ties arbitrarily; compare them as multisets.
    assert_same_rows(df, folder, sql, ordered=ordered and name in ("sales_by_month",
                                                                   "discount_band_summary",
                                                                   "top_products",
                                                                   "customer_cohort_retention"))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_result_preview(spark, folder_name):
    from tests.conftest import dataset
    folder = dataset(folder_name)
    df = retail.result_preview(retail_star(spark, folder))
    assert_same_rows(df, folder, retail.RESULT_PREVIEW_SQL, ordered=True)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_customers_by_month_within_error(spark, folder_name):
    from tests.conftest import dataset
    from tests.duckdb_check import duck_rows
    folder = dataset(folder_name)
    approx = {r["month"]: r for r in retail.approx_distinct_customers_by_month(retail_star(spark, folder)).collect()}
    _, exact = duck_rows(folder, f"""
        SELECT CAST(date_trunc('month', {retail.ORACLE_SALE_DAY}) AS DATE), COUNT(*), COUNT(DISTINCT customer_id)
        FROM retail_sale GROUP BY 1""")
    assert set(approx) == {r[0] for r in exact}
    close = 0
    for month, count, customers in exact:
        got = approx[month]
        assert got["sales_count"] == count
        err = abs(got["customers_est"] - customers)
        assert err <= 5 if customers <= 100 else err <= 0.15 * customers
        close += err <= max(0.05 * customers, 5 if customers <= 100 else 0)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("fn,keys", [
    (retail.sales_cube, ["region", "category", "age_group"]),
    (retail.sales_detail, ["-sale_date", "-total_amount"]),
    (retail.sales_kpis, ["-total_revenue"]),
    (retail.revenue_by_region, ["-revenue"]),
    (retail.sales_dashboard, ["year", "revenue_rank"]),
], ids=lambda v: getattr(v, "__name__", ""))
def test_reports_come_sorted(spark, fn, keys):
    from tests.conftest import dataset
    assert_sorted(fn(retail_star(spark, dataset("sf0.01"))), *keys)
