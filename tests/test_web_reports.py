"""Web-star reports against their DuckDB reference SQL, on generated and on dirty data."""

from __future__ import annotations

import pytest

from starloom.plans import web
from starloom.plans.stars import web_staging, web_star
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows, assert_sorted, duck_rows

STAR_CASES = [
    ("profit_cube", web.profit_cube, web.PROFIT_CUBE_SQL),
    ("cube_from_summary", web.cube_from_summary, web.CUBE_FROM_SUMMARY_SQL),
    ("customer_count_cube", web.customer_count_cube, web.CUSTOMER_COUNT_CUBE_SQL),
    ("sales_rollup_year_quarter_month", web.sales_rollup_year_quarter_month,
     web.SALES_ROLLUP_YEAR_QUARTER_MONTH_SQL),
    ("holiday_sales_comparison", web.holiday_sales_comparison, web.HOLIDAY_SALES_COMPARISON_SQL),
    ("sales_by_weekday", web.sales_by_weekday, web.SALES_BY_WEEKDAY_SQL),
    ("promotion_sales_summary", web.promotion_sales_summary, web.PROMOTION_SALES_SUMMARY_SQL),
    ("promotion_window_check", web.promotion_window_check, web.PROMOTION_WINDOW_CHECK_SQL),
    ("channel_sales_summary", web.channel_sales_summary, web.CHANNEL_SALES_SUMMARY_SQL),
    ("order_totals", web.order_totals, web.ORDER_TOTALS_SQL),
    ("basket_size_distribution", web.basket_size_distribution, web.BASKET_SIZE_DISTRIBUTION_SQL),
    ("customer_spend", web.customer_spend, web.CUSTOMER_SPEND_SQL),
    ("age_band_loyalty_sales", web.age_band_loyalty_sales, web.AGE_BAND_LOYALTY_SALES_SQL),
    ("customer_region_clean_revenue", web.customer_region_clean_revenue,
     web.CUSTOMER_REGION_CLEAN_REVENUE_SQL),
    ("top_customers_per_region", web.top_customers_per_region, web.TOP_CUSTOMERS_PER_REGION_SQL),
    ("customer_rfm", web.customer_rfm, web.CUSTOMER_RFM_SQL),
    ("brand_margin", web.brand_margin, web.BRAND_MARGIN_SQL),
    ("load_file_reconciliation", web.load_file_reconciliation, web.LOAD_FILE_RECONCILIATION_SQL),
    ("late_arrival_profile", web.late_arrival_profile, web.LATE_ARRIVAL_PROFILE_SQL),
    ("promotion_lift", web.promotion_lift, web.PROMOTION_LIFT_SQL),
    ("correction_impact", web.correction_impact, web.CORRECTION_IMPACT_SQL),
    ("late_data_restatement", web.late_data_restatement, web.LATE_DATA_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", STAR_CASES, ids=[c[0] for c in STAR_CASES])
def test_matches_reference_sql(spark, folder_name, name, fn, sql):
    folder = dataset(folder_name)
    assert_same_rows(fn(web_star(spark, folder)), folder, sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_labeled_profit_cube_order_and_values(spark, folder_name):
    folder = dataset(folder_name)
    df = web.labeled_profit_cube(web_staging(spark, folder))
    assert_same_rows(df, folder, web.LABELED_PROFIT_CUBE_SQL, ordered=False)
    # Totals sort after the detail rows of the same prefix.
    totals = {"region": "ALL Regions", "category": "ALL Categories", "year": "ALL Years"}
    assert_sorted(df.replace(list(totals.values()), None), *totals)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_customer_count_cube_within_error(spark, folder_name):
    folder = dataset(folder_name)
    approx = web.approx_customer_count_cube(web_star(spark, folder)).collect()
    cols, exact = duck_rows(folder, web.CUSTOMER_COUNT_CUBE_SQL)
    exact_by_key = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in exact}
    assert len(approx) == len(exact)
    within5 = 0
    for r in approx:
        customers, lines = exact_by_key[(r["region"], r["category"], r["year"], r["grouping_id"])]
        assert r["line_count"] == lines
        err = abs(r["customers_est"] - customers)
        if customers <= 100:
            assert err <= 5
        else:
            assert err <= 0.15 * customers
        within5 += err <= 0.05 * customers or (customers <= 100 and err <= 5)
    assert within5 >= 0.95 * len(approx)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, folder_name):
    folder = dataset(folder_name)
    approx = {r["category"]: r for r in
              web.approx_sales_quantiles_by_category(web_star(spark, folder)).collect()}
    from starloom.plans.web_reference import CONFORMED_WEB
    _, rows = duck_rows(folder, CONFORMED_WEB + """
        SELECT p.category, list(f.sales_amount ORDER BY f.sales_amount)
        FROM f JOIN p ON f.product_key = p.product_key
        WHERE f.sales_amount IS NOT NULL GROUP BY p.category""")
    assert set(approx) == {r[0] for r in rows}
    import math
    for category, values in rows:
        n = len(values)
        got = approx[category]
        assert got["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tolerance = 0 if n <= 100 else 0.01 * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
            assert ranks, (category, col)
            assert min(abs(r - target) for r in ranks) <= tolerance, (category, col, n)


@pytest.mark.parametrize("folder_name", ["odd"])
def test_late_data_restatement_matches_snapshots(spark, folder_name):
    from starloom.plans.web_reference import CONFORMED_WEB, duck_date_from_key
    folder = dataset(folder_name)
    got = {(r["sale_month"], r["cutoff_month"]): r for r in
           web.late_data_restatement(web_star(spark, folder)).collect()}
    # Brute force: rebuild the table as of every cutoff and sum it per sale month.
    _, rows = duck_rows(folder, CONFORMED_WEB + f"""
        , v AS (
          SELECT sales_key, loaded_at, MAX(sales_amount) AS sales, MAX(date_key) AS date_key,
                 CAST(date_trunc('month', CAST(timezone('UTC', loaded_at) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS c_from
          FROM f WHERE sales_key IS NOT NULL GROUP BY sales_key, loaded_at),
        cuts AS (SELECT DISTINCT c_from AS c FROM v),
        as_of AS (
          SELECT cuts.c, v.*, ROW_NUMBER() OVER (PARTITION BY cuts.c, v.sales_key ORDER BY v.loaded_at DESC) AS rn
          FROM cuts JOIN v ON v.c_from <= cuts.c)
        SELECT c, CAST(date_trunc('month', {duck_date_from_key('date_key')}) AS DATE) AS m,
               SUM(COALESCE(sales, 0)) FROM as_of WHERE rn = 1 GROUP BY 1, 2""")
    snapshot = {(m, c): s for c, m, s in rows}
    finals = {}
    for (m, c), s in snapshot.items():
        if m not in finals or c > finals[m][0]:
            finals[m] = (c, s)
    assert got
    for (m, c), r in got.items():
        assert abs(r["known_sales"] - snapshot.get((m, c), 0.0)) < 1e-6, (m, c)
        assert abs(r["final_sales"] - finals[m][1]) < 1e-6, m


@pytest.mark.parametrize("fn,keys", [
    (web.customer_spend, ["-total_spent"]),
    (web.sales_by_weekday, ["day_of_week"]),
    (web.sales_rollup_year_quarter_month, ["year", "quarter", "month"]),
], ids=lambda v: getattr(v, "__name__", ""))
def test_reports_come_sorted(spark, fn, keys):
    assert_sorted(fn(web_star(spark, dataset("sf0.01"))), *keys)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_profit_cube_keeps_unknown_members_and_totals_apart(spark, folder_name):
    folder = dataset(folder_name)
    cube = web.profit_cube_unknown_members(web_staging(spark, folder))
    assert_same_rows(cube, folder, web.PROFIT_CUBE_UNKNOWN_MEMBERS_SQL, ordered=True)
    rows = cube.collect()
    assert len({r[:4] for r in rows}) == len(rows)
    total = next(r for r in rows if r.grouping_id == 7)
    for level in range(7):
        assert sum(r.revenue or 0 for r in rows if r.grouping_id == level) == pytest.approx(total.revenue)
