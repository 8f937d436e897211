"""Reports over the retail star (sales, customers, products).

Each report is a function of DataFrames; ``*_job(spark, folder)`` wrappers
load the star from a dataset folder.  Sales join dimensions with inner joins:
NULL or unknown ids drop out and a dimension id that occurs twice counts the
sale twice.

Where a report groups by product only, sales are aggregated per product id
*before* the join (eager aggregation).  Sums and counts are then multiplied by
a repeated dimension row exactly as a join-then-aggregate would, but the
shuffle carries one partial row per product and task instead of every sale.

The ``*_SQL`` constants state each result in DuckDB SQL over tables named
``retail_sale``, ``retail_customer`` and ``retail_product``; the test suite
compares the Spark results with them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import exact_sum, growth, line_profit, money, month_start, percent, safe_ratio
from starloom.operators import olap
from starloom.operators.distinct import distinct_count_by
from starloom.operators.olap import Measure
from starloom.operators.ranking import cumulative_within, positions_within, rank_within
from starloom.operators.star import Dim, star_join
from starloom.operators.windows import (
    moving_average,
    number_within,
    preview,
    previous_period,
    running_total,
    share_of_total,
    top_k,
)
from starloom.plans.stars import RetailStar, retail_star

# DuckDB expression adding up the amounts of sales f exactly.
ORACLE_REVENUE = "CAST(SUM(CAST(f.total_amount AS DECIMAL(28, 4))) AS DOUBLE)"

# DuckDB expression reading retail sale_date text as a date (NULL unless ISO yyyy-MM-dd).
ORACLE_SALE_DAY = ("CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                   "THEN try_cast(sale_date AS DATE) END")


def _customer_dim(customers: DataFrame, **columns: str) -> Dim:
    return Dim(customers, "customer_id", "customer_id", columns)


def _product_dim(products: DataFrame, **columns: str) -> Dim:
    return Dim(products, "product_id", "product_id", columns)


# ---------------------------------------------------------------- sales cube

def sales_cube(star: RetailStar) -> DataFrame:
    """Count, sales, mean sale and units over customer region x product category x age group.

    All eight grouping sets; rolled-up columns are NULL and ``grouping_id``
    marks them (bit 2 region, bit 1 category, bit 0 age group).  Ordered by
    region, category and age group, NULLs last.

    Sales are summed per (region, age group, product id) right after the
    customer join, so the product join moves partial rows, not every sale.
    """
    with_customer = star_join(star.sales, [
        _customer_dim(star.customers, region="region", age_group="age_group"),
    ], fact_columns=["total_amount", "quantity", "product_id"])
    partial, finish = olap.pre_aggregate(with_customer, ["region", "age_group", "product_id"], [
        Measure("total_orders", olap.COUNT_ROWS, cast="bigint"),
        Measure("total_sales", olap.SUM, "total_amount", cast="double"),
        Measure("total_quantity", olap.SUM, "quantity", cast="bigint"),
    ])
    joined = star_join(partial, [_product_dim(star.products, category="category")])
    dims = ["region", "category", "age_group"]
    cubed = olap.cube(joined, dims, finish)
    return (cubed.select(*dims, "grouping_id", "total_orders", "total_sales",
                         safe_ratio("total_sales", "total_orders").alias("avg_order_value"),
                         "total_quantity")
            .orderBy(*[F.col(d).asc_nulls_last() for d in dims]))


SALES_CUBE_SQL = """
SELECT c.region, p.category, c.age_group,
       CAST(GROUPING(c.region, p.category, c.age_group) AS INTEGER) AS grouping_id,
       COUNT(*) AS total_orders,
       SUM(f.total_amount) AS total_sales,
       SUM(f.total_amount) / COUNT(*) AS avg_order_value,
       CAST(SUM(f.quantity) AS BIGINT) AS total_quantity
FROM retail_sale f
JOIN retail_customer c ON f.customer_id = c.customer_id
JOIN retail_product p ON f.product_id = p.product_id
GROUP BY CUBE (c.region, p.category, c.age_group)
ORDER BY c.region NULLS LAST, p.category NULLS LAST, c.age_group NULLS LAST
"""


# ---------------------------------------------------------------- sales detail

DEFAULT_DETAIL_START = dt.date(2024, 1, 1)


def sales_detail(star: RetailStar, start: dt.date | str = DEFAULT_DETAIL_START) -> DataFrame:
    """One row per sale since ``start`` with customer and product attributes, profit and margin.

    Newest first, then largest.  The date filter is applied to the sales
    before the joins.  Valid ISO date text sorts like the dates it names, so a
    comparison on the raw text is added as well: it can be pushed into the
    Parquet scan and skip row groups, while the exact date filter decides.
    """
    start_date = dt.date.fromisoformat(start) if isinstance(start, str) else start
    recent = star.sales.where((F.col("sale_date") >= F.lit(start_date.isoformat()))
                              & (F.col("sale_day") >= F.lit(start_date)))
    joined = star_join(recent, [
        _customer_dim(star.customers, customer_name="customer_name", city="city",
                      region="region", segment="segment"),
        _product_dim(star.products, product_name="product_name", category="category",
                     brand="brand", _unit_cost="cost"),
    ], fact_columns=["sale_day", "quantity", "unit_price", "total_amount", "discount_percent",
                     "sales_rep"])
    profit = line_profit("total_amount", "_unit_cost", "quantity")
    return (joined.select(
        "customer_name", "city", "region", "segment", "product_name", "category", "brand",
        F.col("sale_day").alias("sale_date"), "quantity", "unit_price", "total_amount",
        "discount_percent", "sales_rep", profit.alias("profit"),
        percent(profit, F.col("total_amount"), 2).alias("profit_margin_pct"))
        .orderBy(F.col("sale_date").desc(), F.col("total_amount").desc()))


SALES_DETAIL_SQL = f"""
SELECT c.customer_name, c.city, c.region, c.segment, p.product_name, p.category, p.brand,
       {ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')} AS sale_date,
       f.quantity, f.unit_price, f.total_amount, f.discount_percent, f.sales_rep,
       f.total_amount - p.cost * f.quantity AS profit,
       round((f.total_amount - p.cost * f.quantity) / NULLIF(f.total_amount, 0) * 100, 2)
         AS profit_margin_pct
FROM retail_sale f
JOIN retail_customer c ON f.customer_id = c.customer_id
JOIN retail_product p ON f.product_id = p.product_id
WHERE {ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')} >= DATE '2024-01-01'
ORDER BY sale_date DESC, f.total_amount DESC
"""


# ---------------------------------------------------------------- KPIs

DEFAULT_KPI_THRESHOLD = 500.0


KPI_DIMENSIONS = ("region", "category", "segment")

# Partial measures that add up, and those of which the least or the greatest counts.
KPI_SUMS = ("_orders", "_units", "_revenue", "_amounts", "_discount", "_discounts", "_discounted", "_profit", "_profits")
KPI_LEAST, KPI_MOST = ("_least", "_first"), ("_most", "_last")


def kpi_parts() -> list[Column]:
    """Partial measures of joined sales, for groups that hold one customer each."""
    profit = line_profit("total_amount", "_unit_cost", "quantity")
    return [F.count_distinct("sale_id").alias("_orders"),
            F.sum("quantity").alias("_units"),
            F.sum(money("total_amount")).alias("_revenue"),
            F.count("total_amount").alias("_amounts"),
            F.min("total_amount").alias("_least"),
            F.max("total_amount").alias("_most"),
            F.sum("discount_percent").alias("_discount"),
            F.count("discount_percent").alias("_discounts"),
            F.count_if(F.col("discount_percent") > 0).alias("_discounted"),
            F.sum(profit).alias("_profit"),
            F.count(profit).alias("_profits"),
            F.min("sale_day").alias("_first"),
            F.max("sale_day").alias("_last")]


def kpi_measures() -> list[Column]:
    """The thirteen measures, from partial ones with one row per customer."""
    return [F.sum("_orders").alias("number_of_orders"),
            F.count("customer_id").alias("unique_customers"),
            F.sum("_units").cast("bigint").alias("total_units_sold"),
            F.sum("_revenue").cast("double").alias("total_revenue"),
            safe_ratio(F.sum("_revenue"), F.sum("_amounts")).alias("avg_order_value"),
            F.min("_least").cast("double").alias("min_order_value"),
            F.max("_most").cast("double").alias("max_order_value"),
            safe_ratio(F.sum("_discount"), F.sum("_discounts")).alias("avg_discount_pct"),
            F.sum("_discounted").alias("discounted_orders"),
            F.sum("_profit").cast("double").alias("estimated_profit"),
            safe_ratio(F.sum("_profit"), F.sum("_profits")).alias("avg_profit_per_order"),
            F.min("_first").alias("first_sale_date"),
            F.max("_last").alias("last_sale_date")]


def sales_kpis(star: RetailStar, threshold: float = DEFAULT_KPI_THRESHOLD,
               dimensions: Sequence[str] = KPI_DIMENSIONS) -> DataFrame:
    """Thirteen measures per combination of customer and product attributes.

    ``dimensions`` names columns of the customers or, where they have no such
    column, of the products.  Only groups whose revenue is strictly above
    ``threshold`` are kept, highest revenue first.

    Sales are first summed per group and customer.  A sale has one customer, so
    the groups' numbers of orders add up, and only sale ids need a distinct count.
    """
    of_customer = {d: d for d in dimensions if d in star.customers.columns}
    of_product = {d: d for d in dimensions if d not in of_customer}
    joined = star_join(star.sales, [
        _customer_dim(star.customers, **of_customer),
        _product_dim(star.products, **of_product, _unit_cost="cost"),
    ], fact_columns=["sale_id", "customer_id", "quantity", "total_amount", "discount_percent",
                     "sale_day"])
    per_customer = joined.groupBy(*dimensions, "customer_id").agg(*kpi_parts())
    out = per_customer.groupBy(*dimensions).agg(*kpi_measures())
    return out.where(F.col("total_revenue") > F.lit(threshold)).orderBy(F.col("total_revenue").desc())


SALES_KPIS_SQL = f"""
SELECT c.region, p.category, c.segment,
       COUNT(DISTINCT f.sale_id) AS number_of_orders,
       COUNT(DISTINCT f.customer_id) AS unique_customers,
       CAST(SUM(f.quantity) AS BIGINT) AS total_units_sold,
       {ORACLE_REVENUE} AS total_revenue,
       AVG(f.total_amount) AS avg_order_value,
       MIN(f.total_amount) AS min_order_value,
       MAX(f.total_amount) AS max_order_value,
       AVG(f.discount_percent) AS avg_discount_pct,
       COUNT(*) FILTER (WHERE f.discount_percent > 0) AS discounted_orders,
       SUM(f.total_amount - p.cost * f.quantity) AS estimated_profit,
       AVG(f.total_amount - p.cost * f.quantity) AS avg_profit_per_order,
       MIN({ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')}) AS first_sale_date,
       MAX({ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')}) AS last_sale_date
FROM retail_sale f
JOIN retail_customer c ON f.customer_id = c.customer_id
JOIN retail_product p ON f.product_id = p.product_id
GROUP BY c.region, p.category, c.segment
HAVING {ORACLE_REVENUE} > 500
ORDER BY total_revenue DESC
"""


# ---------------------------------------------------------------- simple summaries

def revenue_by_region(star: RetailStar) -> DataFrame:
    """Number of sales and revenue per customer region, highest revenue first."""
    joined = star_join(star.sales, [_customer_dim(star.customers, region="region")],
                       fact_columns=["total_amount"])
    return (joined.groupBy("region")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 exact_sum("total_amount").alias("revenue"))
            .orderBy(F.col("revenue").desc()))


REVENUE_BY_REGION_SQL = f"""
SELECT c.region, COUNT(*) AS total_orders, {ORACLE_REVENUE} AS revenue
FROM retail_sale f JOIN retail_customer c ON f.customer_id = c.customer_id
GROUP BY c.region ORDER BY revenue DESC
"""


def sales_by_month(star: RetailStar) -> DataFrame:
    """Sales, units and revenue per calendar month (first day); NULL dates form one row."""
    return (star.sales.groupBy(month_start("sale_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 exact_sum("total_amount").alias("revenue"))
            .orderBy(F.col("month").asc_nulls_last()))


SALES_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {ORACLE_SALE_DAY}) AS DATE) AS month,
       COUNT(*) AS sales_count, CAST(SUM(quantity) AS BIGINT) AS units,
       SUM(total_amount) AS revenue
FROM retail_sale GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def sales_rep_performance(star: RetailStar) -> DataFrame:
    """Revenue, sales count and mean discount per sales representative, ranked by revenue.

    The rank spans all representatives; it is computed by the range-partitioned
    ranking operator, so no single task sorts them all.
    """
    per_rep = star.sales.groupBy("sales_rep").agg(
        F.count(F.lit(1)).alias("sales_count"),
        exact_sum("total_amount").alias("revenue"),
        F.avg("discount_percent").alias("avg_discount_pct"))
    return rank_within(per_rep, [], "revenue", "sales_rep", "revenue_rank")


SALES_REP_PERFORMANCE_SQL = f"""
SELECT sales_rep, COUNT(*) AS sales_count, {ORACLE_REVENUE} AS revenue,
       AVG(discount_percent) AS avg_discount_pct,
       CAST(RANK() OVER (ORDER BY {ORACLE_REVENUE} DESC) AS INTEGER) AS revenue_rank
FROM retail_sale f GROUP BY sales_rep
"""


def discount_band_summary(star: RetailStar) -> DataFrame:
    """Sales, units, revenue and mean unit price per discount percentage; NULL is its own row."""
    return (star.sales.groupBy("discount_percent")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 exact_sum("total_amount").alias("revenue"),
                 F.avg("unit_price").alias("avg_unit_price"))
            .orderBy(F.col("discount_percent").asc_nulls_last()))


DISCOUNT_BAND_SUMMARY_SQL = """
SELECT discount_percent, COUNT(*) AS sales_count, CAST(SUM(quantity) AS BIGINT) AS units,
       SUM(total_amount) AS revenue, AVG(unit_price) AS avg_unit_price
FROM retail_sale GROUP BY discount_percent ORDER BY discount_percent NULLS LAST
"""


def sales_region_mismatch(star: RetailStar) -> DataFrame:
    """Revenue by selling region against the customer's home region."""
    joined = star_join(star.sales, [_customer_dim(star.customers, customer_region="region")],
                       fact_columns=["region", "total_amount"])
    out = (joined.groupBy(F.col("region").alias("sale_region"), "customer_region")
           .agg(F.count(F.lit(1)).alias("sales_count"),
                exact_sum("total_amount").alias("revenue")))
    same = F.coalesce(F.col("sale_region") == F.col("customer_region"), F.lit(False))
    return out.select("sale_region", "customer_region", same.alias("same_region"),
                      "sales_count", "revenue")


SALES_REGION_MISMATCH_SQL = """
SELECT f.region AS sale_region, c.region AS customer_region,
       COALESCE(f.region = c.region, FALSE) AS same_region,
       COUNT(*) AS sales_count, SUM(f.total_amount) AS revenue
FROM retail_sale f JOIN retail_customer c ON f.customer_id = c.customer_id
GROUP BY f.region, c.region
"""


# ---------------------------------------------------------------- products

def _product_totals(star: RetailStar) -> DataFrame:
    """Per sold product id: revenue, units and number of sales (before the product join)."""
    return star.sales.groupBy("product_id").agg(
        exact_sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("sales_count"))


def _with_products(totals: DataFrame, star: RetailStar, **columns: str) -> DataFrame:
    return star_join(totals, [_product_dim(star.products, **columns)])


DEFAULT_TOP_K = 10


def top_products(star: RetailStar, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k products with the highest revenue, smaller product id first among ties."""
    totals = _with_products(_product_totals(star), star, product_name="product_name")
    ranked = top_k(totals, [F.col("revenue").desc(), F.col("product_id").asc()], k)
    return ranked.select("rank_no", "product_id", "product_name",
                         F.col("revenue").cast("double").alias("revenue"),
                         F.col("units").cast("bigint").alias("units")).orderBy("rank_no")


TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank_no,
       product_id, product_name, revenue, units
FROM (SELECT p.product_id, p.product_name, {ORACLE_REVENUE} AS revenue,
             CAST(SUM(f.quantity) AS BIGINT) AS units
      FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
      GROUP BY p.product_id, p.product_name)
ORDER BY rank_no LIMIT 10
"""


def product_revenue_rank(star: RetailStar) -> DataFrame:
    """Position 1..n of each sold product within its category by revenue, product id breaking ties.

    Products grow with the data and one category may hold a large share of
    them, so positions come from the range-partitioned ranking operator
    rather than a window that sorts each category in one task.
    """
    totals = _with_products(_product_totals(star), star, category="category")
    ranked = positions_within(totals, ["category"],
                              [F.col("revenue").desc(), F.col("product_id").asc()], "row_num")
    return ranked.select("category", "product_id", F.col("revenue").cast("double").alias("revenue"),
                         "row_num")


PRODUCT_REVENUE_RANK_SQL = f"""
SELECT category, product_id, revenue,
       CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)
            AS INTEGER) AS row_num
FROM (SELECT p.category, p.product_id, {ORACLE_REVENUE} AS revenue
      FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
      GROUP BY p.category, p.product_id)
"""


def product_units_rank(star: RetailStar) -> DataFrame:
    """Rank of each sold product within its category by units; equal units share a rank.

    Like :func:`product_revenue_rank`, the ranking never sorts a whole
    category in one task.
    """
    totals = _with_products(_product_totals(star), star, category="category")
    ranked = rank_within(totals, ["category"], "units", "product_id", "units_rank")
    return ranked.select("category", "product_id", F.col("units").cast("bigint").alias("units"),
                         "units_rank")


PRODUCT_UNITS_RANK_SQL = """
SELECT category, product_id, units,
       CAST(RANK() OVER (PARTITION BY category ORDER BY units DESC) AS INTEGER) AS units_rank
FROM (SELECT p.category, p.product_id, CAST(SUM(f.quantity) AS BIGINT) AS units
      FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
      GROUP BY p.category, p.product_id)
"""


def category_brand_rollup(star: RetailStar) -> DataFrame:
    """Revenue, units and sales rolled up along category > subcategory > brand."""
    totals = _with_products(_product_totals(star), star, category="category",
                            subcategory="subcategory", brand="brand")
    return olap.rollup(totals, ["category", "subcategory", "brand"], [
        Measure("sales_count", olap.SUM, "sales_count", cast="bigint"),
        Measure("units", olap.SUM, "units", cast="bigint"),
        Measure("revenue", olap.SUM, "revenue", cast="double"),
    ])


CATEGORY_BRAND_ROLLUP_SQL = """
SELECT p.category, p.subcategory, p.brand,
       CAST(3 - bit_count(GROUPING(p.category, p.subcategory, p.brand)) AS INTEGER) AS level,
       COUNT(*) AS sales_count, CAST(SUM(f.quantity) AS BIGINT) AS units,
       SUM(f.total_amount) AS revenue
FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
GROUP BY ROLLUP (p.category, p.subcategory, p.brand)
"""


# ---------------------------------------------------------------- time series

def _category_period_revenue(star: RetailStar, period) -> DataFrame:
    """Revenue per (category, period) of dated sales, aggregated per product before the join."""
    dated = star.sales.where(F.col("sale_day").isNotNull())
    per_product = dated.groupBy("product_id", period.alias("period")).agg(
        F.sum("total_amount").alias("revenue"))
    joined = star_join(per_product, [_product_dim(star.products, category="category")])
    return joined.groupBy("category", "period").agg(F.sum("revenue").cast("double").alias("revenue"))


def yoy_growth_by_category(star: RetailStar) -> DataFrame:
    """Yearly revenue per category with the previous calendar year's revenue and the growth."""
    yearly = _category_period_revenue(star, F.year("sale_day").cast("int")) \
        .withColumnRenamed("period", "year")
    with_prev = previous_period(yearly, ["category"], "year", "revenue", "prev_revenue")
    return with_prev.select("category", "year", "revenue", "prev_revenue",
                            growth("revenue", "prev_revenue").alias("growth"))


YOY_GROWTH_BY_CATEGORY_SQL = f"""
WITH y AS (
  SELECT p.category, CAST(year({ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')}) AS INTEGER) AS year,
         SUM(f.total_amount) AS revenue
  FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
  WHERE {ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')} IS NOT NULL
  GROUP BY 1, 2)
SELECT a.category, a.year, a.revenue, b.revenue AS prev_revenue,
       a.revenue / NULLIF(b.revenue, 0) - 1 AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
"""


def running_monthly_sales(star: RetailStar) -> DataFrame:
    """Per category and month: revenue, running total, 3-row moving mean and share of the month."""
    monthly = _category_period_revenue(star, month_start("sale_day")) \
        .withColumnRenamed("period", "month")
    out = running_total(monthly, ["category"], "month", "revenue", "running_revenue")
    out = moving_average(out, ["category"], "month", "revenue", 3, "moving_avg_3")
    out = share_of_total(out, ["month"], "revenue", "month_share")
    return out.select("category", "month", "revenue", "running_revenue", "moving_avg_3",
                      "month_share")


RUNNING_MONTHLY_SALES_SQL = f"""
WITH m AS (
  SELECT p.category,
         CAST(date_trunc('month', {ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')}) AS DATE) AS month,
         SUM(f.total_amount) AS revenue
  FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
  WHERE {ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')} IS NOT NULL
  GROUP BY 1, 2)
SELECT category, month, revenue,
       SUM(revenue) OVER (PARTITION BY category ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       AVG(revenue) OVER (PARTITION BY category ORDER BY month
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3,
       revenue / SUM(revenue) OVER (PARTITION BY month) AS month_share
FROM m
"""


def sales_dashboard(star: RetailStar) -> DataFrame:
    """One row per customer region and year: revenue, profit, customers, share, rank and growth."""
    dated = star.sales.where(F.col("sale_day").isNotNull())
    joined = star_join(dated, [
        _customer_dim(star.customers, region="region"),
        _product_dim(star.products, _unit_cost="cost"),
    ], fact_columns=["customer_id", "quantity", "total_amount", "sale_day"])
    joined = joined.withColumn("year", F.year("sale_day").cast("int")) \
                   .withColumn("_profit", line_profit("total_amount", "_unit_cost", "quantity"))
    yearly = distinct_count_by(joined, ["region", "year"], "customer_id", "customers", extra=[
        ("revenue", "sum", money("total_amount")),
        ("profit", "sum", F.col("_profit")),
    ]).withColumn("revenue", F.col("revenue").cast("double"))
    out = share_of_total(yearly, ["year"], "revenue", "revenue_share")
    out = number_within(out, ["year"], [F.col("revenue").desc()], "revenue_rank", "rank")
    out = previous_period(out, ["region"], "year", "revenue", "_prev")
    return (out.select("region", "year", F.col("revenue").cast("double").alias("revenue"),
                       F.col("profit").cast("double").alias("profit"), "customers",
                       "revenue_share", "revenue_rank", growth("revenue", "_prev").alias("revenue_growth"))
            .orderBy("year", "revenue_rank"))


SALES_DASHBOARD_SQL = f"""
WITH j AS (
  SELECT c.region, CAST(year({ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')}) AS INTEGER) AS year,
         f.customer_id, f.total_amount, f.total_amount - p.cost * f.quantity AS profit
  FROM retail_sale f
  JOIN retail_customer c ON f.customer_id = c.customer_id
  JOIN retail_product p ON f.product_id = p.product_id
  WHERE {ORACLE_SALE_DAY.replace('sale_date', 'f.sale_date')} IS NOT NULL),
y AS (
  SELECT region, year, {ORACLE_REVENUE} AS revenue, SUM(profit) AS profit,
         COUNT(DISTINCT customer_id) AS customers
  FROM j f GROUP BY region, year)
SELECT a.region, a.year, a.revenue, a.profit, a.customers,
       a.revenue / SUM(a.revenue) OVER (PARTITION BY a.year) AS revenue_share,
       CAST(RANK() OVER (PARTITION BY a.year ORDER BY a.revenue DESC) AS INTEGER) AS revenue_rank,
       a.revenue / NULLIF(b.revenue, 0) - 1 AS revenue_growth
FROM y a LEFT JOIN y b ON a.region IS NOT DISTINCT FROM b.region AND b.year = a.year - 1
ORDER BY a.year, revenue_rank
"""


# ---------------------------------------------------------------- customers

def monthly_new_customers(star: RetailStar) -> DataFrame:
    """Per month: customers buying for the first time and all customers active that month."""
    counted = star.sales.where(F.col("customer_id").isNotNull() & F.col("sale_day").isNotNull()) \
        .select("customer_id", month_start("sale_day").alias("month"))
    active_pairs = counted.distinct()
    first = active_pairs.groupBy("customer_id").agg(F.min("month").alias("month")) \
        .groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    active = active_pairs.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    return (active.join(first, "month", "left")
            .select("month", F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
                    "active_customers"))


MONTHLY_NEW_CUSTOMERS_SQL = f"""
WITH s AS (
  SELECT customer_id, CAST(date_trunc('month', {ORACLE_SALE_DAY}) AS DATE) AS month
  FROM retail_sale WHERE customer_id IS NOT NULL AND {ORACLE_SALE_DAY} IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS month FROM s GROUP BY customer_id)
SELECT a.month, COALESCE(n.new_customers, 0) AS new_customers, a.active_customers
FROM (SELECT month, COUNT(DISTINCT customer_id) AS active_customers FROM s GROUP BY month) a
LEFT JOIN (SELECT month, COUNT(*) AS new_customers FROM f GROUP BY month) n ON a.month = n.month
"""


def approx_distinct_customers_by_month(star: RetailStar) -> DataFrame:
    """Per month: exact number of sales and an HLL estimate of distinct customers."""
    return olap.summarize(star.sales, [month_start("sale_day").alias("month")], [
        Measure("sales_count", olap.COUNT_ROWS, cast="bigint"),
        Measure("customers_est", olap.APPROX_DISTINCT, "customer_id", cast="bigint"),
    ])


def customer_cohort_retention(star: RetailStar) -> DataFrame:
    """Monthly customer cohorts and how many of them buy again in later months.

    A customer's cohort is the calendar month of their first dated sale.  One
    row per (cohort_month, months_since_first) with customers active then:
    cohort_size (customers in the cohort), active_customers and
    retention_rate = active / cohort size.  Offset 0 has a rate of 1.
    Sales without a customer id or a valid date are left out.
    """
    pairs = star.sales.where(F.col("customer_id").isNotNull() & F.col("sale_day").isNotNull()) \
        .select("customer_id", month_start("sale_day").alias("month")).distinct()
    first = pairs.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    with_cohort = pairs.join(first, "customer_id")
    offset = F.months_between("month", "cohort_month").cast("int")
    active = with_cohort.groupBy("cohort_month", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_first", "cohort_size", "active_customers",
                    safe_ratio("active_customers", "cohort_size").alias("retention_rate"))
            .orderBy("cohort_month", "months_since_first"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', {ORACLE_SALE_DAY}) AS DATE) AS month
  FROM retail_sale WHERE customer_id IS NOT NULL AND {ORACLE_SALE_DAY} IS NOT NULL),
firsts AS (SELECT customer_id, MIN(month) AS cohort_month FROM pairs GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, p.month) AS INTEGER) AS months_since_first,
       s.cohort_size, COUNT(*) AS active_customers,
       COUNT(*) / s.cohort_size AS retention_rate
FROM pairs p JOIN firsts f ON p.customer_id = f.customer_id
JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, 2, s.cohort_size
ORDER BY 1, 2
"""

# Cumulative revenue shares that close class A and class B in an ABC (Pareto) analysis.
ABC_CLASS_A_SHARE = 0.80
ABC_CLASS_B_SHARE = 0.95


def product_abc_classes(star: RetailStar) -> DataFrame:
    """ABC (Pareto) classes of sold products by cumulative share of total revenue.

    Products are ordered by revenue, highest first, product id breaking ties.
    A product is class A while the revenue share of the products before it is
    under 80%, class B under 95%, class C after that.  The running revenue
    comes from the range-partitioned running sum, so no single task orders the
    whole catalogue; the total is one scalar aggregate.
    """
    totals = _with_products(_product_totals(star), star, product_name="product_name",
                            category="category")
    total_revenue = totals.agg(F.sum("revenue")).first()[0]
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    running = cumulative_within(totals, [], order, "cumulative_revenue", F.col("revenue"))
    share_before = F.try_divide(F.col("cumulative_revenue") - F.col("revenue"), F.lit(total_revenue))
    abc = (F.when(share_before < ABC_CLASS_A_SHARE, F.lit("A"))
            .when(share_before < ABC_CLASS_B_SHARE, F.lit("B")).otherwise(F.lit("C")))
    return running.select(
        "product_id", "product_name", "category", F.col("revenue").cast("double").alias("revenue"),
        F.col("cumulative_revenue").cast("double").alias("cumulative_revenue"),
        F.try_divide(F.col("cumulative_revenue"), F.lit(total_revenue)).alias("cumulative_share"),
        abc.alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH t AS (
  SELECT p.product_id, p.product_name, p.category, {ORACLE_REVENUE} AS revenue
  FROM retail_sale f JOIN retail_product p ON f.product_id = p.product_id
  GROUP BY 1, 2, 3),
c AS (
  SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, product_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
         SUM(revenue) OVER () AS total
  FROM t)
SELECT product_id, product_name, category, revenue, cumulative_revenue,
       cumulative_revenue / total AS cumulative_share,
       CASE WHEN (cumulative_revenue - revenue) / total < 0.80 THEN 'A'
            WHEN (cumulative_revenue - revenue) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""


# ---------------------------------------------------------------- preview

DEFAULT_PREVIEW_ROWS = 10


def result_preview(star: RetailStar, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first n sales by sale id (then every other column), with the number of rows left."""
    sales = star.sales.drop("sale_day")
    order = [F.col("sale_id").asc_nulls_last()] + \
            [F.col(c).asc_nulls_last() for c in sales.columns if c != "sale_id"]
    return preview(sales, order, n)


RESULT_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sale_id, customer_id NULLS LAST, product_id NULLS LAST,
            sale_date NULLS LAST, quantity NULLS LAST, unit_price NULLS LAST, total_amount NULLS LAST,
            discount_percent NULLS LAST, sales_rep NULLS LAST, region NULLS LAST) AS INTEGER) AS preview_pos,
       *, (SELECT COUNT(*) FROM retail_sale) - LEAST(10, (SELECT COUNT(*) FROM retail_sale)) AS remaining_rows
FROM (SELECT * FROM retail_sale
      ORDER BY sale_id, customer_id NULLS LAST, product_id NULLS LAST, sale_date NULLS LAST,
               quantity NULLS LAST, unit_price NULLS LAST, total_amount NULLS LAST,
               discount_percent NULLS LAST, sales_rep NULLS LAST, region NULLS LAST
      LIMIT 10)
ORDER BY preview_pos
"""


# ---------------------------------------------------------------- jobs

def sales_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_cube(retail_star(spark, folder))


def sales_detail_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_detail(retail_star(spark, folder))


def sales_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_kpis(retail_star(spark, folder))


def revenue_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_region(retail_star(spark, folder))


def sales_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_month(retail_star(spark, folder))


def sales_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_dashboard(retail_star(spark, folder))


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products(retail_star(spark, folder))


def product_revenue_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_revenue_rank(retail_star(spark, folder))


def product_units_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_units_rank(retail_star(spark, folder))


def yoy_growth_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return yoy_growth_by_category(retail_star(spark, folder))


def running_monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_monthly_sales(retail_star(spark, folder))


def category_brand_rollup_job(spark: SparkSession, folder: str) -> DataFrame:
    return category_brand_rollup(retail_star(spark, folder))


def sales_rep_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rep_performance(retail_star(spark, folder))


def monthly_new_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_new_customers(retail_star(spark, folder))


def discount_band_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return discount_band_summary(retail_star(spark, folder))


def sales_region_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_region_mismatch(retail_star(spark, folder))


def approx_distinct_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_customers_by_month(retail_star(spark, folder))


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohort_retention(retail_star(spark, folder))


def product_abc_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_abc_classes(retail_star(spark, folder))


def result_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return result_preview(retail_star(spark, folder))
