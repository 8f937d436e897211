"""Company scorecards: KPIs along many single dimensions, and monthly sales of both channels side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.measures import month_start, safe_ratio
from starloom.functions.parsing import date_from_key
from starloom.operators.merge import latest_per_key
from starloom.operators.star import Dim, star_join
from starloom.plans.retail import (DEFAULT_KPI_THRESHOLD, KPI_LEAST, KPI_MOST, KPI_SUMS, ORACLE_REVENUE, ORACLE_SALE_DAY,
                                   kpi_measures, kpi_parts)
from starloom.plans.stars import RetailStar, WebStar, retail_star, web_star
from starloom.plans.web_reference import CONFORMED_WEB, duck_date_from_key

# ---------------------------------------------------------------- KPIs along single dimensions

# Dimension name -> (table of the retail star, column).
SCORECARD_DIMENSIONS = {
    "customer_region": ("customers", "region"), "country": ("customers", "country"), "segment": ("customers", "segment"),
    "age_group": ("customers", "age_group"), "category": ("products", "category"), "subcategory": ("products", "subcategory"),
    "brand": ("products", "brand"), "sales_rep": ("sales", "sales_rep"), "selling_region": ("sales", "region"),
}


def kpi_scorecard(star: RetailStar, dimensions: Sequence[str] = tuple(SCORECARD_DIMENSIONS),
                  threshold: float = DEFAULT_KPI_THRESHOLD) -> DataFrame:
    """The thirteen sales KPIs per value of each dimension, for values with revenue above ``threshold``.

    Sales are joined and summed once, per customer and combination of attributes. Those sums are
    dealt out by customer; each is then added to its value in every dimension inside the task that
    holds the customer, so that customers are counted once per value and only one row per value
    and task is shuffled again, however many dimensions there are.
    """
    of = lambda table: {name: SCORECARD_DIMENSIONS[name][1] for name in dimensions if SCORECARD_DIMENSIONS[name][0] == table}
    sales = star.sales.select("sale_id", "customer_id", "product_id", "quantity", "total_amount", "discount_percent", "sale_day",
                              *[F.col(column).alias(name) for name, column in of("sales").items()])
    joined = star_join(sales, [Dim(star.customers, "customer_id", "customer_id", of("customers")),
                               Dim(star.products, "product_id", "product_id", of("products") | {"_unit_cost": "cost"})])
    sums = joined.groupBy(*dimensions, "customer_id").agg(*kpi_parts()).repartition("customer_id")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value")) for name in dimensions]))
    merged = [F.sum(c).alias(c) for c in KPI_SUMS] + [F.min(c).alias(c) for c in KPI_LEAST] + [F.max(c).alias(c) for c in KPI_MOST]
    per_customer = sums.select(values.alias("_v"), "*").groupBy("_v.dimension", "_v.value", "customer_id").agg(*merged)
    return per_customer.groupBy("dimension", "value").agg(*kpi_measures()).where(F.col("total_revenue") > F.lit(threshold))


def _scorecard_sql() -> str:
    alias = {"customers": "c", "products": "p", "sales": "f"}
    sale_day = ORACLE_SALE_DAY.replace("sale_date", "f.sale_date")
    return " UNION ALL ".join(f"""
SELECT '{name}' AS dimension, {alias[table]}.{column} AS value, COUNT(DISTINCT f.sale_id) AS number_of_orders,
       COUNT(DISTINCT f.customer_id) AS unique_customers, CAST(SUM(f.quantity) AS BIGINT) AS total_units_sold,
       {ORACLE_REVENUE} AS total_revenue, AVG(f.total_amount) AS avg_order_value, MIN(f.total_amount) AS min_order_value,
       MAX(f.total_amount) AS max_order_value, AVG(f.discount_percent) AS avg_discount_pct,
       COUNT(*) FILTER (WHERE f.discount_percent > 0) AS discounted_orders,
       SUM(f.total_amount - p.cost * f.quantity) AS estimated_profit, AVG(f.total_amount - p.cost * f.quantity) AS avg_profit_per_order,
       MIN({sale_day}) AS first_sale_date, MAX({sale_day}) AS last_sale_date
FROM retail_sale f JOIN retail_customer c ON f.customer_id = c.customer_id JOIN retail_product p ON f.product_id = p.product_id
GROUP BY {alias[table]}.{column} HAVING {ORACLE_REVENUE} > 500""" for name, (table, column) in SCORECARD_DIMENSIONS.items())


KPI_SCORECARD_SQL = _scorecard_sql()


# ---------------------------------------------------------------- both channels by month

UNKNOWN_CATEGORY = "(unknown)"


def _by_category(sales: DataFrame, products: DataFrame, key: str, name: str) -> DataFrame:
    """Sales (month, product key, amount) per month and the product's cleaned category.

    Amounts are added up per product before the join, and repeated product rows count once.
    """
    per_product = sales.groupBy("month", key).agg(F.sum(F.coalesce("amount", F.lit(0.0))).alias(name))
    cleaned = F.lower(F.trim("category"))
    categories = products.select(F.col(key).alias("_key"), F.when(cleaned != "", cleaned).alias("_category")).dropDuplicates(["_key"])
    return per_product.join(categories, F.col(key) == F.col("_key"), "left").groupBy(
        "month", F.coalesce("_category", F.lit(UNKNOWN_CATEGORY)).alias("category")).agg(F.sum(name).alias(name))


def company_monthly_sales(web: WebStar, retail: RetailStar) -> DataFrame:
    """Web and retail sales per month and product category, and the web's share.

    Of a web order line only the latest version counts, of repeated retail sales one.
    Categories are compared without letter case and outer spaces. Sales without a valid
    date are under a NULL month.
    """
    lines = latest_per_key(web.fact.select("sales_key", "loaded_at", "date_key", "product_key", "sales_amount"), "sales_key", "loaded_at")
    online = lines.select(month_start(date_from_key("date_key")).alias("month"), "product_key", F.col("sales_amount").alias("amount"))
    stores = retail.sales.select("sale_id", "sale_day", "product_id", "total_amount").dropDuplicates(["sale_id"]).select(
        month_start("sale_day").alias("month"), "product_id", F.col("total_amount").alias("amount"))
    both = _by_category(online, web.product, "product_key", "web_sales").unionByName(
        _by_category(stores, retail.products, "product_id", "retail_sales"), allowMissingColumns=True)
    total: Column = F.col("web_sales") + F.col("retail_sales")
    return both.groupBy("month", "category").agg(
        F.coalesce(F.sum("web_sales"), F.lit(0.0)).alias("web_sales"), F.coalesce(F.sum("retail_sales"), F.lit(0.0)).alias("retail_sales")) \
        .withColumn("web_share", safe_ratio("web_sales", total))


COMPANY_MONTHLY_SALES_SQL = CONFORMED_WEB + f"""
, line AS (
  SELECT date_key, product_key, sales_amount FROM f WHERE sales_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sales_key ORDER BY loaded_at DESC) = 1),
sale AS (SELECT DISTINCT ON (sale_id) * FROM retail_sale),
both_channels AS (
  SELECT date_trunc('month', {duck_date_from_key('date_key')}) AS month, lower(trim(x.category, ' ')) AS category,
         COALESCE(sales_amount, 0) AS web, 0 AS retail
  FROM line LEFT JOIN (SELECT DISTINCT ON (product_key) * FROM p) x ON line.product_key = x.product_key
  UNION ALL
  SELECT date_trunc('month', {ORACLE_SALE_DAY}), lower(trim(y.category, ' ')), 0, COALESCE(total_amount, 0)
  FROM sale LEFT JOIN retail_product y ON sale.product_id = y.product_id)
SELECT CAST(month AS DATE) AS month, COALESCE(NULLIF(category, ''), '{UNKNOWN_CATEGORY}') AS category, CAST(SUM(web) AS DOUBLE) AS web_sales,
       CAST(SUM(retail) AS DOUBLE) AS retail_sales, SUM(web) / NULLIF(SUM(web) + SUM(retail), 0) AS web_share
FROM both_channels GROUP BY 1, 2
"""


# ---------------------------------------------------------------- jobs

def kpi_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    return kpi_scorecard(retail_star(spark, folder))


def company_monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return company_monthly_sales(web_star(spark, folder), retail_star(spark, folder))
