"""Market baskets: which web products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.pairs import BLOCK_ITEMS, pairs_within
from starloom.plans.stars import WebStar, web_star
from starloom.plans.web_reference import CONFORMED_WEB


def products_bought_together(web: WebStar, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every pair of products that shares an order, with how often and how much more often than by chance.

    A basket is the set of known products of one order, so repeated rows change nothing. support
    is the share of all baskets that hold both products, the confidences are the shares among
    the baskets that hold one of them, and lift is support over what independent products would have.
    """
    known = web.product.select("product_key").where("product_key IS NOT NULL").distinct()
    items = web.fact.select("order_number", "product_key").where("order_number IS NOT NULL").distinct() \
        .join(known, "product_key", "left_semi")
    baskets = items.select("order_number").distinct().count()
    held = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("held"))
    pairs = pairs_within(items, "order_number", "product_key", block_items).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    pairs = pairs.join(held.select(F.col("product_key").alias("a"), F.col("held").alias("_a")), "a") \
        .join(held.select(F.col("product_key").alias("b"), F.col("held").alias("_b")), "b")
    together, total = F.col("orders_together").cast("double"), F.lit(float(baskets))
    return pairs.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together",
                        F.try_divide(together, total).alias("support"), (together / F.col("_a")).alias("confidence_a_to_b"),
                        (together / F.col("_b")).alias("confidence_b_to_a"),
                        (together * total / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = CONFORMED_WEB + """
, item AS (SELECT DISTINCT order_number, product_key FROM f WHERE product_key IN (SELECT product_key FROM p)),
held AS (SELECT product_key, COUNT(*) AS n FROM item GROUP BY 1),
pair AS (
  SELECT x.product_key AS a, y.product_key AS b, COUNT(*) AS n
  FROM item x JOIN item y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, pair.n AS orders_together, pair.n / t.n AS support, pair.n / ha.n AS confidence_a_to_b,
       pair.n / hb.n AS confidence_b_to_a, pair.n * t.n / (ha.n * hb.n) AS lift
FROM pair JOIN held ha ON a = ha.product_key JOIN held hb ON b = hb.product_key,
     (SELECT COUNT(DISTINCT order_number) AS n FROM item) t
"""


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(web_star(spark, folder))
