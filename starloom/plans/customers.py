"""Customers over time: the history of the customer dimension, and sales by what a customer was when buying.

Customers arrive as deliveries: one row per customer and extract, with the time it was loaded.
Each job also has a ``*_job(spark, folder)`` form that reads its tables from a dataset folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.parsing import date_from_key, utc_date
from starloom.operators.merge import merge_buckets
from starloom.operators.timeline import last_before
from starloom.plans.stars import web_star
from starloom.plans.web_reference import CONFORMED_WEB, duck_date_from_key
from starloom.sources.shared import dataset_folder
from starloom.sources.store import KeyedTable, hash_buckets
from starloom.sources.tables import read_table

CUSTOMER_KEY = "customer_key"
CUSTOMER_ATTRIBUTES = ["customer_full_name", "gender", "age", "region", "city", "postal_code", "loyalty_tier", "preferred_payment"]
UNKNOWN_TIER = "(Unknown)"

#: Buckets of the stored history: a merge rewrites those that hold one of its customers.
HISTORY_BUCKETS = 64


def history_table(spark: SparkSession, path: str, buckets: int = HISTORY_BUCKETS) -> KeyedTable:
    """The stored customer history: every delivery once, marked where a version starts and until when it was valid."""
    return KeyedTable(spark, path, CUSTOMER_KEY, hash_buckets(buckets))


def mark_versions(deliveries: DataFrame) -> DataFrame:
    """Add starts_version and valid_to to distinct deliveries.

    A delivery starts a version when it is the customer's first or differs from the one before
    it in any attribute; NULL equals NULL. valid_to is when the next version starts.
    """
    now = F.struct(*CUSTOMER_ATTRIBUTES)
    known = last_before(deliveries, [CUSTOMER_KEY], "loaded_at", now, "_before")
    known = known.withColumn("starts_version", ~F.col("_before").eqNullSafe(now)).drop("_before")
    start = F.when(F.col("starts_version"), F.col("loaded_at"))
    marked = last_before(known, [CUSTOMER_KEY], "loaded_at", start, "valid_to", reverse=True)
    return marked.withColumn("valid_to", F.when(F.col("starts_version"), F.col("valid_to")))


def merge_deliveries(table: KeyedTable, deliveries: DataFrame) -> int:
    """Merge deliveries into the stored history; return the table version written.

    Deliveries may come late, repeated or in any order: a late one splits the period it falls
    into. That takes the times at which a value was merely confirmed, so these stay stored.
    Rows equal in customer and load time are copies. NULL customer keys are left out.
    """
    def combine(rows: DataFrame) -> DataFrame:
        return mark_versions(rows.drop("starts_version", "valid_to").dropDuplicates([CUSTOMER_KEY, "loaded_at"]))

    return merge_buckets(table, deliveries.select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, "loaded_at"), combine)


def customer_versions(table: KeyedTable) -> DataFrame:
    """Every version of every customer with the period in which it was valid (valid_to excluded)."""
    return table.read().where("starts_version").select(
        CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES, F.col("loaded_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def customer_dim_history(table: KeyedTable, extract: DataFrame) -> DataFrame:
    """Merge those deliveries of the extract that are not stored yet, and return all versions."""
    stored = table.read()
    if stored is not None:
        extract = extract.join(stored.select(CUSTOMER_KEY, "loaded_at"), [CUSTOMER_KEY, "loaded_at"], "left_anti")
    merge_deliveries(table, extract)
    if table.current_version() is None:
        raise ValueError("no customer has been delivered yet")
    return customer_versions(table)


_ATTRIBUTES_SQL = ", ".join(CUSTOMER_ATTRIBUTES)

CUSTOMER_DIM_HISTORY_SQL = f"""
WITH once AS (SELECT DISTINCT ON (customer_key, loaded_at) * FROM customer_extract),
compared AS (
  SELECT *, row({_ATTRIBUTES_SQL}) AS now, lag(row({_ATTRIBUTES_SQL})) OVER w AS before, row_number() OVER w AS n
  FROM once WINDOW w AS (PARTITION BY customer_key ORDER BY loaded_at)),
versions AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY customer_key ORDER BY loaded_at) AS valid_to
  FROM compared WHERE n = 1 OR now IS DISTINCT FROM before)
SELECT customer_key, {_ATTRIBUTES_SQL}, loaded_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
"""


def sales_by_tier_at_sale(fact: DataFrame, extract: DataFrame) -> DataFrame:
    """Web sales by the loyalty tier held on the day of the sale and the tier held now.

    The tier at sale comes from the customer's latest delivery on or before the sale's day, the
    tier now from the latest of all. Without such a delivery, with a NULL tier in it, or for the
    tier at sale without a valid day, it is ``(Unknown)``. Every fact row counts once.

    Sales are first added up per customer and day and deliveries reduced to one a day, so that
    a customer's timeline has at most two rows per calendar day, however many sales it holds.
    """
    day = date_from_key("date_key")
    sales = fact.groupBy(F.col(CUSTOMER_KEY).cast("bigint").alias(CUSTOMER_KEY), day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_sales"))
    # The tier travels in a struct, so that a NULL tier still hides older ones.
    delivered = extract.where(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY, utc_date("loaded_at").alias("_day")).agg(
        F.max_by(F.struct("loyalty_tier"), "loaded_at").alias("_tier"))
    events = sales.unionByName(delivered, allowMissingColumns=True)
    timeline = Window.partitionBy(CUSTOMER_KEY).orderBy("_day", F.col("_lines").isNotNull())
    until_now = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = timeline.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tiers = events.select("_lines", "_sales", F.last("_tier", ignorenulls=True).over(until_now).alias("_then"),
                          F.last("_tier", ignorenulls=True).over(whole).alias("_now")).where(F.col("_lines").isNotNull())
    named = lambda tier: F.coalesce(F.col(f"{tier}.loyalty_tier"), F.lit(UNKNOWN_TIER))
    return tiers.groupBy(named("_then").alias("tier_at_sale"), named("_now").alias("tier_now")).agg(
        F.sum("_lines").alias("line_count"), F.sum("_sales").alias("sales"))


SALES_BY_TIER_AT_SALE_SQL = CONFORMED_WEB + f"""
, sale AS (SELECT row_number() OVER () AS n, customer_key, sales_amount, {duck_date_from_key('date_key')} AS sale_day FROM f),
tiers AS (
  SELECT s.n, any_value(s.sales_amount) AS sales_amount,
         arg_max({{'tier': e.loyalty_tier}}, e.loaded_at) FILTER (WHERE CAST(e.loaded_at AS DATE) <= s.sale_day) AS sold,
         arg_max({{'tier': e.loyalty_tier}}, e.loaded_at) AS latest
  FROM sale s LEFT JOIN customer_extract e ON s.customer_key = e.customer_key GROUP BY s.n)
SELECT COALESCE(sold.tier, '{UNKNOWN_TIER}') AS tier_at_sale, COALESCE(latest.tier, '{UNKNOWN_TIER}') AS tier_now,
       COUNT(*) AS line_count, SUM(sales_amount) AS sales
FROM tiers GROUP BY 1, 2
"""


# ---------------------------------------------------------------- jobs

def customer_dim_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the dataset's stored history up to date: a first run merges all deliveries, later runs the new ones."""
    table = history_table(spark, dataset_folder(spark, "history/customer_dim", folder))
    return customer_dim_history(table, read_table(spark, folder, "customer_extract"))


def sales_by_tier_at_sale_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_tier_at_sale(web_star(spark, folder).fact, read_table(spark, folder, "customer_extract"))
