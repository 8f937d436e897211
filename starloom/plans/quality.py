"""Data-quality jobs over the web staging tables and both stars.

Each job also has a ``*_job(spark, folder)`` form that reads its tables from a
dataset folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import LENIENT_BIGINT, STRICT_DATE, TEXT_RULES, WEB_SPECS
from starloom.operators.quality import (
    column_profile,
    duplicate_keys,
    first_broken_rule,
    key_exists,
    orphan_keys,
)
from starloom.plans.stars import RetailStar, WebStar, conform_web, retail_star, web_staging
from starloom.plans.web_reference import CONFORMED_WEB, duck_lenient_double, duck_lenient_int
from starloom.sources.shared import shared_dir
from starloom.sources.store import TableStore
from starloom.sources.tables import WEB_STAGING_TABLES


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_quality_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per staging column: rows, NULLs, blank values and values its conform rule rejects."""
    return _union_all([column_profile(raw[t], WEB_SPECS[t], t) for t in WEB_STAGING_TABLES])


def _profile_sql() -> str:
    parts = []
    for table, spec in WEB_SPECS.items():
        for rule in spec.columns:
            col = rule.src
            blank = f"({col} IS NOT NULL AND trim(CAST({col} AS VARCHAR), ' ') = '')"
            if rule.rule in TEXT_RULES:
                bad = "0"
            elif rule.rule == STRICT_DATE:
                bad = (f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND NOT {blank} AND "
                       f"(NOT regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                       f"OR try_cast({col} AS DATE) IS NULL))")
            elif "double" in rule.rule or rule.rule == "imputed_sales":
                bad = (f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND NOT {blank} "
                       f"AND {duck_lenient_double(col)} IS NULL)")
            else:
                target = "BIGINT" if rule.rule == LENIENT_BIGINT else "INTEGER"
                bad = (f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND NOT {blank} "
                       f"AND {duck_lenient_int(col, target)} IS NULL)")
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS total_rows, "
                         f"COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count, "
                         f"COUNT(*) FILTER (WHERE {blank}) AS blank_count, CAST({bad} AS BIGINT) AS bad_count "
                         f"FROM {table}")
    return " UNION ALL ".join(parts)


STAGING_QUALITY_REPORT_SQL = _profile_sql()


def dimension_duplicate_keys(web: WebStar, retail: RetailStar) -> DataFrame:
    """Dimension keys that occur on more than one row, with their number of distinct versions."""
    return _union_all([
        duplicate_keys(web.date, "date_key", "date_dim"),
        duplicate_keys(web.customer, "customer_key", "customer_dim"),
        duplicate_keys(web.product, "product_key", "product_dim"),
        duplicate_keys(web.promotion, "promotion_key", "promotion_dim"),
        duplicate_keys(web.channel, "web_channel_key", "web_channel_dim"),
        duplicate_keys(retail.customers, "customer_id", "retail_customer"),
        duplicate_keys(retail.products, "product_id", "retail_product"),
    ])


DIMENSION_DUPLICATE_KEYS_SQL = CONFORMED_WEB + """
, dup(table_name, key_value, row_hash) AS (
  SELECT 'date_dim', date_key, hash(d) FROM d WHERE date_key IS NOT NULL
  UNION ALL SELECT 'customer_dim', customer_key, hash(c) FROM c WHERE customer_key IS NOT NULL
  UNION ALL SELECT 'product_dim', product_key, hash(p) FROM p WHERE product_key IS NOT NULL
  UNION ALL SELECT 'promotion_dim', promotion_key, hash(pr) FROM pr WHERE promotion_key IS NOT NULL
  UNION ALL SELECT 'web_channel_dim', web_channel_key, hash(ch) FROM ch WHERE web_channel_key IS NOT NULL
  UNION ALL SELECT 'retail_customer', customer_id, hash(rc) FROM retail_customer rc WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'retail_product', product_id, hash(rp) FROM retail_product rp WHERE product_id IS NOT NULL)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, COUNT(*) AS row_count,
       COUNT(DISTINCT row_hash) AS distinct_rows
FROM dup GROUP BY table_name, key_value HAVING COUNT(*) >= 2
"""


def orphan_fact_keys(web: WebStar, retail: RetailStar) -> DataFrame:
    """Per fact foreign-key column: rows, NULL keys, orphan rows and distinct orphan keys."""
    return _union_all([
        orphan_keys(web.fact, [
            ("date_key", web.date, "date_key"),
            ("customer_key", web.customer, "customer_key"),
            ("product_key", web.product, "product_key"),
            ("promotion_key", web.promotion, "promotion_key"),
            ("web_channel_key", web.channel, "web_channel_key"),
        ], "web_sales_fact"),
        orphan_keys(retail.sales, [
            ("customer_id", retail.customers, "customer_id"),
            ("product_id", retail.products, "product_id"),
        ], "retail_sale"),
    ])


def _orphan_sql(table: str, fact: str, column: str, dim: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE x.{column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.{column} IS NOT NULL AND x.{column} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT x.{column}) FILTER (WHERE x.{column} IS NOT NULL AND x.{column} NOT IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM {fact} x"""


ORPHAN_FACT_KEYS_SQL = CONFORMED_WEB + " UNION ALL ".join([
    _orphan_sql("web_sales_fact", "f", "date_key", "d", "date_key"),
    _orphan_sql("web_sales_fact", "f", "customer_key", "c", "customer_key"),
    _orphan_sql("web_sales_fact", "f", "product_key", "p", "product_key"),
    _orphan_sql("web_sales_fact", "f", "promotion_key", "pr", "promotion_key"),
    _orphan_sql("web_sales_fact", "f", "web_channel_key", "ch", "web_channel_key"),
    _orphan_sql("retail_sale", "retail_sale", "customer_id", "retail_customer", "customer_id"),
    _orphan_sql("retail_sale", "retail_sale", "product_id", "retail_product", "product_id"),
])


def fact_exact_dedup(raw_fact: DataFrame) -> DataFrame:
    """The raw fact with whole-row repeats (re-sent load files) removed; NULLs compare equal.

    Repeats seldom share a file, so rows are spread by their contents first: a task then holds
    one small partition of distinct rows, not those of a whole input split.
    """
    return raw_fact.repartition(*raw_fact.columns).distinct()


FACT_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM web_sales_fact"

# Quarantine rules in the order they are checked.
QUARANTINE_RULES = ("bad_date_key", "bad_customer_key", "bad_product_key", "bad_quantity",
                    "bad_unit_price", "bad_sales_amount")


def screen_fact(web: WebStar, fact: DataFrame | None = None) -> DataFrame:
    """The conformed fact, or some rows of it, with ``reason``: the first quarantine rule a row breaks, NULL if clean."""
    f = key_exists(web.fact if fact is None else fact, "date_key", web.date, "date_key", "_date_ok")
    f = key_exists(f, "customer_key", web.customer, "customer_key", "_customer_ok")
    f = key_exists(f, "product_key", web.product, "product_key", "_product_ok")
    reason = first_broken_rule([
        ("bad_date_key", ~F.col("_date_ok")),
        ("bad_customer_key", ~F.col("_customer_ok")),
        ("bad_product_key", ~F.col("_product_ok")),
        ("bad_quantity", F.col("quantity").isNull()),
        ("bad_unit_price", F.col("unit_price").isNull()),
        ("bad_sales_amount", F.col("sales_amount").isNull()),
    ])
    return f.withColumn("reason", reason).drop("_date_ok", "_customer_ok", "_product_ok")


QUARANTINE_COLUMNS = ["sales_key", "order_number", "source_file", "loaded_at", "reason"]


def fact_quarantine(web: WebStar, store: TableStore) -> DataFrame:
    """Store loadable and quarantined fact rows as two tables; return the quarantined rows.

    Screening runs once: the screened fact is written a single time, partitioned by
    status, and ``web_sales_fact_clean`` and ``web_sales_fact_quarantine`` are tables over
    the files of one status each.  The quarantine keeps every fact column, so rejected
    rows can be repaired.
    """
    screened = screen_fact(web).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined")))
    # A task sorts its rows by status to write them, so rows are spread into partitions of limited size before.
    # Two status values: each task writes at most two files.
    screened = screened.hint("rebalance", "sales_key", "order_number")
    stored = store.save(screened, "web_sales_fact_screened", partition_by=["status"], rebalance=False)
    folder = store.current_path("web_sales_fact_screened")
    columns = stored.drop("status").schema
    store.register("web_sales_fact_clean", f"{folder}/status=clean", schema=columns)
    store.register("web_sales_fact_quarantine", f"{folder}/status=quarantined", schema=columns)
    return stored.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)


FACT_QUARANTINE_SQL = CONFORMED_WEB + """
SELECT f.sales_key, f.order_number, f.source_file, f.loaded_at,
  CASE WHEN f.date_key IS NULL OR f.date_key NOT IN (SELECT date_key FROM d WHERE date_key IS NOT NULL) THEN 'bad_date_key'
       WHEN f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM c WHERE customer_key IS NOT NULL) THEN 'bad_customer_key'
       WHEN f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM p WHERE product_key IS NOT NULL) THEN 'bad_product_key'
       WHEN f.quantity IS NULL THEN 'bad_quantity'
       WHEN f.unit_price IS NULL THEN 'bad_unit_price'
       WHEN f.sales_amount IS NULL THEN 'bad_sales_amount' END AS reason
FROM f
"""

FACT_QUARANTINE_SQL = "SELECT * FROM (" + FACT_QUARANTINE_SQL + ") WHERE reason IS NOT NULL"


# ---------------------------------------------------------------- jobs

def staging_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_quality_report(web_staging(spark, folder))


def dimension_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_duplicate_keys(conform_web(web_staging(spark, folder)), retail_star(spark, folder))


def orphan_fact_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_fact_keys(conform_web(web_staging(spark, folder)), retail_star(spark, folder))


def fact_exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return fact_exact_dedup(web_staging(spark, folder)["web_sales_fact"])


def fact_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, f"{shared_dir(spark)}/warehouse", "web_warehouse")
    return fact_quarantine(conform_web(web_staging(spark, folder)), store)
