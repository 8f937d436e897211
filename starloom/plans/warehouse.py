"""Warehouse jobs: build and store the conformed stars, stored summaries and keyed merges.

Stored tables live in a :class:`~starloom.sources.store.TableStore`.  Every
job writes tables that are a pure function of its inputs and replaces earlier
contents, so a rerun, also after a stop midway, leaves the same tables.
Each job also has a ``*_job(spark, folder)`` form that reads its inputs from a
dataset folder and stores under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.conform import type_retail_sales
from starloom.operators.merge import merge_latest
from starloom.operators.star import Dim, star_join
from starloom.plans.stars import WebStar, conform_web, web_staging
from starloom.plans.web_reference import CONFORMED_WEB
from starloom.sources.shared import dataset_folder, shared_dir
from starloom.sources.store import BUCKET_COLUMN, KeyedTable, TableStore
from starloom.sources.tables import RETAIL_TABLES, WEB_STAGING_TABLES, read_tables

WEB_NAMESPACE = "web_warehouse"
RETAIL_NAMESPACE = "retail_warehouse"


def default_store(spark: SparkSession, namespace: str) -> TableStore:
    """The store under the session's shared folder for ``namespace``."""
    return TableStore(spark, f"{shared_dir(spark)}/warehouse", namespace)


# ---------------------------------------------------------------- builds

def warehouse_build(raw: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Conform and store the six web staging tables; return (table_name, row_count) per stored table.

    Conforming keeps every row, so each stored table has its staging table's
    row count.  A strict conversion failure fails the job.
    """
    store.ensure_namespace()
    store.save_all(conform_web(raw).tables())
    return store.row_counts(list(WEB_STAGING_TABLES))


WAREHOUSE_BUILD_SQL = """
SELECT * FROM (
  SELECT 'date_dim' AS table_name, COUNT(*) AS row_count FROM date_dim
  UNION ALL SELECT 'customer_dim', COUNT(*) FROM customer_dim
  UNION ALL SELECT 'product_dim', COUNT(*) FROM product_dim
  UNION ALL SELECT 'promotion_dim', COUNT(*) FROM promotion_dim
  UNION ALL SELECT 'web_channel_dim', COUNT(*) FROM web_channel_dim
  UNION ALL SELECT 'web_sales_fact', COUNT(*) FROM web_sales_fact)
ORDER BY table_name
"""


def retail_star_load(raw: Mapping[str, DataFrame], store: TableStore) -> DataFrame:
    """Store the retail star with sale dates typed as dates; return stored row counts."""
    store.ensure_namespace()
    store.save_all({"retail_customer": raw["retail_customer"], "retail_product": raw["retail_product"],
                    "retail_sale": type_retail_sales(raw["retail_sale"], strict=True)})
    return store.row_counts(list(RETAIL_TABLES))


RETAIL_STAR_LOAD_SQL = """
SELECT * FROM (
  SELECT 'retail_customer' AS table_name, COUNT(*) AS row_count FROM retail_customer
  UNION ALL SELECT 'retail_product', COUNT(*) FROM retail_product
  UNION ALL SELECT 'retail_sale', COUNT(*) FROM retail_sale)
ORDER BY table_name
"""


# ---------------------------------------------------------------- monthly summary

SUMMARY_KEYS = ["year", "month", "category"]
CHECKSUM_TYPE = "decimal(38,0)"


def summarize_month_category(web: WebStar, fact: DataFrame | None = None, checksum: bool = False) -> DataFrame:
    """(year, month, category) summary of fact rows that loses no row.

    Facts are left-joined to dates and products; unmatched rows fall under
    year and month -1 and category '(Unknown)'.  NULL measures count as 0.
    Facts are aggregated per (date_key, product_key) before the joins.  With
    ``checksum`` a column of that name is added: an exact sum of row hashes, equal
    for equal measures in any order, that adds up over loads like the measures.
    """
    f = web.fact if fact is None else fact
    zero = F.lit(0.0)
    qty = F.coalesce(F.col("quantity").cast("double"), zero)
    sales = F.coalesce(F.col("sales_amount"), zero)
    cost = F.coalesce(F.col("cost_amount"), zero)
    # Wide enough for sums over any number of rows; sums of longs would overflow.
    hashes = [F.sum(F.xxhash64(qty, sales, cost).cast("decimal(28,0)")).alias("_hash")] if checksum else []
    per_key = f.groupBy("date_key", "product_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(qty).alias("_qty"), F.sum(sales).alias("_sales"),
        F.sum(cost).alias("_cost"), F.sum(sales - cost).alias("_profit"), *hashes)
    joined = star_join(per_key, [
        Dim(web.date, "date_key", "date_key", {"_year": "year", "_month": "month"}),
        Dim(web.product, "product_key", "product_key", {"_category": "category"}),
    ], how="left")
    return joined.groupBy(
        F.coalesce("_year", F.lit(-1)).cast("int").alias("year"),
        F.coalesce("_month", F.lit(-1)).cast("int").alias("month"),
        F.coalesce("_category", F.lit("(Unknown)")).alias("category"),
    ).agg(F.sum("_n").cast("bigint").alias("row_count"),
          F.sum("_qty").cast("double").alias("qty"),
          F.sum("_sales").cast("double").alias("sales"),
          F.sum("_cost").cast("double").alias("cost"),
          F.sum("_profit").cast("double").alias("profit"),
          *([F.sum("_hash").cast(CHECKSUM_TYPE).alias("checksum")] if checksum else []))


def monthly_category_summary(web: WebStar, store: TableStore) -> DataFrame:
    """Store the monthly category summary, replacing an earlier one; return it ordered."""
    stored = store.save(summarize_month_category(web), "monthly_category_summary")
    return stored.orderBy(*SUMMARY_KEYS)


MONTHLY_CATEGORY_SUMMARY_SQL = CONFORMED_WEB + """
SELECT CAST(COALESCE(d.year, -1) AS INTEGER) AS year, CAST(COALESCE(d.month, -1) AS INTEGER) AS month,
       COALESCE(p.category, '(Unknown)') AS category, COUNT(*) AS row_count,
       SUM(COALESCE(CAST(f.quantity AS DOUBLE), 0)) AS qty, SUM(COALESCE(f.sales_amount, 0)) AS sales,
       SUM(COALESCE(f.cost_amount, 0)) AS cost,
       SUM(COALESCE(f.sales_amount, 0) - COALESCE(f.cost_amount, 0)) AS profit
FROM f LEFT JOIN d ON f.date_key = d.date_key LEFT JOIN p ON f.product_key = p.product_key
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored monthly summary, bucketed by month so that a refresh rewrites only its months."""
    return KeyedTable(spark, path, "year", bucket_expr=F.col("year") * 100 + F.col("month"))


def refresh_summary(web: WebStar, load: DataFrame, table: KeyedTable,
                    table_version: int | None = None) -> int:
    """Bring the stored summary up to date after one fact load; return the version written.

    The load's own summary is added to the stored rows of the (year, month)
    groups it touches, and only those month buckets are written, as a new
    table version; every other month keeps its stored rows.  A load whose
    ``table_version`` is already committed (a rerun) changes nothing.
    """
    stored_version = table.current_version()
    if table_version is not None and stored_version is not None and table_version <= stored_version:
        return stored_version
    if table_version is None:
        table_version = 1 if stored_version is None else stored_version + 1
    # The load's summary feeds two actions (its months, then the merge); it is
    # kept after the first rather than recomputed.
    delta = table.with_bucket(summarize_month_category(web, load, checksum=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = sorted(r[0] for r in delta.select(BUCKET_COLUMN).distinct().collect())
        if not touched:
            return stored_version if stored_version is not None else 0
        old = table.read(touched)
        combined = delta
        if old is not None:
            combined = delta.unionByName(table.with_bucket(old), allowMissingColumns=True)
        merged = combined.groupBy(*SUMMARY_KEYS, BUCKET_COLUMN).agg(
            *[F.sum(c).cast(t).alias(c) for c, t in (("row_count", "bigint"), ("qty", "double"),
                                                     ("sales", "double"), ("cost", "double"),
                                                     ("profit", "double"), ("checksum", CHECKSUM_TYPE))])
        table.write_buckets(merged, table_version, touched)
        return table_version
    finally:
        delta.unpersist()


def summary_incremental_refresh(web: WebStar, table: KeyedTable) -> DataFrame:
    """Bring the stored summary up to date with the fact and its dimensions, and return it.

    The fact is summarised in one pass, and only the months whose row counts or checksums
    differ from the stored ones are written; months without rows any more are dropped.
    Load files and arrival times play no part, so rows count however late, early or undated
    they arrive, and the stored summary always equals a rebuild.
    """
    fresh = table.with_bucket(summarize_month_category(web, checksum=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        both, stored = fresh.withColumn("_fresh", F.lit(True)), table.read()
        if stored is not None:
            both = both.unionByName(table.with_bucket(stored), allowMissingColumns=True)
        # A row that is the same on both sides makes a pair.
        pairs = both.groupBy(BUCKET_COLUMN, *SUMMARY_KEYS, "row_count", "checksum").agg(
            F.count(F.lit(1)).alias("_sides"), F.max("_fresh").alias("_fresh"))
        changed = pairs.groupBy(BUCKET_COLUMN).agg(F.min("_sides").alias("_sides"), F.max("_fresh").alias("_fresh")) \
            .where("_sides = 1").collect()
        if changed:
            filled = sorted(r[BUCKET_COLUMN] for r in changed if r["_fresh"])
            table.write_buckets(fresh.where(F.col(BUCKET_COLUMN).isin(filled)), (table.current_version() or 0) + 1, filled,
                                dropped=[r[BUCKET_COLUMN] for r in changed if not r["_fresh"]])
            stored = table.read()
    finally:
        fresh.unpersist()
    out = stored if stored is not None else summarize_month_category(web).limit(0)
    return out.select(*SUMMARY_KEYS, "row_count", "qty", "sales", "cost", "profit").orderBy(*SUMMARY_KEYS)


# ---------------------------------------------------------------- wide table

def sales_wide(web: WebStar) -> DataFrame:
    """Every conformed fact row with its date, customer, product, promotion and channel attributes."""
    return star_join(web.fact, [
        Dim(web.date, "date_key", "date_key", {"full_date": "full_date", "year": "year",
                                              "month": "month", "is_holiday": "is_holiday"}),
        Dim(web.customer, "customer_key", "customer_key", {"region": "region",
                                                          "loyalty_tier": "loyalty_tier"}),
        Dim(web.product, "product_key", "product_key", {"category": "category", "brand": "brand"}),
        Dim(web.promotion, "promotion_key", "promotion_key", {"campaign_name": "campaign_name"}),
        Dim(web.channel, "web_channel_key", "web_channel_key", {"channel_type": "channel_type",
                                                               "device_type": "device_type"}),
    ], how="left", fact_columns=[
        "sales_key", "order_number", "order_line_number", "quantity", "unit_price",
        "discount_amount", "cost_amount", "sales_amount", "loaded_at", "date_key", "customer_key",
        "product_key", "promotion_key", "web_channel_key"]).select(
        "sales_key", "order_number", "order_line_number", "quantity", "unit_price",
        "discount_amount", "cost_amount", "sales_amount", "loaded_at", "full_date", "year", "month",
        "is_holiday", "customer_key", "region", "loyalty_tier", "product_key", "category", "brand",
        "promotion_key", "campaign_name", "web_channel_key", "channel_type", "device_type")


def sales_wide_table(web: WebStar, store: TableStore) -> DataFrame:
    """Store the denormalized sales table, replacing an earlier version, and return it."""
    return store.save(sales_wide(web), "sales_wide")


SALES_WIDE_TABLE_SQL = CONFORMED_WEB + """
SELECT f.sales_key, f.order_number, f.order_line_number, f.quantity, f.unit_price, f.discount_amount,
       f.cost_amount, f.sales_amount, f.loaded_at, d.full_date, d.year, d.month, d.is_holiday,
       f.customer_key, c.region, c.loyalty_tier, f.product_key, p.category, p.brand,
       f.promotion_key, pr.campaign_name, f.web_channel_key, ch.channel_type, ch.device_type
FROM f LEFT JOIN d ON f.date_key = d.date_key LEFT JOIN c ON f.customer_key = c.customer_key
LEFT JOIN p ON f.product_key = p.product_key LEFT JOIN pr ON f.promotion_key = pr.promotion_key
LEFT JOIN ch ON f.web_channel_key = ch.web_channel_key
"""


# ---------------------------------------------------------------- partitioned fact

def with_sale_month(fact: DataFrame) -> DataFrame:
    """Add sale_year = date_key div 10000 and sale_month = (date_key div 100) mod 100."""
    return fact.withColumn("sale_year", F.expr("date_key div 10000").cast("int")) \
               .withColumn("sale_month", (F.expr("date_key div 100") % 100).cast("int"))


def partitioned_fact_store(fact: DataFrame, store: TableStore,
                           name: str = "web_sales_fact_by_month") -> DataFrame:
    """Store the conformed fact partitioned by sale year and month; return the stored rows.

    A reader filtering on sale_year and sale_month reads only the matching
    partition folders.
    """
    stored = store.save(with_sale_month(fact), name, partition_by=["sale_year", "sale_month"])
    cols = [c for c in stored.columns if c not in ("sale_year", "sale_month")]
    return stored.select(*cols, F.col("sale_year").cast("int"), F.col("sale_month").cast("int"))


PARTITIONED_FACT_STORE_SQL = CONFORMED_WEB + """
SELECT *, CAST(date_key // 10000 AS INTEGER) AS sale_year,
       CAST((date_key // 100) % 100 AS INTEGER) AS sale_month FROM f
"""


# ---------------------------------------------------------------- keyed merge

def fact_upsert_latest(fact: DataFrame, table: KeyedTable,
                       batches: Sequence[DataFrame] | None = None) -> DataFrame:
    """Merge fact batches into a stored table keyed by sales_key, keeping the latest loaded_at.

    Each merge rewrites only the sales-key buckets that hold new or newer lines of its batch; a
    batch that brings none, such as one merged before, writes nothing.
    """
    for batch in (batches if batches is not None else [fact]):
        stored = table.read()
        if stored is not None:
            known = stored.select("sales_key", F.col("loaded_at").alias("_stored_at"))
            batch = batch.join(known, "sales_key", "left").where("_stored_at IS NULL OR loaded_at > _stored_at").select(*batch.columns)
        merge_latest(table, batch, "loaded_at")
    stored = table.read()
    return stored if stored is not None else fact.limit(0)


FACT_UPSERT_LATEST_SQL = CONFORMED_WEB + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_key ORDER BY loaded_at DESC) AS rn
  FROM f WHERE sales_key IS NOT NULL)
WHERE rn = 1
"""


def yearly_batches(fact: DataFrame) -> list[DataFrame]:
    """The fact split into load batches by calendar year of loaded_at (the years are collected)."""
    years = sorted(r[0] for r in fact.select(F.year("loaded_at")).distinct().collect()
                   if r[0] is not None)
    batches = [fact.where(F.year("loaded_at") == y) for y in years]
    return batches + [fact.where(F.col("loaded_at").isNull())]


# ---------------------------------------------------------------- jobs

def warehouse_build_job(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_build(web_staging(spark, folder), default_store(spark, WEB_NAMESPACE))


def retail_star_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return retail_star_load(read_tables(spark, folder, RETAIL_TABLES),
                            default_store(spark, RETAIL_NAMESPACE))


def monthly_category_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_category_summary(conform_web(web_staging(spark, folder)),
                                    default_store(spark, WEB_NAMESPACE))


def sales_wide_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_wide_table(conform_web(web_staging(spark, folder)), default_store(spark, WEB_NAMESPACE))


def partitioned_fact_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return partitioned_fact_store(conform_web(web_staging(spark, folder)).fact,
                                  default_store(spark, WEB_NAMESPACE))


def fact_upsert_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge what the dataset's fact holds into its stored fact table, which every run comes back to."""
    table = KeyedTable(spark, dataset_folder(spark, "merges/web_sales_fact_latest", folder), "sales_key")
    return fact_upsert_latest(conform_web(web_staging(spark, folder)).fact, table)


def summary_incremental_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    web = conform_web(web_staging(spark, folder))
    # One summary per dataset folder, so the next run writes only the months that changed since.
    return summary_incremental_refresh(web, summary_table(spark, dataset_folder(spark, "summaries/monthly_category", folder)))
