"""Marts: a star schema made from one flat extract, and a sales mart that accounts for every delivered row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.parsing import utc_date
from starloom.operators.ranking import cumulative_within
from starloom.plans.quality import screen_fact
from starloom.plans.stars import WebStar, web_star
from starloom.plans.warehouse import WEB_NAMESPACE, default_store
from starloom.plans.web_reference import CONFORMED_WEB
from starloom.sources.store import TableStore

# ---------------------------------------------------------------- a star from a flat extract

FLAT_CUSTOMER = ("customer_name", "city", "region", "country", "age_group", "segment")
FLAT_PRODUCT = ("product_name", "category", "subcategory", "brand")


def dimension_members(flat: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """One row per distinct combination of the attributes (NULL equals NULL) with a key from 1 upwards.

    Keys number the members in the order of their attributes, so they do not depend on how rows
    are spread over tasks, and a retried or repeated run over the same extract gives them again.
    """
    order = [F.col(a).asc_nulls_first() for a in attributes]
    numbered = cumulative_within(flat.select(*attributes).distinct(), [], order, key)
    return numbered.select(F.col(key).cast("bigint").alias(key), *attributes)


def with_member_key(flat: DataFrame, members: DataFrame, attributes: Sequence[str], key: str) -> DataFrame:
    """Put the member's key in place of its attributes; NULL attributes find their member too."""
    known = members.select(key, *[F.col(a).alias(f"_{a}") for a in attributes])
    joined = flat.join(known, [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in attributes], "left")
    return joined.drop(*attributes, *[f"_{a}" for a in attributes])


def star_from_flat_sales(flat: DataFrame, store: TableStore) -> DataFrame:
    """Store a flat sales extract as two dimensions and a fact, and return the fact joined back to both.

    The fact keeps every row of the extract. It refers to the stored dimensions, so its keys are theirs.
    """
    customers = store.save(dimension_members(flat, FLAT_CUSTOMER, "customer_key"), "flat_customer_dim")
    products = store.save(dimension_members(flat, FLAT_PRODUCT, "product_key"), "flat_product_dim")
    keyed = with_member_key(with_member_key(flat, customers, FLAT_CUSTOMER, "customer_key"), products, FLAT_PRODUCT, "product_key")
    fact = store.save(keyed, "flat_sales_fact")
    measures = [c for c in flat.columns if c not in (*FLAT_CUSTOMER, *FLAT_PRODUCT)]
    return fact.join(customers, "customer_key").join(products, "product_key").select(
        *measures, "customer_key", *FLAT_CUSTOMER, "product_key", *FLAT_PRODUCT)


# ---------------------------------------------------------------- a mart that accounts for every row

LOADED, REJECTED, SUPERSEDED = "loaded", "rejected", "superseded"


def sales_outcomes(web: WebStar) -> DataFrame:
    """Delivered fact rows, copies folded into one row with their number, each with one outcome.

    Of rows equal in sales_key and loaded_at one stays. The latest version of a line is ``loaded``
    or, with the first rule it breaks as ``reason``, ``rejected``; older versions are
    ``superseded``. A row without a sales key is rejected.
    """
    fact = web.fact
    others = [c for c in fact.columns if c not in ("sales_key", "loaded_at")]
    # One shuffle by sales_key serves the copies and the versions of a line.
    once = fact.where("sales_key IS NOT NULL").repartition("sales_key").groupBy("sales_key", "loaded_at").agg(
        F.first(F.struct(*others)).alias("_row"), F.count(F.lit(1)).alias("copies"))
    newest = F.max("loaded_at").over(Window.partitionBy("sales_key"))
    versions = once.withColumn("_latest", F.col("loaded_at") == newest).select(
        "sales_key", "loaded_at", *[F.col(f"_row.{c}").alias(c) for c in others], "copies", "_latest")
    keyless = fact.where("sales_key IS NULL").withColumns({"copies": F.lit(1).cast("bigint"), "_latest": F.lit(True)})
    screened = screen_fact(web, versions.unionByName(keyless))
    reason = F.when(F.col("sales_key").isNull(), F.lit("missing_sales_key")).otherwise(F.col("reason"))
    outcome = F.when(~F.col("_latest"), SUPERSEDED).when(F.col("reason").isNotNull(), REJECTED).otherwise(LOADED)
    return screened.withColumn("reason", reason).withColumn("outcome", outcome).select(*fact.columns, "copies", "reason", "outcome")


def _load_month() -> Column:
    return F.trunc(utc_date("loaded_at"), "month").alias("load_month")


def trusted_sales_mart(web: WebStar, store: TableStore) -> DataFrame:
    """Store each order line once, in its latest valid version, and return what became of all delivered rows.

    One row per month of arrival counts delivered, repeated, superseded, rejected and loaded rows.
    If the outcomes do not add up to the delivered rows of every month, the run fails and the
    tables ``trusted_sales`` and ``trusted_sales_rejected`` keep their earlier contents.
    """
    # Few outcomes: each task writes at most one file of each, so no rebalancing shuffle.
    stored = store.save(sales_outcomes(web), "trusted_sales_outcomes", partition_by=["outcome"], rebalance=False)
    count = lambda outcome: F.count_if(F.col("outcome") == outcome)
    counted = stored.groupBy(_load_month()).agg(
        F.lit(0).cast("bigint").alias("delivered_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"),
        count(SUPERSEDED).alias("superseded_rows"), count(REJECTED).alias("rejected_rows"), count(LOADED).alias("loaded_rows"),
        F.sum(F.when(F.col("outcome") == LOADED, F.col("sales_amount"))).alias("loaded_sales"))
    delivered = web.fact.groupBy(_load_month()).agg(F.count(F.lit(1)).alias("delivered_rows"))
    measures = counted.columns[1:]
    # One row per month, so the audit fits on the driver.
    months = counted.unionByName(delivered, allowMissingColumns=True).groupBy("load_month").agg(
        *[F.sum(c).alias(c) for c in measures]).orderBy("load_month")
    rows = months.collect()
    wrong = [r for r in rows if r.delivered_rows != sum(r[c] or 0 for c in measures[1:5])]
    if wrong:
        raise RuntimeError(f"outcomes do not add up to the delivered rows in {len(wrong)} months, first {wrong[0]}")
    folder = store.current_path("trusted_sales_outcomes")
    columns = stored.drop("outcome", "copies").schema
    store.register("trusted_sales", f"{folder}/outcome={LOADED}", schema=columns)
    store.register("trusted_sales_rejected", f"{folder}/outcome={REJECTED}", schema=columns)
    return web.fact.sparkSession.createDataFrame(rows, months.schema)


TRUSTED_SALES_MART_SQL = CONFORMED_WEB + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sales_key, loaded_at) AS copy,
         loaded_at < max(loaded_at) OVER (PARTITION BY sales_key) AS older,
         date_key IN (SELECT date_key FROM d) AND customer_key IN (SELECT customer_key FROM c)
           AND product_key IN (SELECT product_key FROM p) AND quantity IS NOT NULL AND unit_price IS NOT NULL
           AND sales_amount IS NOT NULL AS clean
  FROM f),
judged AS (
  SELECT *, CASE WHEN sales_key IS NULL THEN 'rejected' WHEN copy > 1 THEN 'repeated' WHEN older THEN 'superseded'
                 WHEN clean THEN 'loaded' ELSE 'rejected' END AS outcome FROM ranked)
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, COUNT(*) AS delivered_rows,
       COUNT(*) FILTER (WHERE outcome = 'repeated') AS repeated_rows, COUNT(*) FILTER (WHERE outcome = 'superseded') AS superseded_rows,
       COUNT(*) FILTER (WHERE outcome = 'rejected') AS rejected_rows, COUNT(*) FILTER (WHERE outcome = 'loaded') AS loaded_rows,
       SUM(sales_amount) FILTER (WHERE outcome = 'loaded') AS loaded_sales
FROM judged GROUP BY 1
"""


def trusted_sales_mart_job(spark: SparkSession, folder: str) -> DataFrame:
    return trusted_sales_mart(web_star(spark, folder), default_store(spark, WEB_NAMESPACE))
