"""Erasing customers on request from the stored tables that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.stars import WebStar
from starloom.sources.store import TableStore

CUSTOMER_KEY = "customer_key"
FACT = "web_sales_fact"


def store_customer_tables(web: WebStar, extract: DataFrame, store: TableStore) -> None:
    """Store the tables that hold customers: the conformed dimension and fact, and the deliveries as they came."""
    store.save_all({"customer_dim": web.customer, "customer_extract": extract, FACT: web.fact})


def erase_customers(keys: DataFrame, store: TableStore) -> DataFrame:
    """Remove the customers of ``keys`` (column customer_key) from the stored tables and report per table.

    Their rows go from the dimension and the deliveries. Sales stay, without the customer's key. Each table
    is rewritten and its older versions are removed. The run fails if a listed key is still found, or if
    versions of other runs, which may hold the customers too, are left for their owner to remove.
    """
    listed = keys.select(F.col(CUSTOMER_KEY).cast("bigint").alias("_listed")).where("_listed IS NOT NULL").distinct()
    report = []
    for name in ("customer_dim", "customer_extract", FACT):
        before = store.table(name)
        same = F.col(CUSTOMER_KEY) == F.col("_listed")
        if name == FACT:
            cleared = F.when(F.col("_listed").isNull(), F.col(CUSTOMER_KEY)).alias(CUSTOMER_KEY)
            kept = before.join(listed, same, "left").select(*[cleared if c == CUSTOMER_KEY else c for c in before.columns])
        else:
            kept = before.join(listed, same, "left_anti")
        rows, erased = before.count(), before.join(listed, same, "left_semi").count()
        after = store.save(kept, name)
        others = store.remove_superseded(name)
        if others or not after.join(listed, same, "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds customers that were to be erased" + (f", perhaps in versions {others}" if others else ""))
        report.append((name, rows, erased, after.count()))
    return keys.sparkSession.createDataFrame(report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
