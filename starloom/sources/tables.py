"""Reading the source tables of a star.

A dataset is a folder holding one Parquet table per name (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

WEB_STAGING_TABLES = ("date_dim", "customer_dim", "product_dim", "promotion_dim",
                      "web_channel_dim", "web_sales_fact")
RETAIL_TABLES = ("retail_customer", "retail_product", "retail_sale")


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables of a dataset folder, by name."""
    return {n: read_table(spark, folder, n) for n in names}
