"""Jobs returning each conformed web table on its own.

Each job types one raw staging table by the warehouse rules of
:mod:`starloom.operators.conform`; no row is dropped, merged or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.conform import WEB_SPECS, conform
from starloom.plans.web_reference import CONFORMED_WEB
from starloom.sources.tables import read_table


def conform_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The staging table ``name`` of a dataset folder, conformed by its spec."""
    return conform(read_table(spark, folder, name), WEB_SPECS[name])


def conform_date_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_table(spark, folder, "date_dim")


def conform_customer_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_table(spark, folder, "customer_dim")


def conform_product_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_table(spark, folder, "product_dim")


def conform_promotion_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_table(spark, folder, "promotion_dim")


def conform_web_channel_dim_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_table(spark, folder, "web_channel_dim")


def conform_web_sales_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    return conform_table(spark, folder, "web_sales_fact")


CONFORM_DATE_DIM_SQL = CONFORMED_WEB + "SELECT * FROM d"
CONFORM_CUSTOMER_DIM_SQL = CONFORMED_WEB + "SELECT * FROM c"
CONFORM_PRODUCT_DIM_SQL = CONFORMED_WEB + "SELECT * FROM p"
CONFORM_PROMOTION_DIM_SQL = CONFORMED_WEB + "SELECT * FROM pr"
CONFORM_WEB_CHANNEL_DIM_SQL = CONFORMED_WEB + "SELECT * FROM ch"
CONFORM_WEB_SALES_FACT_SQL = CONFORMED_WEB + "SELECT * FROM f"
