"""Loading the two sales stars of a dataset folder.

* The **web star** arrives as raw text staging tables; :func:`web_star`
  conforms them with the specs of :mod:`starloom.operators.conform`.
* The **retail star** is already typed; :func:`retail_star` only adds
  ``sale_day``, the sale date read leniently as an ISO date.

Tables are read (and conformed) when a job first uses them, so a job that
needs two tables of a star does no work for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parsing import lenient_iso_date
from starloom.operators.conform import WEB_SPECS, conform
from starloom.sources.tables import WEB_STAGING_TABLES, read_table


class LazyTables(Mapping[str, DataFrame]):
    """Tables by name, each built by its loader on first use and then kept.

    A job that touches two tables of a star reads (and conforms) only those
    two; building a DataFrame costs driver time even before any data is read.
    """

    def __init__(self, loaders: dict[str, Callable[[], DataFrame]]):
        self._loaders = loaders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._loaders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._loaders)

    def __len__(self) -> int:
        return len(self._loaders)


class WebStar:
    """The conformed web star: dimensions and fact, each built when first used."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    @property
    def date(self) -> DataFrame:
        return self._tables["date_dim"]

    @property
    def customer(self) -> DataFrame:
        return self._tables["customer_dim"]

    @property
    def product(self) -> DataFrame:
        return self._tables["product_dim"]

    @property
    def promotion(self) -> DataFrame:
        return self._tables["promotion_dim"]

    @property
    def channel(self) -> DataFrame:
        return self._tables["web_channel_dim"]

    @property
    def fact(self) -> DataFrame:
        return self._tables["web_sales_fact"]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._tables[name] for name in WEB_STAGING_TABLES}


class RetailStar:
    """The retail star: sales (with ``sale_day``), customers and products, each built when first used."""

    def __init__(self, sales: DataFrame | Callable[[], DataFrame],
                 customers: DataFrame | Callable[[], DataFrame],
                 products: DataFrame | Callable[[], DataFrame]):
        self._tables = LazyTables({
            "sales": sales if callable(sales) else (lambda: sales),
            "customers": customers if callable(customers) else (lambda: customers),
            "products": products if callable(products) else (lambda: products),
        })

    @property
    def sales(self) -> DataFrame:
        return self._tables["sales"]

    @property
    def customers(self) -> DataFrame:
        return self._tables["customers"]

    @property
    def products(self) -> DataFrame:
        return self._tables["products"]


def web_staging(spark: SparkSession, folder: str) -> Mapping[str, DataFrame]:
    """The six raw web staging tables, by name (each read when first used)."""
    return LazyTables({name: (lambda n=name: read_table(spark, folder, n)) for name in WEB_STAGING_TABLES})


def conform_web(raw: Mapping[str, DataFrame]) -> WebStar:
    """The typed web star conformed from raw staging tables (each conformed when first used)."""
    return WebStar(LazyTables({name: (lambda n=name: conform(raw[n], WEB_SPECS[n]))
                               for name in WEB_STAGING_TABLES}))


def web_star(spark: SparkSession, folder: str) -> WebStar:
    """The conformed web star of a dataset folder."""
    return conform_web(web_staging(spark, folder))


def stored_web_star(store) -> WebStar:
    """The conformed web star as stored by the warehouse build in ``store``.

    Reports that run often can read these typed tables instead of parsing the
    raw staging text again on every run.
    """
    return WebStar(LazyTables({name: (lambda n=name: store.table(n)) for name in WEB_STAGING_TABLES}))


def with_sale_day(sales: DataFrame) -> DataFrame:
    """Retail sales plus ``sale_day``: ``sale_date`` as a date, NULL when it is not an ISO date."""
    return sales.withColumn("sale_day", lenient_iso_date(F.col("sale_date")))


def retail_star(spark: SparkSession, folder: str) -> RetailStar:
    """The retail star of a dataset folder."""
    return RetailStar(lambda: with_sale_day(read_table(spark, folder, "retail_sale")),
                      lambda: read_table(spark, folder, "retail_customer"),
                      lambda: read_table(spark, folder, "retail_product"))
