"""Running SQL files and multi-statement scripts over registered tables.

``spark.sql`` takes one statement.  A script is split at semicolons that lie
outside quotes and comments, and its statements run in order in one session,
so views and tables created by one statement are visible to the next.  Only
the last statement's result is returned, lazily, as a DataFrame; nothing is
collected on the driver.  The SQL dialect is Spark SQL.
"""

from __future__ import annotations

from importlib import resources

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.fs import read_small_text


def split_statements(script: str) -> list[str]:
    """Statements of a script: split at ``;`` outside quotes, identifiers and comments.

    Comments are left out, except for ``/*+ hints */``.
    """
    statements: list[str] = []
    current: list[str] = []
    i, n = 0, len(script)
    quote: str | None = None
    while i < n:
        ch = script[i]
        nxt = script[i + 1] if i + 1 < n else ""
        if quote:
            current.append(ch)
            if ch == "\\" and quote != "`" and nxt:
                current.append(nxt)
                i += 2
                continue
            if ch == quote:
                if nxt == quote:
                    current.append(nxt)
                    i += 2
                    continue
                quote = None
            i += 1
            continue
        if ch in ("'", '"', "`"):
            quote = ch
            current.append(ch)
        elif ch == "-" and nxt == "-":
            end = script.find("\n", i)
            i = n if end < 0 else end
            continue
        elif ch == "/" and nxt == "*" and script[i + 2 : i + 3] != "+":
            end = script.find("*/", i + 2)
            i = n if end < 0 else end + 2
            current.append(" ")
            continue
        elif ch == ";":
            statements.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    statements.append("".join(current))
    return [s.strip() for s in statements if s.strip()]


def run_script(spark: SparkSession, script: str) -> DataFrame:
    """Run every statement of ``script`` in order and return the last statement's result."""
    statements = split_statements(script)
    if not statements:
        raise ValueError("the SQL script holds no statement")
    result = None
    for statement in statements:
        result = spark.sql(statement)
    return result


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a UTF-8 SQL file on any storage Spark reaches; an empty file is an error."""
    text = read_small_text(spark, path)
    if not text.strip():
        raise ValueError(f"SQL file {path} is empty")
    return text


def run_sql_file(spark: SparkSession, path: str) -> DataFrame:
    """Run a SQL file (one or more statements) and return the last result."""
    return run_script(spark, read_sql_file(spark, path))


def bundled_sql(name: str) -> str:
    """Path of a SQL file shipped with the package under ``starloom/plans/sql``."""
    return str(resources.files("starloom.plans").joinpath("sql", name))


STAGING_SCRIPT = "web_category_margin_script.sql"

# The bundled category margin script stated in DuckDB over the raw staging tables.
CATEGORY_MARGIN_SCRIPT_SQL = r"""
WITH typed_product AS (
  SELECT DISTINCT CAST(product_key AS INTEGER) AS product_key, category FROM product_dim),
typed_sales AS (
  SELECT TRY_CAST(trim(product_key, ' ') AS INTEGER) AS product_key,
         TRY_CAST(trim(sales_amount, ' ') AS DOUBLE) AS sales_amount,
         COALESCE(TRY_CAST(trim(cost_amount, ' ') AS DOUBLE), 0) AS cost_amount
  FROM web_sales_fact),
category_margin AS (
  SELECT COALESCE(p.category, '(Unknown)') AS category, COUNT(*) AS line_count,
         SUM(s.sales_amount) AS sales, SUM(s.cost_amount) AS cost
  FROM typed_sales s LEFT JOIN typed_product p ON s.product_key = p.product_key
  GROUP BY 1)
SELECT category, line_count, sales, cost,
       round((sales - cost) / NULLIF(sales, 0) * 100, 2) AS margin_pct
FROM category_margin ORDER BY sales DESC NULLS LAST, category
"""


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_script_run(spark: SparkSession, tables: Mapping[str, DataFrame], script_path: str) -> DataFrame:
    """Register staging tables as views, run a multi-statement script, return its last result."""
    register_tables(tables)
    return run_sql_file(spark, script_path)


def sql_script_run_job(spark: SparkSession, folder: str) -> DataFrame:
    from starloom.plans.stars import web_staging
    return sql_script_run(spark, web_staging(spark, folder), bundled_sql(STAGING_SCRIPT))
