"""CSV-driven jobs: folder load reports, typed scans, SQL file reports and CSV result exports."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from starloom.plans.retail import sales_by_month, sales_cube
from starloom.plans.sqlscript import run_sql_file
from starloom.plans.stars import RetailStar, retail_star, with_sale_day
from starloom.sources.csv import (MISSING_MARKERS, blank_missing, completeness, export_result, list_csv_entries, load_folder,
                                  read_text, read_typed, save_result)
from starloom.sources.fs import list_files
from starloom.sources.shared import shared_dir

log = logging.getLogger(__name__)


def csv_folder_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Register each CSV table of a folder under its stem and report its shape and load status."""
    _, report = load_folder(spark, folder)
    return report


def csv_typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """One headered CSV with column types inferred from its values."""
    return read_typed(spark, path)


def sql_file_report(spark: SparkSession, csv_folder: str, sql_path: str, output_root: str,
                    schema_name: str) -> DataFrame:
    """Run a SQL file over the CSV tables of a folder and save the result as CSV.

    The result lands at ``outputs/<schema>/<query>_output.csv`` under
    ``output_root``, where ``<query>`` is the SQL file's stem; the saved rows
    are returned, read back with the result's types.
    """
    load_folder(spark, csv_folder)
    result = run_sql_file(spark, sql_path)
    query_name = os.path.splitext(os.path.basename(sql_path))[0]
    return export_result(result, output_root, schema_name, query_name)


QUERIES_FOLDER = "queries/"


def report_output_path(sql_file: str) -> str:
    """Where the result of a SQL file belongs, below the output root.

    ``queries/<folder>/<name>.sql`` goes to ``outputs/<folder>/<name>_output.csv``, and a file from
    anywhere else to ``outputs/<name>_output.csv``.
    """
    below = sql_file.removeprefix(QUERIES_FOLDER) if sql_file.startswith(QUERIES_FOLDER) else os.path.basename(sql_file)
    return f"outputs/{below.removesuffix('.sql')}_output.csv"


def report_folder_run(spark: SparkSession, csv_folder: str, sql_root: str, output_root: str) -> DataFrame:
    """Run every SQL file under ``sql_root`` over a folder of CSV tables and save each result as CSV.

    Returns one row per file: sql_file, status, output_path and row_count. A file that is empty or
    whose query fails is reported as ``failed``, and the others still run. Results replace earlier
    output. Two files whose results would share a path are an error, found before anything runs.
    """
    files = list_files(spark, sql_root, ".sql")
    outputs = [report_output_path(name) for name, _ in files]
    if len(set(outputs)) < len(outputs):
        raise ValueError("several SQL files have the same output path")
    load_folder(spark, csv_folder)
    report = []
    for (name, path), output in zip(files, outputs):
        try:
            saved = save_result(run_sql_file(spark, path), f"{output_root.rstrip('/')}/{output}")
            report.append((name, "saved", output, saved.count()))
        except (PySparkException, Py4JJavaError, ValueError) as error:
            log.warning("%s failed: %s", name, str(error).split("\n", 1)[0])
            report.append((name, "failed", None, None))
    return spark.createDataFrame(report, "sql_file string, status string, output_path string, row_count bigint")


def csv_missing_marker_load(spark: SparkSession, csv_folder: str, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Register each CSV table of a folder as text, missing values as NULL, and report how complete its columns are.

    An empty field is missing, and so is one that equals a marker exactly, quoted or not.
    """
    reports = []
    for entry in list_csv_entries(spark, csv_folder):
        text = read_text(spark, entry.path)
        blank_missing(text, markers).createOrReplaceTempView(f"`{entry.name}`")
        reports.append(completeness(text, entry.name, markers))
    if not reports:
        raise ValueError(f"no CSV table in {csv_folder}")
    return reduce(DataFrame.unionByName, reports)


def csv_result_export(star: RetailStar, output_root: str) -> DataFrame:
    """Save the monthly retail sales trend as ``outputs/retail/sales_by_month_output.csv``."""
    return export_result(sales_by_month(star), output_root, "retail", "sales_by_month")


def sales_cube_csv_report(spark: SparkSession, csv_folder: str, output_root: str) -> DataFrame:
    """Whole flagship run: CSV retail star -> sales cube -> ``outputs/retail/sales_cube_output.csv``."""
    tables, _ = load_folder(spark, csv_folder)
    star = RetailStar(with_sale_day(tables["retail_sale"]), tables["retail_customer"],
                      tables["retail_product"])
    return export_result(sales_cube(star), output_root, "retail", "sales_cube")


def csv_result_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return csv_result_export(retail_star(spark, folder), f"{shared_dir(spark)}/reports")
