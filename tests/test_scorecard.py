"""Scorecards over both stars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import scorecard
from starloom.plans.stars import WebStar, retail_star, web_star
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_kpi_scorecard(spark, folder_name):
    folder = dataset(folder_name)
    assert_same_rows(scorecard.kpi_scorecard(retail_star(spark, folder)), folder, scorecard.KPI_SCORECARD_SQL)


def test_scorecard_dimensions_do_not_depend_on_each_other(spark):
    star = retail_star(spark, dataset("odd"))
    alone = scorecard.kpi_scorecard(star, ["selling_region"], threshold=0)
    among = scorecard.kpi_scorecard(star, ["brand", "selling_region", "segment"], threshold=0).where("dimension = 'selling_region'")
    exact = [c for c in alone.columns if not c.startswith(("avg", "estimated"))]
    assert alone.count() > 1 and sorted(map(str, alone.select(exact).collect())) == sorted(map(str, among.select(exact).collect()))


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_company_monthly_sales(spark, folder_name):
    folder = dataset(folder_name)
    assert_same_rows(scorecard.company_monthly_sales(web_star(spark, folder), retail_star(spark, folder)), folder,
                     scorecard.COMPANY_MONTHLY_SALES_SQL)


def test_letter_case_of_categories_does_not_matter(spark):
    web, retail = web_star(spark, dataset("odd")), retail_star(spark, dataset("odd"))
    loud = web.product.withColumn("category", F.concat(F.lit(" "), F.upper("category"), F.lit("  ")))
    total = lambda star: scorecard.company_monthly_sales(star, retail).groupBy("category").agg(F.round(F.sum("web_sales"), 2)).collect()
    assert sorted(map(str, total(web))) == sorted(map(str, total(WebStar({**web.tables(), "product_dim": loud}))))
