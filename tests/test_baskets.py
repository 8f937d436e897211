"""Products bought together, and pairs within very large groups."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from starloom.operators.pairs import pairs_within
from starloom.plans.baskets import PRODUCTS_BOUGHT_TOGETHER_SQL, products_bought_together
from starloom.plans.stars import web_star
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows


@pytest.mark.parametrize("folder_name,block_items", [("sf0.01", 256), ("odd", 256), ("odd", 2)])
def test_products_bought_together(spark, folder_name, block_items):
    folder = dataset(folder_name)
    assert_same_rows(products_bought_together(web_star(spark, folder), block_items), folder, PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_one_very_large_group(spark):
    groups = {1: range(700), 2: range(690, 720), 3: [5]}
    items = spark.createDataFrame([(g, i) for g, held in groups.items() for i in held], "g int, i int")
    expected = Counter(pair for held in groups.values() for pair in combinations(held, 2))
    assert Counter((r.a, r.b) for r in pairs_within(items, "g", "i", 64).collect()) == expected
