"""Sales that come before their customer."""

from __future__ import annotations

import pytest

from starloom.plans.stars import web_star
from starloom.sources.tables import read_table
from starloom.streaming import early_arrivals
from tests.conftest import dataset
from tests.duckdb_check import assert_same_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matched_sales(spark, folder_name):
    folder = dataset(folder_name)
    matched = early_arrivals.match_sales(web_star(spark, folder).fact, read_table(spark, folder, "customer_extract"))
    assert_same_rows(matched, folder, early_arrivals.EARLY_ARRIVING_SALES_SQL)


def test_streams_go_on_where_they_were(spark, tmp_path):
    folder = dataset("odd")
    landings = {name: tmp_path / name for name in ("web_sales_fact", "customer_extract")}

    def arrive(name: str, rows: str) -> None:
        read_table(spark, folder, name).where(rows).write.parquet(str(landings[name] / f"{len(list(tmp_path.rglob('*.parquet')))}"))

    run = lambda: early_arrivals.early_arriving_sales_job(spark, *map(str, landings.values()), files_per_batch=1)
    # All early sales come first, then most customers, then the rest of both.
    arrive("web_sales_fact", "loaded_at < '2024-01-01'")
    arrive("customer_extract", "customer_key % 5 = 0")
    assert run().where("matched_at IS NULL").count() > 0
    arrive("customer_extract", "customer_key % 5 <> 0")
    arrive("web_sales_fact", "loaded_at >= '2024-01-01'")
    for _ in range(2):
        assert_same_rows(run(), folder, early_arrivals.EARLY_ARRIVING_SALES_SQL)


def test_only_matched_columns_are_typed_and_kept(spark, tmp_path, monkeypatch):
    kept, keep = {}, early_arrivals.keep_arrivals

    def watched(stream, folder):
        kept[folder.rsplit("/", 1)[1]] = stream.columns
        return keep(stream, folder)

    monkeypatch.setattr(early_arrivals, "keep_arrivals", watched)
    folder, landings = dataset("sf0.001"), [str(tmp_path / name) for name in ("web_sales_fact", "customer_extract")]
    for landing in landings:
        read_table(spark, folder, landing.rsplit("/", 1)[1]).write.parquet(landing)
    assert_same_rows(early_arrivals.early_arriving_sales_job(spark, *landings), folder, early_arrivals.EARLY_ARRIVING_SALES_SQL)
    assert kept["sales"] == ["sales_key", "customer_key", "sales_amount", "loaded_at"]
