"""CSV folders, typed scans, CSV export and SQL scripts."""

from __future__ import annotations

import os

import pytest

from starloom.plans import csvflow, retail
from starloom.plans.sqlscript import bundled_sql, run_script, split_statements, sql_script_run
from starloom.plans.stars import retail_star, web_staging
from starloom.sources.csv import WRITE_OPTIONS, infer_types, load_folder, read_typed, write_csv
from starloom.sources.tables import RETAIL_TABLES, WEB_STAGING_TABLES, read_tables
from tests.conftest import dataset


def _write_csv_table(df, path):
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


@pytest.fixture(scope="module")
def staging_csv_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("staging_csv")
    raw = web_staging(spark, dataset("sf0.001"))
    for i, name in enumerate(WEB_STAGING_TABLES):
        suffix = ".CSV" if i % 2 else ".csv"
        _write_csv_table(raw[name], str(folder / f"{name}{suffix}"))
    (folder / "empty.csv").write_text("")
    (folder / "notes.txt").write_text("not a table\n")
    os.makedirs(folder / "nested")
    _write_csv_table(raw["date_dim"], str(folder / "nested" / "hidden.csv"))
    return str(folder)


def test_folder_load_report(spark, staging_csv_folder):
    tables, report = load_folder(spark, staging_csv_folder, typed=False)
    rows = {r["table_name"]: r for r in report.collect()}
    raw = web_staging(spark, dataset("sf0.001"))
    assert set(rows) == set(WEB_STAGING_TABLES) | {"empty"}
    assert rows["empty"]["status"] == "failed" and rows["empty"]["row_count"] is None
    for name in WEB_STAGING_TABLES:
        assert rows[name]["status"] == "loaded"
        assert rows[name]["row_count"] == raw[name].count()
        assert rows[name]["column_count"] == len(raw[name].columns)
    # Loaded text equals the source text, NULLs and repeats included.
    src = raw["customer_dim"]
    assert tables["customer_dim"].exceptAll(src).count() == 0
    assert src.exceptAll(tables["customer_dim"]).count() == 0
    assert spark.table("web_sales_fact").count() == raw["web_sales_fact"].count()


def test_folder_without_tables_fails(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x")
    with pytest.raises(ValueError):
        load_folder(spark, str(tmp_path))


def test_typed_scan_matches_source(spark, tmp_path):
    sales = read_tables(spark, dataset("odd"), ["retail_sale"])["retail_sale"]
    path = str(tmp_path / "retail_sale.csv")
    write_csv(sales, path)
    typed = csvflow.csv_typed_scan(spark, path)
    assert typed.dtypes == sales.dtypes
    assert typed.exceptAll(sales).count() == 0 and sales.exceptAll(typed).count() == 0


def test_type_inference_rules(spark):
    # Values made up for the test: integers, numbers, dates and text.
    df = spark.createDataFrame([("1", "1.5", "2024-01-01", "a", None),
                                ("", "2", "2024-01-02", "7", None),
                                (None, "-3e2", None, " b", None)],
                               "i string, d string, t string, s string, e string")
    assert infer_types(df) == {"i": "bigint", "d": "double", "t": "string", "s": "string", "e": "bigint"}


def test_csv_round_trip_keeps_text_and_plain_numbers(spark, tmp_path):
    # Text made up for the test: quotes, commas, line breaks, spaces and non-ASCII letters.
    df = spark.createDataFrame([(' padded ', 'say "hi", ok', 12345678.5, 0.1),
                                ('line\nbreak', '', 1e-5, None),
                                (None, 'Zoë', -2.0, 3.0)],
                               "a string, b string, x double, y double")
    path = str(tmp_path / "out.csv")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "E7" not in text and "E-5" not in text and '"say ""hi"", ok"' in text
    from starloom.sources.csv import read_csv_with_schema
    back = read_csv_with_schema(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_result_export_replaces_output(spark, tmp_path):
    star = retail_star(spark, dataset("sf0.01"))
    expected = retail.sales_by_month(star)
    first = csvflow.csv_result_export(star, str(tmp_path)).count()
    again = csvflow.csv_result_export(star, str(tmp_path))
    assert os.path.isdir(tmp_path / "outputs" / "retail" / "sales_by_month_output.csv")
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert first == expected.count()


def test_sales_cube_csv_report(spark, tmp_path):
    folder = tmp_path / "retail_csv"
    raw = read_tables(spark, dataset("odd"), RETAIL_TABLES)
    for name in RETAIL_TABLES:
        write_csv(raw[name], str(folder / f"{name}.csv"))
    out = csvflow.sales_cube_csv_report(spark, str(folder), str(tmp_path))
    expected = retail.sales_cube(retail_star(spark, dataset("odd")))
    assert out.dtypes == expected.dtypes
    a = sorted(out.collect(), key=lambda r: tuple(str(x) for x in r[:4]))
    e = sorted(expected.collect(), key=lambda r: tuple(str(x) for x in r[:4]))
    assert len(a) == len(e)
    for x, y in zip(a, e):
        assert x[:6] == y[:6] and x[7] == y[7] and abs(x[6] - y[6]) < 1e-9


def test_split_statements_respects_quotes_and_comments():
    script = """-- a comment; with a semicolon
    SELECT 'a;b' AS x;  /* block; comment */ SELECT "c;d" AS `e;f`;
    SELECT 1 -- trailing; comment
    """
    assert split_statements(script) == ["SELECT 'a;b' AS x", 'SELECT "c;d" AS `e;f`', "SELECT 1"]
    assert split_statements(" ; -- nothing\n") == []


def test_run_script_shares_views_and_returns_last(spark):
    out = run_script(spark, "CREATE OR REPLACE TEMPORARY VIEW v1 AS SELECT 1 AS a; "
                            "SELECT a + 1 AS b FROM v1")
    assert out.collect()[0]["b"] == 2
    with pytest.raises(ValueError):
        run_script(spark, "-- only a comment")


def test_bundled_script_over_staging(spark):
    out = sql_script_run(spark, web_staging(spark, dataset("sf0.01")),
                         bundled_sql("web_category_margin_script.sql"))
    rows = out.collect()
    raw = web_staging(spark, dataset("sf0.01"))
    assert sum(r["line_count"] for r in rows) == raw["web_sales_fact"].count()


def test_sql_file_report_over_csv(spark, staging_csv_folder, tmp_path):
    out = csvflow.sql_file_report(spark, staging_csv_folder,
                                  bundled_sql("web_monthly_channel_sales.sql"), str(tmp_path), "web")
    assert os.path.isdir(tmp_path / "outputs" / "web" / "web_monthly_channel_sales_output.csv")
    assert out.count() > 0 and out.columns == ["year", "month", "channel_type", "line_count", "sales"]


def test_bundled_script_matches_reference(spark):
    from starloom.plans.sqlscript import CATEGORY_MARGIN_SCRIPT_SQL
    from tests.duckdb_check import assert_same_rows
    folder = dataset("odd")
    out = sql_script_run(spark, web_staging(spark, folder), bundled_sql("web_category_margin_script.sql"))
    assert_same_rows(out, folder, CATEGORY_MARGIN_SCRIPT_SQL)


def test_hand_written_csv_edge_cases(spark, tmp_path):
    # Small files made up for the test.
    (tmp_path / "no_final_newline.csv").write_text('id,code,name\n1,007,"Zoë, ""the"" best"\n2,010,plain', "utf-8")
    (tmp_path / "header_only.CSV").write_text("a,b\n", "utf-8")
    (tmp_path / "short_row.csv").write_text("x,y,z\n1,2,3\n4,5\n", "utf-8")
    tables, report = load_folder(spark, str(tmp_path))
    rows = {r["table_name"]: r for r in report.collect()}
    assert rows["no_final_newline"]["row_count"] == 2 and rows["header_only"]["row_count"] == 0
    assert rows["header_only"]["status"] == "loaded" and rows["header_only"]["column_count"] == 2
    first = tables["no_final_newline"]
    assert dict(first.dtypes) == {"id": "bigint", "code": "bigint", "name": "string"}
    assert sorted(tuple(r) for r in first.collect()) == [(1, 7, 'Zoë, "the" best'), (2, 10, "plain")]
    # A malformed file (a short row) is reported as unreadable; the others still load.
    assert rows["short_row"]["status"] == "failed" and rows["short_row"]["row_count"] is None
    _, text_report = load_folder(spark, str(tmp_path), typed=False)
    assert {r["table_name"]: r["status"] for r in text_report.collect()}["short_row"] == "failed"


def test_report_folder_run(spark, tmp_path):
    folder, sql = tmp_path / "csv", tmp_path / "sql"
    raw = read_tables(spark, dataset("odd"), RETAIL_TABLES)
    for name in RETAIL_TABLES:
        write_csv(raw[name], str(folder / f"{name}.csv"))
    names = ["queries/retail/sales_cube", "queries/retail/sales_kpis", "queries/retail/deep/sales_detail", "adhoc/revenue_by_region"]
    for name in names:
        (sql / name).parent.mkdir(parents=True, exist_ok=True)
        with open(bundled_sql(f"retail/{os.path.basename(name)}.sql"), encoding="utf-8") as source:
            (sql / f"{name}.sql").write_text(source.read(), "utf-8")
    (sql / "queries/none.sql").write_text("SELECT sale_id FROM retail_sale WHERE false")
    (sql / "queries/blank.sql").write_text("\n")
    (sql / "queries/broken.sql").write_text("SELECT * FROM no_such_table")
    (sql / "queries/at_run_time.sql").write_text("SELECT raise_error('made up for this test') FROM retail_sale")
    star = retail_star(spark, dataset("odd"))
    counts = {"sales_cube": retail.sales_cube(star).count(), "sales_kpis": retail.sales_kpis(star).count(),
              "sales_detail": retail.sales_detail(star).count(), "revenue_by_region": retail.revenue_by_region(star).count()}
    for _ in range(2):
        rows = {r.sql_file: r for r in csvflow.report_folder_run(spark, str(folder), str(sql), str(tmp_path)).collect()}
        assert len(rows) == 8
        for name in names:
            row = rows[f"{name}.sql"]
            below = name.removeprefix("queries/").removeprefix("adhoc/")
            assert (row.status, row.output_path) == ("saved", f"outputs/{below}_output.csv")
            assert row.row_count == counts[os.path.basename(name)] and os.path.isdir(tmp_path / row.output_path)
        assert rows["queries/none.sql"].row_count == 0
        for name in ("blank", "broken", "at_run_time"):
            assert tuple(rows[f"queries/{name}.sql"])[1:] == ("failed", None, None)
    header = [open(p).read() for p in (tmp_path / "outputs" / "none_output.csv").glob("*.csv")]
    assert header == ["sale_id\n"]


def test_missing_markers(spark, tmp_path):
    # A small file made up for the test.
    (tmp_path / "t.csv").write_text('a,b\nNA,"n/a"\n na,x\n"",null\nNULL ,\nNaN,Nan\n', "utf-8")
    report = {r.column_name: tuple(r)[2:] for r in csvflow.csv_missing_marker_load(spark, str(tmp_path)).collect()}
    assert report == {"a": (5, 1, 2, 2), "b": (5, 1, 2, 2)}
    assert sorted(map(tuple, spark.table("t").collect()), key=str) == sorted(
        [(None, None), (" na", "x"), (None, None), ("NULL ", None), (None, "Nan")], key=str)
    none = {r.column_name: tuple(r)[2:] for r in csvflow.csv_missing_marker_load(spark, str(tmp_path), markers=()).collect()}
    assert none == {"a": (5, 1, 0, 4), "b": (5, 1, 0, 4)}


def test_large_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    # Two files made up for the test, larger than one split.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    (tmp_path / "flat.csv").write_text("a,b\n" + '1,"x ""y"", z"\n' * 2000, "utf-8")
    (tmp_path / "broken_lines.csv").write_text("a,b\n" + '1,"x\ny"\n' * 2000, "utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        flat, broken = (read_typed(spark, str(tmp_path / f"{name}.csv")) for name in ("flat", "broken_lines"))
        assert flat.rdd.getNumPartitions() > 3 and broken.rdd.getNumPartitions() == 1
        assert flat.where("b = 'x \"y\", z'").count() == 2000 and broken.where("b = 'x\\ny'").count() == 2000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_column_nulls_are_quoted_empty_fields(spark, tmp_path):
    write_csv(spark.createDataFrame([("a",), (None,)], "v string").coalesce(1), str(tmp_path / "one"))
    assert sorted("".join(p.read_text() for p in (tmp_path / "one").glob("*.csv")).split()) == ['""', "a", "v"]


def test_hints_stay_in_scripts(spark):
    script = "/* note */ SELECT /*+ COALESCE(1) */ id FROM range(10); -- end"
    assert split_statements(script) == ["SELECT /*+ COALESCE(1) */ id FROM range(10)"]
    assert run_script(spark, script).rdd.getNumPartitions() == 1
