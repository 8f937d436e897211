"""Reports over the conformed web-sales star.

Every report takes a :class:`~starloom.plans.stars.WebStar` whose tables were
conformed by the warehouse rules (lenient fact keys, defaults for discount and
cost, imputed sales).  Inner joins drop NULL and unknown keys; a dimension key
that occurs on several rows multiplies the fact, as SQL does.

Three techniques keep the plans cheap at scale:

* **Eager aggregation.**  When a report groups by dimension attributes only,
  facts are first aggregated per dimension key, then joined.  The join (and
  its shuffle, for dimensions too large to broadcast) sees one partial row per
  key instead of every fact row; sums and counts are multiplied by repeated
  dimension rows exactly as join-then-aggregate would.  A hot key such as the
  guest account collapses to a single row in the map-side partial aggregate.
* **Aggregation between joins.**  Cubes over customer and product attributes
  sum the facts per (region, year, product key) after the customer join, so
  only that join moves every fact row (``_cube_region_category_year``).
* **Two-phase distinct counts** (:mod:`starloom.operators.distinct`): values
  are deduplicated per (group, value) before they are counted per group, so
  a group holding a large share of all rows is still spread over all tasks.

``*_SQL`` constants are DuckDB reference queries over the raw staging tables;
the tests compare each report with its reference.  Each report also has a
``*_job(spark, folder)`` form that reads the star from a dataset folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.measures import percent, safe_ratio
from starloom.functions.parsing import date_from_key, lenient_double, lenient_int, space_trim
from starloom.operators import olap
from starloom.operators.distinct import distinct_count_by
from starloom.operators.olap import Measure
from starloom.operators.star import Dim, star_join
from starloom.operators.windows import top_k_within
from starloom.plans.stars import WebStar, web_staging, web_star
from starloom.plans.web_reference import CONFORMED_WEB, duck_date_from_key, duck_lenient_double, \
    duck_lenient_int


def _customer(star: WebStar, **columns: str | Column) -> Dim:
    return Dim(star.customer, "customer_key", "customer_key", columns)


def _product(star: WebStar, **columns: str | Column) -> Dim:
    return Dim(star.product, "product_key", "product_key", columns)


# Stored size up to which the fixed dimensions (calendar, promotions, channels; they
# do not grow with the facts) are broadcast even where automatic broadcasting is off.
FIXED_DIMENSION_LIMIT = 64 * 1024 * 1024


def _date(star: WebStar, **columns: str | Column) -> Dim:
    return Dim(star.date, "date_key", "date_key", columns, broadcast_limit=FIXED_DIMENSION_LIMIT)


def _region_category_year(star: WebStar, fact_columns: list[str]) -> DataFrame:
    return star_join(star.fact, [
        _customer(star, region="region"),
        _product(star, category="category"),
        _date(star, year="year"),
    ], fact_columns=fact_columns)


CUBE_DIMS = ["region", "category", "year"]


def _cube_region_category_year(star: WebStar, fact_columns: list[str], measures: list[Measure],
                               total_always: bool = False) -> DataFrame:
    """Cube over customer region x product category x year, aggregating between the joins.

    Facts first get their year (the calendar is small and broadcast) and their
    customer's region, and are summed per (region, year, product key).  Only
    those partial rows are joined to the products, so of the two growing
    dimensions only the customer join moves every fact row; the product join
    moves one partial row per (region, year, product) and task.
    """
    with_region = star_join(star.fact, [_date(star, year="year"), _customer(star, region="region")],
                            fact_columns=[*fact_columns, "product_key"])
    partial, finish = olap.pre_aggregate(with_region, ["region", "year", "product_key"], measures)
    joined = star_join(partial, [_product(star, category="category")])
    return olap.cube(joined, CUBE_DIMS, finish, total_always=total_always)


# ---------------------------------------------------------------- cubes

def profit_cube(star: WebStar) -> DataFrame:
    """Revenue, cost and profit over customer region x product category x year (all 8 sets)."""
    return _cube_region_category_year(star, ["sales_amount", "cost_amount"], [
        Measure("revenue", olap.SUM, "sales_amount", cast="double"),
        Measure("cost", olap.SUM, "cost_amount", cast="double"),
        Measure("profit", olap.SUM, F.col("sales_amount") - F.col("cost_amount"), cast="double"),
    ])


_CUBE_FROM = """
FROM f JOIN c ON f.customer_key = c.customer_key
JOIN p ON f.product_key = p.product_key
JOIN d ON f.date_key = d.date_key
GROUP BY CUBE (c.region, p.category, d.year)
"""

PROFIT_CUBE_SQL = CONFORMED_WEB + """
SELECT c.region, p.category, d.year, CAST(GROUPING(c.region, p.category, d.year) AS INTEGER) AS grouping_id,
       SUM(f.sales_amount) AS revenue, SUM(f.cost_amount) AS cost,
       SUM(f.sales_amount - f.cost_amount) AS profit
""" + _CUBE_FROM


def cube_from_summary(star: WebStar) -> DataFrame:
    """Quantity, sales and cost at all eight levels, derived from one finest-grain summary.

    The grand-total row exists even for empty input.
    """
    return _cube_region_category_year(star, ["quantity", "sales_amount", "cost_amount"], [
        Measure("quantity", olap.SUM, "quantity", cast="bigint"),
        Measure("sales_amount", olap.SUM, "sales_amount", cast="double"),
        Measure("cost_amount", olap.SUM, "cost_amount", cast="double"),
    ], total_always=True)


CUBE_FROM_SUMMARY_SQL = CONFORMED_WEB + """
SELECT c.region, p.category, d.year, CAST(GROUPING(c.region, p.category, d.year) AS INTEGER) AS grouping_id,
       CAST(SUM(f.quantity) AS BIGINT) AS quantity, SUM(f.sales_amount) AS sales_amount,
       SUM(f.cost_amount) AS cost_amount
""" + _CUBE_FROM


def customer_count_cube(star: WebStar) -> DataFrame:
    """Exact distinct customers and line counts in every cell of the region x category x year cube.

    Rows are first reduced to one per (customer, category, year) with its line
    count, so a customer with very many lines brings few rows to the join with the
    customers, and the 8-way expansion runs over that summary.  Distinct customers
    of each cell are then counted in two steps, by (cell, customer) and by cell; even
    the grand-total cell never gathers all customers in one task.
    """
    lines = star_join(star.fact, [_product(star, category="category"), _date(star, year="year")], fact_columns=["customer_key"])
    per_customer = lines.groupBy("customer_key", "category", "year").agg(F.count(F.lit(1)).alias("_n"))
    joined = star_join(per_customer, [_customer(star, region="region")])
    return olap.cube(joined, CUBE_DIMS, [
        Measure("customers", olap.COUNT_DISTINCT, "customer_key", cast="bigint"),
        Measure("line_count", olap.SUM, "_n", cast="bigint"),
    ], pre_aggregate=False)


CUSTOMER_COUNT_CUBE_SQL = CONFORMED_WEB + """
SELECT c.region, p.category, d.year, CAST(GROUPING(c.region, p.category, d.year) AS INTEGER) AS grouping_id,
       COUNT(DISTINCT f.customer_key) AS customers, COUNT(*) AS line_count
""" + _CUBE_FROM


def approx_customer_count_cube(star: WebStar, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers (HLL sketches) and exact line counts per cube cell.

    There is one sketch per region, category and year, and the sketches are unioned
    up the cube, so no distinct shuffle is needed.  Products are joined before: a
    sketch per product would outweigh the few rows it stands for.
    """
    return olap.cube(_region_category_year(star, ["customer_key"]), CUBE_DIMS, [
        Measure("customers_est", olap.APPROX_DISTINCT, "customer_key", cast="bigint", lg_k=lg_k),
        Measure("line_count", olap.COUNT_ROWS, cast="bigint"),
    ])


def _staged_profit(raw: Mapping[str, DataFrame]) -> tuple[DataFrame, list[Measure]]:
    """Partial profit rows per raw region, category and year from the staging tables, and the measures that finish them."""
    fact = raw["web_sales_fact"].select(
        lenient_int("customer_key").alias("_ck"), lenient_int("product_key").alias("_pk"),
        lenient_int("date_key").alias("_dk"),
        lenient_double("sales_amount").alias("_sales"), lenient_double("cost_amount").alias("_cost"))
    with_region = star_join(fact, [
        Dim(raw["date_dim"], "_dk", lenient_int("date_key"), {"year": lenient_int("year")}),
        Dim(raw["customer_dim"], "_ck", lenient_int("customer_key"), {"region": "region"}),
    ], how="left", fact_columns=["_pk", "_sales", "_cost"])
    # Summed per (region, year, product key) before the product join; see profit_cube.
    partial, finish = olap.pre_aggregate(with_region, ["region", "year", "_pk"], [
        Measure("revenue", olap.SUM, "_sales", cast="double"),
        Measure("cost", olap.SUM, "_cost", cast="double"),
        Measure("profit", olap.SUM, F.col("_sales") - F.col("_cost"), cast="double"),
    ])
    joined = star_join(partial, [
        Dim(raw["product_dim"], "_pk", lenient_int("product_key"), {"category": "category"}),
    ], how="left")
    return joined, finish


def labeled_profit_cube(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Profit cube straight from the raw staging tables, with labelled totals sorted last.

    Keys are compared as lenient integers on both sides of each left join.
    Grouping is on the raw region and category text; labels show them with
    spaces trimmed, and a rolled-up or NULL value as 'ALL Regions',
    'ALL Categories' or 'ALL Years'.  Measures use the lenient amounts without
    defaults or imputation.
    """
    joined, finish = _staged_profit(raw)
    cubed = olap.cube(joined, CUBE_DIMS, finish, grouping_id=None)
    region_label = olap.label_totals(space_trim("region"), "ALL Regions")
    category_label = olap.label_totals(space_trim("category"), "ALL Categories")
    year_label = olap.label_totals(F.col("year").cast("string"), "ALL Years")
    ordered = cubed.orderBy(F.col("region").isNull(), region_label,
                            F.col("category").isNull(), category_label,
                            F.col("year").isNull(), F.col("year"))
    return ordered.select(region_label.alias("region"), category_label.alias("category"),
                          year_label.alias("year"), "revenue", "cost", "profit")


def _raw_key(alias: str, column: str) -> str:
    return duck_lenient_int(f"{alias}.{column}")


LABELED_PROFIT_CUBE_SQL = f"""
SELECT COALESCE(trim(c.region, ' '), 'ALL Regions') AS region,
       COALESCE(trim(p.category, ' '), 'ALL Categories') AS category,
       COALESCE(CAST({_raw_key('d', 'year')} AS VARCHAR), 'ALL Years') AS year,
       SUM({duck_lenient_double('f.sales_amount')}) AS revenue,
       SUM({duck_lenient_double('f.cost_amount')}) AS cost,
       SUM({duck_lenient_double('f.sales_amount')} - {duck_lenient_double('f.cost_amount')}) AS profit
FROM web_sales_fact f
LEFT JOIN customer_dim c ON {_raw_key('f', 'customer_key')} = {_raw_key('c', 'customer_key')}
LEFT JOIN product_dim p ON {_raw_key('f', 'product_key')} = {_raw_key('p', 'product_key')}
LEFT JOIN date_dim d ON {_raw_key('f', 'date_key')} = {_raw_key('d', 'date_key')}
GROUP BY CUBE (c.region, p.category, {_raw_key('d', 'year')})
ORDER BY (c.region IS NULL), COALESCE(trim(c.region, ' '), 'ALL Regions'),
         (p.category IS NULL), COALESCE(trim(p.category, ' '), 'ALL Categories'),
         ({_raw_key('d', 'year')} IS NULL), {_raw_key('d', 'year')}
"""


UNKNOWN_MEMBER = "(Unknown)"
TOTAL_LABELS = {"region": "ALL Regions", "category": "ALL Categories", "year": "ALL Years"}


def profit_cube_unknown_members(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Profit cube from the raw staging tables in which unknown members and totals stay apart.

    Rows are grouped by what they show: region and category without outer spaces, and
    ``(Unknown)`` for a missing value or dimension row. So every cell comes once, and each level
    adds up to the grand total. ``grouping_id`` marks the rolled-up columns. Totals come last.
    """
    joined, finish = _staged_profit(raw)
    known = lambda value: F.coalesce(value.cast("string"), F.lit(UNKNOWN_MEMBER))
    members = joined.withColumns({"region": known(space_trim("region")), "category": known(space_trim("category")), "year": known(F.col("year"))})
    # Members are never NULL here, so a NULL is a rolled-up column.
    cubed = olap.cube(members, CUBE_DIMS, finish)
    order = [column for d in CUBE_DIMS for column in (F.col(d).isNull(), F.col(d))]
    return cubed.orderBy(*order).select(*[olap.label_totals(d, TOTAL_LABELS[d]).alias(d) for d in CUBE_DIMS],
                                        "grouping_id", "revenue", "cost", "profit")


PROFIT_CUBE_UNKNOWN_MEMBERS_SQL = f"""
WITH labelled AS (
  SELECT COALESCE(trim(c.region, ' '), '{UNKNOWN_MEMBER}') AS region, COALESCE(trim(p.category, ' '), '{UNKNOWN_MEMBER}') AS category,
         COALESCE(CAST({_raw_key('d', 'year')} AS VARCHAR), '{UNKNOWN_MEMBER}') AS year,
         {duck_lenient_double('f.sales_amount')} AS sales, {duck_lenient_double('f.cost_amount')} AS spent
  FROM web_sales_fact f
  LEFT JOIN customer_dim c ON {_raw_key('f', 'customer_key')} = {_raw_key('c', 'customer_key')}
  LEFT JOIN product_dim p ON {_raw_key('f', 'product_key')} = {_raw_key('p', 'product_key')}
  LEFT JOIN date_dim d ON {_raw_key('f', 'date_key')} = {_raw_key('d', 'date_key')})
SELECT COALESCE(region, 'ALL Regions') AS region, COALESCE(category, 'ALL Categories') AS category, COALESCE(year, 'ALL Years') AS year,
       CAST(GROUPING(region, category, year) AS INTEGER) AS grouping_id, SUM(sales) AS revenue, SUM(spent) AS cost, SUM(sales - spent) AS profit
FROM labelled GROUP BY CUBE (region, category, year)
ORDER BY labelled.region NULLS LAST, labelled.category NULLS LAST, labelled.year NULLS LAST
"""


# ---------------------------------------------------------------- rollups and calendars

def sales_rollup_year_quarter_month(star: WebStar) -> DataFrame:
    """Line count, quantity and sales rolled up year > quarter > month, with a grand total."""
    per_day = star.fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty"),
        F.sum("sales_amount").alias("_sales"))
    joined = star_join(per_day, [_date(star, year="year", quarter="quarter", month="month")])
    out = olap.rollup(joined, ["year", "quarter", "month"], [
        Measure("line_count", olap.SUM, "_lines", cast="bigint"),
        Measure("quantity", olap.SUM, "_qty", cast="bigint"),
        Measure("sales", olap.SUM, "_sales", cast="double"),
    ])
    return out.orderBy(*[F.col(c).asc_nulls_last() for c in ("year", "quarter", "month")])


SALES_ROLLUP_YEAR_QUARTER_MONTH_SQL = CONFORMED_WEB + """
SELECT d.year, d.quarter, d.month,
       CAST(3 - bit_count(GROUPING(d.year, d.quarter, d.month)) AS INTEGER) AS level,
       COUNT(*) AS line_count, CAST(SUM(f.quantity) AS BIGINT) AS quantity,
       SUM(f.sales_amount) AS sales
FROM f JOIN d ON f.date_key = d.date_key
GROUP BY ROLLUP (d.year, d.quarter, d.month)
ORDER BY d.year NULLS LAST, d.quarter NULLS LAST, d.month NULLS LAST
"""


def holiday_sales_comparison(star: WebStar) -> DataFrame:
    """Per year and holiday flag: days, lines, sales and sales per day."""
    per_day = star.fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_sales"))
    joined = star_join(per_day, [_date(star, year="year", is_holiday="is_holiday")])
    out = joined.groupBy("year", "is_holiday").agg(
        F.count_distinct("date_key").alias("days"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_sales").cast("double").alias("sales"))
    return out.withColumn("sales_per_day", safe_ratio("sales", "days"))


HOLIDAY_SALES_COMPARISON_SQL = CONFORMED_WEB + """
SELECT d.year, d.is_holiday, COUNT(DISTINCT f.date_key) AS days, COUNT(*) AS line_count,
       SUM(f.sales_amount) AS sales, SUM(f.sales_amount) / COUNT(DISTINCT f.date_key) AS sales_per_day
FROM f JOIN d ON f.date_key = d.date_key GROUP BY d.year, d.is_holiday
"""


def sales_by_weekday(star: WebStar) -> DataFrame:
    """Order lines and sales per day of the week (1 = Monday .. 7 = Sunday)."""
    per_day = star.fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_sales"))
    joined = star_join(per_day, [_date(star, day_of_week="day_of_week")])
    return (joined.groupBy("day_of_week")
            .agg(F.sum("_lines").cast("bigint").alias("line_count"),
                 F.sum("_sales").cast("double").alias("sales"))
            .orderBy("day_of_week"))


SALES_BY_WEEKDAY_SQL = CONFORMED_WEB + """
SELECT d.day_of_week, COUNT(*) AS line_count, SUM(f.sales_amount) AS sales
FROM f JOIN d ON f.date_key = d.date_key GROUP BY d.day_of_week ORDER BY d.day_of_week
"""


# ---------------------------------------------------------------- promotions and channels

def promotion_sales_summary(star: WebStar) -> DataFrame:
    """Sales per promotion key, with '(No promotion)' and '(Unknown)' rows kept apart.

    Facts are aggregated per promotion key before the promotion names are
    attached, so the join sees one row per key.
    """
    per_key = distinct_count_by(star.fact, ["promotion_key"], "order_number", "order_count", extra=[
        ("line_count", "sum", F.lit(1)),
        ("sales", "sum", F.col("sales_amount")),
        ("discount", "sum", F.col("discount_amount")),
    ])
    promos = star.promotion.groupBy("promotion_key").agg(F.min("campaign_name").alias("_name"))
    joined = per_key.join(promos.withColumn("_matched", F.lit(True)), "promotion_key", "left")
    name = (F.when(F.col("promotion_key").isNull(), F.lit("(No promotion)"))
             .when(F.col("_matched").isNull(), F.lit("(Unknown)"))
             .otherwise(F.col("_name")))
    return joined.select("promotion_key", name.alias("campaign_name"),
                         F.col("line_count").cast("bigint").alias("line_count"), "order_count",
                         F.col("sales").cast("double").alias("sales"),
                         F.col("discount").cast("double").alias("discount"))


PROMOTION_SALES_SUMMARY_SQL = CONFORMED_WEB + """
SELECT f.promotion_key,
       CASE WHEN f.promotion_key IS NULL THEN '(No promotion)'
            WHEN MAX(pr.promotion_key) IS NULL THEN '(Unknown)'
            ELSE MIN(pr.campaign_name) END AS campaign_name,
       COUNT(*) AS line_count, COUNT(DISTINCT f.order_number) AS order_count,
       SUM(f.sales_amount) AS sales, SUM(f.discount_amount) AS discount
FROM f LEFT JOIN pr ON f.promotion_key = pr.promotion_key
GROUP BY f.promotion_key
"""


def promotion_window_check(star: WebStar) -> DataFrame:
    """Per promotion: lines dated inside, outside or not judgeable against its date range."""
    per_key = star.fact.where(F.col("promotion_key").isNotNull()) \
        .groupBy("promotion_key", "date_key").agg(F.count(F.lit(1)).alias("_n"))
    joined = star_join(per_key, [Dim(star.promotion, "promotion_key", "promotion_key", {
        "promo_code": "promo_code", "_start": "start_date_key", "_end": "end_date_key"},
        broadcast_limit=FIXED_DIMENSION_LIMIT)], fact_columns=["promotion_key", "date_key", "_n"])
    unjudged = F.col("date_key").isNull() | F.col("_start").isNull() | F.col("_end").isNull()
    inside = F.col("date_key").between(F.col("_start"), F.col("_end"))
    return joined.groupBy("promotion_key", "promo_code").agg(
        F.sum(F.when(~unjudged & inside, F.col("_n")).otherwise(0)).cast("bigint").alias("lines_inside"),
        F.sum(F.when(~unjudged & ~inside, F.col("_n")).otherwise(0)).cast("bigint").alias("lines_outside"),
        F.sum(F.when(unjudged, F.col("_n")).otherwise(0)).cast("bigint").alias("lines_unjudged"))


PROMOTION_WINDOW_CHECK_SQL = CONFORMED_WEB + """
SELECT pr.promotion_key, pr.promo_code,
  COUNT(*) FILTER (WHERE f.date_key IS NOT NULL AND pr.start_date_key IS NOT NULL AND pr.end_date_key IS NOT NULL
                   AND f.date_key BETWEEN pr.start_date_key AND pr.end_date_key) AS lines_inside,
  COUNT(*) FILTER (WHERE f.date_key IS NOT NULL AND pr.start_date_key IS NOT NULL AND pr.end_date_key IS NOT NULL
                   AND NOT (f.date_key BETWEEN pr.start_date_key AND pr.end_date_key)) AS lines_outside,
  COUNT(*) FILTER (WHERE f.date_key IS NULL OR pr.start_date_key IS NULL OR pr.end_date_key IS NULL)
    AS lines_unjudged
FROM f JOIN pr ON f.promotion_key = pr.promotion_key
GROUP BY pr.promotion_key, pr.promo_code
"""


def promotion_lift(star: WebStar) -> DataFrame:
    """Daily web sales inside each promotion's window against the same number of days before it.

    Promotions whose start and end keys are valid calendar days with
    start <= end are measured.  sales_inside sums the sales of all web lines
    dated in [start, end]; sales_before those of the window_days days just
    before start.  The daily means divide by window_days (calendar days), and
    lift = mean inside / mean before - 1, NULL when there were no sales before.

    Facts are summed per sale day first.  Each window and its baseline are
    expanded into their calendar days (a number of rows bounded by the
    calendar, not by the facts) and joined to the daily sums on the day, so
    no range or cross join is needed.
    """
    daily = star.fact.groupBy(date_from_key(F.col("date_key")).alias("day")).agg(
        F.sum("sales_amount").alias("_sales")).where(F.col("day").isNotNull())
    promos = star.promotion.select(
        "promotion_key", "promo_code",
        date_from_key(F.col("start_date_key")).alias("start_date"),
        date_from_key(F.col("end_date_key")).alias("end_date")).distinct() \
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
               & (F.col("start_date") <= F.col("end_date")))
    window_days = (F.datediff("end_date", "start_date") + 1).cast("int")
    days = promos.withColumn("window_days", window_days).withColumn(
        "day", F.explode(F.sequence(F.date_sub("start_date", F.col("window_days")), F.col("end_date"))))
    joined = days.join(daily, "day", "left")
    inside = F.col("day") >= F.col("start_date")
    out = joined.groupBy("promotion_key", "promo_code", "start_date", "end_date", "window_days").agg(
        F.sum(F.when(inside, F.col("_sales"))).cast("double").alias("sales_inside"),
        F.sum(F.when(~inside, F.col("_sales"))).cast("double").alias("sales_before"))
    mean_inside = safe_ratio("sales_inside", "window_days")
    mean_before = safe_ratio("sales_before", "window_days")
    return out.select("promotion_key", "promo_code", "start_date", "end_date", "window_days",
                      "sales_inside", "sales_before", mean_inside.alias("avg_daily_inside"),
                      mean_before.alias("avg_daily_before"),
                      (F.try_divide(mean_inside, mean_before) - F.lit(1.0)).alias("lift"))


PROMOTION_LIFT_SQL = CONFORMED_WEB + f"""
, daily AS (
  SELECT day, SUM(sales_amount) AS s
  FROM (SELECT {duck_date_from_key('date_key')} AS day, sales_amount FROM f)
  WHERE day IS NOT NULL GROUP BY day),
pp AS (
  SELECT DISTINCT promotion_key, promo_code, {duck_date_from_key('start_date_key')} AS start_date,
         {duck_date_from_key('end_date_key')} AS end_date
  FROM pr),
valid AS (
  SELECT *, CAST(end_date - start_date + 1 AS INTEGER) AS window_days FROM pp
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date),
days AS (
  SELECT v.*, CAST(UNNEST(generate_series(CAST(start_date - window_days AS TIMESTAMP),
                                         CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM valid v),
agg AS (
  SELECT promotion_key, promo_code, start_date, end_date, window_days,
         SUM(CASE WHEN d.day >= start_date THEN daily.s END) AS sales_inside,
         SUM(CASE WHEN d.day < start_date THEN daily.s END) AS sales_before
  FROM days d LEFT JOIN daily ON d.day = daily.day
  GROUP BY 1, 2, 3, 4, 5)
SELECT *, sales_inside / window_days AS avg_daily_inside, sales_before / window_days AS avg_daily_before,
       (sales_inside / window_days) / NULLIF(sales_before / window_days, 0) - 1 AS lift
FROM agg
"""


def channel_sales_summary(star: WebStar) -> DataFrame:
    """Lines, distinct orders, sales and mean order value per channel type and device type."""
    joined = star_join(star.fact, [Dim(star.channel, "web_channel_key", "web_channel_key", {
        "channel_type": "channel_type", "device_type": "device_type"},
        broadcast_limit=FIXED_DIMENSION_LIMIT)], fact_columns=["order_number", "sales_amount"])
    out = distinct_count_by(joined, ["channel_type", "device_type"], "order_number", "order_count",
                            extra=[("line_count", "sum", F.lit(1)),
                                   ("sales", "sum", F.col("sales_amount"))])
    return out.select("channel_type", "device_type",
                      F.col("line_count").cast("bigint").alias("line_count"), "order_count",
                      F.col("sales").cast("double").alias("sales"),
                      safe_ratio("sales", "order_count").alias("avg_order_value"))


CHANNEL_SALES_SUMMARY_SQL = CONFORMED_WEB + """
SELECT ch.channel_type, ch.device_type, COUNT(*) AS line_count,
       COUNT(DISTINCT f.order_number) AS order_count, SUM(f.sales_amount) AS sales,
       SUM(f.sales_amount) / COUNT(DISTINCT f.order_number) AS avg_order_value
FROM f JOIN ch ON f.web_channel_key = ch.web_channel_key
GROUP BY ch.channel_type, ch.device_type
"""


# ---------------------------------------------------------------- orders

def _per_order(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_line_number").alias("distinct_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales_amount").cast("double").alias("sales"))


def order_totals(star: WebStar) -> DataFrame:
    """One row per order number: rows, distinct line numbers, units and sales."""
    return _per_order(star.fact)


ORDER_TOTALS_SQL = CONFORMED_WEB + """
SELECT order_number, COUNT(*) AS line_count, COUNT(DISTINCT order_line_number) AS distinct_lines,
       CAST(SUM(quantity) AS BIGINT) AS units, SUM(sales_amount) AS sales
FROM f GROUP BY order_number
"""


def basket_size_distribution(star: WebStar) -> DataFrame:
    """Orders, lines and sales per basket size (distinct line numbers of an order)."""
    orders = _per_order(star.fact)
    return orders.groupBy(F.col("distinct_lines").cast("bigint").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("sales").cast("double").alias("sales"))


BASKET_SIZE_DISTRIBUTION_SQL = CONFORMED_WEB + """
SELECT basket_size, COUNT(*) AS order_count, CAST(SUM(n) AS BIGINT) AS line_count, SUM(s) AS sales
FROM (SELECT order_number, COUNT(DISTINCT order_line_number) AS basket_size, COUNT(*) AS n,
             SUM(sales_amount) AS s FROM f GROUP BY order_number)
GROUP BY basket_size
"""


# ---------------------------------------------------------------- customers

def _per_customer(fact: DataFrame, *measures: Column) -> DataFrame:
    return fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_lines"), *measures)


def customer_spend(star: WebStar) -> DataFrame:
    """Order lines and quantity x unit price per customer, highest spend first."""
    per_key = _per_customer(star.fact, F.sum(F.col("quantity") * F.col("unit_price")).alias("_spent"))
    joined = star_join(per_key, [_customer(star, customer_full_name="customer_full_name")])
    out = joined.groupBy("customer_key", "customer_full_name").agg(
        F.sum("_lines").cast("bigint").alias("total_orders"),
        F.sum("_spent").cast("double").alias("total_spent"))
    return out.orderBy(F.col("total_spent").desc_nulls_last()) \
              .select("customer_full_name", "total_orders", "total_spent")


CUSTOMER_SPEND_SQL = CONFORMED_WEB + """
SELECT c.customer_full_name, COUNT(*) AS total_orders, SUM(f.quantity * f.unit_price) AS total_spent
FROM c JOIN f ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.customer_full_name ORDER BY total_spent DESC NULLS LAST
"""


def age_band(age: Column) -> Column:
    """Age band label; NULL age is 'unknown'."""
    return (F.when(age.isNull(), F.lit("unknown"))
             .when(age < 25, F.lit("under 25"))
             .when(age < 35, F.lit("25-34"))
             .when(age < 45, F.lit("35-44"))
             .when(age < 55, F.lit("45-54"))
             .when(age < 65, F.lit("55-64"))
             .otherwise(F.lit("65+")))


def age_band_loyalty_sales(star: WebStar) -> DataFrame:
    """Distinct customers, lines and sales by customer age band and loyalty tier."""
    per_key = _per_customer(star.fact, F.sum("sales_amount").alias("_sales"))
    joined = star_join(per_key, [_customer(star, age_band=age_band(F.col("age")),
                                           loyalty_tier="loyalty_tier")])
    return joined.groupBy("age_band", "loyalty_tier").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_sales").cast("double").alias("sales"))


AGE_BAND_LOYALTY_SALES_SQL = CONFORMED_WEB + """
SELECT CASE WHEN c.age IS NULL THEN 'unknown' WHEN c.age < 25 THEN 'under 25'
            WHEN c.age < 35 THEN '25-34' WHEN c.age < 45 THEN '35-44'
            WHEN c.age < 55 THEN '45-54' WHEN c.age < 65 THEN '55-64' ELSE '65+' END AS age_band,
       c.loyalty_tier, COUNT(DISTINCT f.customer_key) AS customers, COUNT(*) AS line_count,
       SUM(f.sales_amount) AS sales
FROM f JOIN c ON f.customer_key = c.customer_key GROUP BY 1, 2
"""


def normalized_region(region: Column) -> Column:
    """Region text without surrounding white space, lower-cased; NULL or empty is '(unknown)'."""
    cleaned = F.lower(F.regexp_replace(region, r"^\s+|\s+$", ""))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("(unknown)")).otherwise(cleaned)


def customer_region_clean_revenue(star: WebStar) -> DataFrame:
    """Distinct customers, lines and sales per normalized customer region."""
    per_key = _per_customer(star.fact, F.sum("sales_amount").alias("_sales"))
    joined = star_join(per_key, [_customer(star, region=normalized_region(F.col("region")))])
    return joined.groupBy("region").agg(
        F.count_distinct("customer_key").alias("customers"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_sales").cast("double").alias("sales"))


CUSTOMER_REGION_CLEAN_REVENUE_SQL = CONFORMED_WEB + r"""
SELECT COALESCE(NULLIF(lower(regexp_replace(c.region, '^\s+|\s+$', '', 'g')), ''), '(unknown)') AS region,
       COUNT(DISTINCT f.customer_key) AS customers, COUNT(*) AS line_count, SUM(f.sales_amount) AS sales
FROM f JOIN c ON f.customer_key = c.customer_key GROUP BY 1
"""


DEFAULT_TOP_CUSTOMERS = 3


def top_customers_per_region(star: WebStar, k: int = DEFAULT_TOP_CUSTOMERS) -> DataFrame:
    """The k customers with the highest sales in each customer region."""
    per_key = _per_customer(star.fact, F.sum("sales_amount").alias("_sales"))
    joined = star_join(per_key, [_customer(star, region="region")])
    per_region = joined.groupBy("region", "customer_key").agg(F.sum("_sales").alias("sales")) \
        .where(F.col("sales").isNotNull())
    ranked = top_k_within(per_region, ["region"],
                          [F.col("sales").desc(), F.col("customer_key").asc()], k)
    return ranked.select("region", "rank_no", "customer_key",
                         F.col("sales").cast("double").alias("sales"))


TOP_CUSTOMERS_PER_REGION_SQL = CONFORMED_WEB + """
SELECT region, rank_no, customer_key, sales FROM (
  SELECT region, customer_key, sales,
         CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY sales DESC, customer_key) AS INTEGER) AS rank_no
  FROM (SELECT c.region, c.customer_key, SUM(f.sales_amount) AS sales
        FROM f JOIN c ON f.customer_key = c.customer_key GROUP BY 1, 2)
  WHERE sales IS NOT NULL)
WHERE rank_no <= 3
"""


DEFAULT_RFM_AS_OF = dt.date(2026, 1, 1)


def customer_rfm(star: WebStar, as_of: dt.date | str = DEFAULT_RFM_AS_OF) -> DataFrame:
    """Recency, frequency (distinct orders) and monetary value per customer key.

    Unknown keys and the guest account are kept.  The guest account's orders
    are deduplicated by (customer, order) before they are counted per
    customer (see :mod:`starloom.operators.distinct`).
    """
    as_of_date = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    dated = star_join(star.fact.where(F.col("customer_key").isNotNull()),
                      [_date(star, full_date="full_date")],
                      fact_columns=["customer_key", "order_number", "sales_amount"])
    out = distinct_count_by(dated, ["customer_key"], "order_number", "frequency", extra=[
        ("last_purchase", "max", F.col("full_date")),
        ("monetary", "sum", F.col("sales_amount")),
    ])
    return out.select("customer_key", "last_purchase",
                      F.datediff(F.lit(as_of_date), F.col("last_purchase")).cast("int").alias("recency_days"),
                      "frequency", F.col("monetary").cast("double").alias("monetary"))


CUSTOMER_RFM_SQL = CONFORMED_WEB + """
SELECT f.customer_key, MAX(d.full_date) AS last_purchase,
       CAST(DATE '2026-01-01' - MAX(d.full_date) AS INTEGER) AS recency_days,
       COUNT(DISTINCT f.order_number) AS frequency, SUM(f.sales_amount) AS monetary
FROM f JOIN d ON f.date_key = d.date_key
WHERE f.customer_key IS NOT NULL GROUP BY f.customer_key
"""


# ---------------------------------------------------------------- products

def brand_margin(star: WebStar) -> DataFrame:
    """Sales, cost and margin percentage per product brand, over lines with a sales amount."""
    per_key = star.fact.where(F.col("sales_amount").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("_sales"), F.sum("cost_amount").alias("_cost"))
    joined = star_join(per_key, [_product(star, brand="brand")])
    out = joined.groupBy("brand").agg(F.sum("_sales").cast("double").alias("sales"),
                                      F.sum("_cost").cast("double").alias("cost"))
    return out.withColumn("margin_pct", percent(F.col("sales") - F.col("cost"), F.col("sales")))


BRAND_MARGIN_SQL = CONFORMED_WEB + """
SELECT p.brand, SUM(f.sales_amount) AS sales, SUM(f.cost_amount) AS cost,
       (SUM(f.sales_amount) - SUM(f.cost_amount)) / NULLIF(SUM(f.sales_amount), 0) * 100 AS margin_pct
FROM f JOIN p ON f.product_key = p.product_key
WHERE f.sales_amount IS NOT NULL GROUP BY p.brand
"""


QUANTILE_ACCURACY = 10000


def approx_sales_quantiles_by_category(star: WebStar, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of line sales per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so no
    category's values are ever gathered in one place; its rank error is at
    most n / ``accuracy``.
    """
    joined = star_join(star.fact.where(F.col("sales_amount").isNotNull()),
                       [_product(star, category="category")], fact_columns=["sales_amount"])
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------- loads

def correction_impact(star: WebStar) -> DataFrame:
    """Per sale month: sales keys that a later load corrected, and how much sales changed.

    A key is corrected when it arrived with at least two different load times
    (re-sent exact copies share their load time and do not count).  For each
    corrected key the first and the latest loaded versions are compared:
    first_sales and latest_sales sum their sales amounts and sales_change sums
    latest minus first per key (NULLs skipped).  The month is that of the
    latest version's date key; an invalid key gives a NULL month.

    ``min_by`` and ``max_by`` keep one candidate row per key and task, so
    the per-key step is an ordinary partial aggregate.
    """
    per_key = star.fact.where(F.col("sales_key").isNotNull()).groupBy("sales_key").agg(
        F.min("loaded_at").alias("_first_at"), F.max("loaded_at").alias("_last_at"),
        F.min_by("sales_amount", "loaded_at").alias("_first"),
        F.max_by("sales_amount", "loaded_at").alias("_latest"),
        F.max_by("date_key", "loaded_at").alias("_date_key"))
    corrected = per_key.where(F.col("_first_at") < F.col("_last_at"))
    month = F.trunc(date_from_key(F.col("_date_key")), "month")
    return corrected.groupBy(month.alias("sale_month")).agg(
        F.count(F.lit(1)).alias("corrected_keys"),
        F.sum("_first").cast("double").alias("first_sales"),
        F.sum("_latest").cast("double").alias("latest_sales"),
        F.sum(F.col("_latest") - F.col("_first")).cast("double").alias("sales_change"))


def late_data_restatement(star: WebStar) -> DataFrame:
    """Per sale month: the sales figure as known at each month-end load cutoff, against the final one.

    A row counts from the cutoff that follows its load (the first day of the
    next UTC month after loaded_at) until a later version of the same sales
    key arrives; re-sent copies count once and rows without a sales key are
    left out.  One output row per (sale_month, cutoff_month) at which the
    month's figure changed: known_sales is the figure from that cutoff on,
    final_sales the figure after all loads, and restatement their difference.
    Sale months come from the date key (NULL when it is not a valid day).

    Instead of rebuilding the table as of every cutoff, each version adds its
    amount at its own cutoff and subtracts it at the cutoff of the version that
    replaces it; a running sum of these changes over the cutoffs of each sale
    month (a few dozen rows) gives the known figure.
    """
    # One shuffle by sales key serves both the copy removal and the per-key window.
    versions = star.fact.where(F.col("sales_key").isNotNull()).repartition("sales_key") \
        .groupBy("sales_key", "loaded_at").agg(
            F.max("sales_amount").alias("_sales"), F.max("date_key").alias("_date_key"))
    by_key = Window.partitionBy("sales_key").orderBy("loaded_at")
    cutoff = F.add_months(F.trunc(utc_date(F.col("loaded_at")), "month"), 1)
    with_next = versions.select(
        F.trunc(date_from_key(F.col("_date_key")), "month").alias("sale_month"),
        cutoff.alias("_from"), F.coalesce(F.col("_sales"), F.lit(0.0)).alias("_amount"),
        F.lead(cutoff).over(by_key).alias("_until"))
    arrive = with_next.select("sale_month", F.col("_from").alias("cutoff_month"), F.col("_amount").alias("_delta"))
    leave = with_next.where(F.col("_until").isNotNull()).select(
        "sale_month", F.col("_until").alias("cutoff_month"), (-F.col("_amount")).alias("_delta"))
    changes = arrive.unionByName(leave).groupBy("sale_month", "cutoff_month").agg(F.sum("_delta").alias("_delta"))
    running = Window.partitionBy("sale_month").orderBy("cutoff_month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy("sale_month")
    out = changes.select("sale_month", "cutoff_month",
                         F.sum("_delta").over(running).alias("known_sales"),
                         F.sum("_delta").over(everything).alias("final_sales"))
    return out.withColumn("restatement", F.col("final_sales") - F.col("known_sales"))


LATE_DATA_RESTATEMENT_SQL = CONFORMED_WEB + f"""
, v AS (
  SELECT sales_key, loaded_at, MAX(sales_amount) AS sales, MAX(date_key) AS date_key
  FROM f WHERE sales_key IS NOT NULL GROUP BY sales_key, loaded_at),
w AS (
  SELECT CAST(date_trunc('month', {duck_date_from_key('date_key')}) AS DATE) AS sale_month,
         CAST(date_trunc('month', CAST(timezone('UTC', loaded_at) AS DATE)) + INTERVAL 1 MONTH AS DATE) AS c_from,
         COALESCE(sales, 0) AS amount,
         LEAD(CAST(date_trunc('month', CAST(timezone('UTC', loaded_at) AS DATE)) + INTERVAL 1 MONTH AS DATE))
           OVER (PARTITION BY sales_key ORDER BY loaded_at) AS c_until
  FROM v),
changes AS (
  SELECT sale_month, cutoff_month, SUM(delta) AS delta FROM (
    SELECT sale_month, c_from AS cutoff_month, amount AS delta FROM w
    UNION ALL SELECT sale_month, c_until, -amount FROM w WHERE c_until IS NOT NULL)
  GROUP BY 1, 2)
SELECT sale_month, cutoff_month,
       SUM(delta) OVER (PARTITION BY sale_month ORDER BY cutoff_month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known_sales,
       SUM(delta) OVER (PARTITION BY sale_month) AS final_sales,
       SUM(delta) OVER (PARTITION BY sale_month) -
       SUM(delta) OVER (PARTITION BY sale_month ORDER BY cutoff_month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS restatement
FROM changes
"""


CORRECTION_IMPACT_SQL = CONFORMED_WEB + f"""
, k AS (
  SELECT sales_key, arg_min_null(sales_amount, loaded_at) AS first_sales,
         arg_max_null(sales_amount, loaded_at) AS latest_sales,
         arg_max_null(date_key, loaded_at) AS date_key
  FROM f WHERE sales_key IS NOT NULL
  GROUP BY sales_key HAVING MIN(loaded_at) < MAX(loaded_at))
SELECT CAST(date_trunc('month', {duck_date_from_key('date_key')}) AS DATE) AS sale_month,
       COUNT(*) AS corrected_keys, SUM(first_sales) AS first_sales, SUM(latest_sales) AS latest_sales,
       SUM(latest_sales - first_sales) AS sales_change
FROM k GROUP BY 1
"""


def load_file_reconciliation(star: WebStar) -> DataFrame:
    """Per load file: rows, distinct sales keys, arrival span, sales and rows without sales."""
    return star.fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("sales_key").alias("distinct_sales_keys"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("sales_amount").cast("double").alias("sales"),
        F.count_if(F.col("sales_amount").isNull()).alias("rows_without_sales"))


LOAD_FILE_RECONCILIATION_SQL = CONFORMED_WEB + """
SELECT source_file, COUNT(*) AS row_count, COUNT(DISTINCT sales_key) AS distinct_sales_keys,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       SUM(sales_amount) AS sales, COUNT(*) FILTER (WHERE sales_amount IS NULL) AS rows_without_sales
FROM f GROUP BY source_file
"""


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def lateness_band(days: Column) -> Column:
    """Band of a lateness in days; NULL (no valid sale date) is 'unknown'."""
    return (F.when(days.isNull(), F.lit("unknown"))
             .when(days < 0, F.lit("before sale"))
             .when(days <= 3, F.lit("0-3 days"))
             .when(days <= 30, F.lit("4-30 days"))
             .when(days <= 90, F.lit("31-90 days"))
             .otherwise(F.lit("over 90 days")))


def late_arrival_profile(star: WebStar) -> DataFrame:
    """Rows and sales per lateness band: days from the sale date to the UTC load date."""
    days = F.datediff(utc_date(F.col("loaded_at")), date_from_key(F.col("date_key")))
    return star.fact.groupBy(lateness_band(days).alias("lateness_band")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("sales_amount").cast("double").alias("sales"))


LATE_ARRIVAL_PROFILE_SQL = CONFORMED_WEB + f"""
SELECT CASE WHEN lat IS NULL THEN 'unknown' WHEN lat < 0 THEN 'before sale'
            WHEN lat <= 3 THEN '0-3 days' WHEN lat <= 30 THEN '4-30 days'
            WHEN lat <= 90 THEN '31-90 days' ELSE 'over 90 days' END AS lateness_band,
       COUNT(*) AS row_count, SUM(sales_amount) AS sales
FROM (SELECT sales_amount,
             CAST(CAST(timezone('UTC', loaded_at) AS DATE) - {duck_date_from_key('date_key')} AS INTEGER) AS lat
      FROM f)
GROUP BY 1
"""


# ---------------------------------------------------------------- jobs

def profit_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return profit_cube(web_star(spark, folder))


def cube_from_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return cube_from_summary(web_star(spark, folder))


def customer_count_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_count_cube(web_star(spark, folder))


def approx_customer_count_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customer_count_cube(web_star(spark, folder))


def profit_cube_unknown_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return profit_cube_unknown_members(web_staging(spark, folder))


def labeled_profit_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return labeled_profit_cube(web_staging(spark, folder))


def sales_rollup_year_quarter_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_rollup_year_quarter_month(web_star(spark, folder))


def holiday_sales_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return holiday_sales_comparison(web_star(spark, folder))


def sales_by_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_weekday(web_star(spark, folder))


def promotion_sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_sales_summary(web_star(spark, folder))


def promotion_window_check_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_window_check(web_star(spark, folder))


def promotion_lift_job(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_lift(web_star(spark, folder))


def channel_sales_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return channel_sales_summary(web_star(spark, folder))


def order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_totals(web_star(spark, folder))


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return basket_size_distribution(web_star(spark, folder))


def customer_spend_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend(web_star(spark, folder))


def age_band_loyalty_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_band_loyalty_sales(web_star(spark, folder))


def customer_region_clean_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_region_clean_revenue(web_star(spark, folder))


def top_customers_per_region_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers_per_region(web_star(spark, folder))


def customer_rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_rfm(web_star(spark, folder))


def brand_margin_job(spark: SparkSession, folder: str) -> DataFrame:
    return brand_margin(web_star(spark, folder))


def approx_sales_quantiles_by_category_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_sales_quantiles_by_category(web_star(spark, folder))


def late_data_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_data_restatement(web_star(spark, folder))


def correction_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    return correction_impact(web_star(spark, folder))


def load_file_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_file_reconciliation(web_star(spark, folder))


def late_arrival_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrival_profile(web_star(spark, folder))
