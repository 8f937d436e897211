"""Conform raw staging tables into typed warehouse tables.

A conform spec lists, for each output column, the staging column it comes
from and the rule that types it.  ``conform`` applies a spec as one
``select``: no row is dropped, merged or deduplicated, so a conformed table has
exactly as many rows as its staging table.  Strict rules fail the job on a bad
value; lenient rules turn it into NULL.

The same specs drive the staging quality report, which counts the values each
rule would reject (see :mod:`starloom.operators.quality`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import parsing as P

# Rule names understood by ``conform``.
TEXT = "text"                  # copied unchanged
STRICT_INT = "strict_int"      # 32-bit integer, bad value fails the job
LENIENT_INT = "lenient_int"    # 32-bit integer, bad value becomes NULL
LENIENT_BIGINT = "lenient_bigint"
LENIENT_DOUBLE = "lenient_double"
LENIENT_DOUBLE_ZERO = "lenient_double_or_zero"  # lenient double, NULL becomes 0
STRICT_DATE = "strict_date"    # ISO date, bad value fails the job
FLAG = "flag"                  # free-text truthy flag as a boolean
COPY = "copy"                  # copied with its own type (e.g. a load timestamp)
IMPUTED_SALES = "imputed_sales"  # stored amount, else quantity x price - discount

TEXT_RULES = frozenset({TEXT, COPY, FLAG})


@dataclass(frozen=True)
class ColumnRule:
    name: str
    rule: str
    source: str | None = None

    @property
    def src(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class ConformSpec:
    table: str
    columns: tuple[ColumnRule, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def rule_expression(rule: ColumnRule, raw: Column, typed: dict[str, Column] | None = None) -> Column:
    """The typed expression for one column of a spec."""
    r = rule.rule
    if r == TEXT:
        return raw.cast("string")
    if r == COPY:
        return raw
    if r == STRICT_INT:
        return P.strict_integer(raw, "int", rule.name)
    if r == LENIENT_INT:
        return P.lenient_int(raw)
    if r == LENIENT_BIGINT:
        return P.lenient_bigint(raw)
    if r == LENIENT_DOUBLE:
        return P.lenient_double(raw)
    if r == LENIENT_DOUBLE_ZERO:
        return F.coalesce(P.lenient_double(raw), F.lit(0.0))
    if r == STRICT_DATE:
        return P.strict_iso_date(raw, rule.name)
    if r == FLAG:
        return P.truthy_flag(raw)
    if r == IMPUTED_SALES:
        t = typed or {}
        fallback = (t["quantity"].cast("double") * t["unit_price"]) - t["discount_amount"]
        return F.coalesce(P.lenient_double(raw), fallback)
    raise ValueError(f"unknown conform rule {r!r}")


def parse_check(rule: ColumnRule, raw: Column) -> Column:
    """The lenient parse of a column, used to tell whether a value is convertible.

    Returns NULL for values the rule cannot convert.  Text-like rules never
    reject a value.
    """
    r = rule.rule
    if r in (STRICT_INT, LENIENT_INT):
        return P.lenient_int(raw)
    if r == LENIENT_BIGINT:
        return P.lenient_bigint(raw)
    if r in (LENIENT_DOUBLE, LENIENT_DOUBLE_ZERO, IMPUTED_SALES):
        return P.lenient_double(raw)
    if r == STRICT_DATE:
        return P.lenient_iso_date(raw)
    return raw


def conform(raw: DataFrame, spec: ConformSpec) -> DataFrame:
    """Type a staging table by its spec, as one projection that keeps every row."""
    typed: dict[str, Column] = {}
    out: list[Column] = []
    for rule in spec.columns:
        expr = rule_expression(rule, F.col(rule.src), typed)
        typed[rule.name] = expr
        out.append(expr.alias(rule.name))
    return raw.select(*out)


def _spec(table: str, *cols: tuple[str, str]) -> ConformSpec:
    return ConformSpec(table, tuple(ColumnRule(n, r) for n, r in cols))


DATE_DIM = _spec(
    "date_dim",
    ("date_key", STRICT_INT), ("full_date", STRICT_DATE), ("day", STRICT_INT),
    ("day_of_week", STRICT_INT), ("month", STRICT_INT), ("month_name", TEXT),
    ("quarter", STRICT_INT), ("year", STRICT_INT), ("is_holiday", FLAG),
)

CUSTOMER_DIM = _spec(
    "customer_dim",
    ("customer_key", STRICT_INT), ("customer_full_name", TEXT), ("gender", TEXT),
    ("age", LENIENT_INT), ("region", TEXT), ("city", TEXT), ("postal_code", TEXT),
    ("loyalty_tier", TEXT), ("preferred_payment", TEXT),
)

PRODUCT_DIM = _spec(
    "product_dim",
    ("product_key", STRICT_INT), ("product_sku", TEXT), ("product_name", TEXT),
    ("brand", TEXT), ("category", TEXT), ("sub_category", TEXT), ("colour", TEXT),
    ("size", TEXT), ("material", TEXT),
)

PROMOTION_DIM = _spec(
    "promotion_dim",
    ("promotion_key", STRICT_INT), ("promo_code", TEXT), ("campaign_name", TEXT),
    ("channel", TEXT), ("discount_type", TEXT), ("start_date_key", LENIENT_INT),
    ("end_date_key", LENIENT_INT), ("target_audience", TEXT),
)

WEB_CHANNEL_DIM = _spec(
    "web_channel_dim",
    ("web_channel_key", STRICT_INT), ("channel_type", TEXT), ("domain", TEXT),
    ("platform", TEXT), ("device_type", TEXT), ("region_of_access", TEXT),
)

WEB_SALES_FACT = _spec(
    "web_sales_fact",
    ("sales_key", LENIENT_BIGINT), ("date_key", LENIENT_INT), ("customer_key", LENIENT_INT),
    ("product_key", LENIENT_INT), ("promotion_key", LENIENT_INT),
    ("web_channel_key", LENIENT_INT), ("order_number", TEXT),
    ("order_line_number", LENIENT_INT), ("quantity", LENIENT_INT),
    ("unit_price", LENIENT_DOUBLE), ("discount_amount", LENIENT_DOUBLE_ZERO),
    ("cost_amount", LENIENT_DOUBLE_ZERO), ("sales_amount", IMPUTED_SALES),
    ("source_file", TEXT), ("loaded_at", COPY),
)


def staging_schema(spec: ConformSpec, typed_columns: dict[str, str] | None = None) -> str:
    """DDL schema of a raw staging table: every source column is text unless listed in ``typed_columns``."""
    typed = typed_columns or {}
    return ", ".join(f"`{c.src}` {typed.get(c.src, 'string')}" for c in spec.columns)


# Raw web fact rows as they arrive: text columns plus the load timestamp.
RAW_WEB_SALES_FACT_SCHEMA = staging_schema(WEB_SALES_FACT, {"loaded_at": "timestamp"})

# The six web staging tables in build order (dimensions first).
WEB_SPECS: dict[str, ConformSpec] = {
    s.table: s for s in (DATE_DIM, CUSTOMER_DIM, PRODUCT_DIM, PROMOTION_DIM,
                         WEB_CHANNEL_DIM, WEB_SALES_FACT)
}


def type_retail_sales(sales: DataFrame, strict: bool = True) -> DataFrame:
    """Retail sales with ``sale_date`` turned from ISO text into a date.

    With ``strict`` a non-NULL date that is not a valid ISO date fails the job;
    otherwise it becomes NULL.  Every other column is kept as it is.
    """
    cols = []
    for c in sales.columns:
        if c == "sale_date":
            typed = P.strict_iso_date(F.col(c), c) if strict else P.lenient_iso_date(F.col(c))
            cols.append(typed.alias(c))
        else:
            cols.append(F.col(c))
    return sales.select(*cols)
