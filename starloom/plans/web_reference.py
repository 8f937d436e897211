"""DuckDB reference SQL pieces for the web star.

:data:`CONFORMED_WEB` is a ``WITH`` prefix that states the conform rules in
DuckDB over the raw staging tables, defining ``d`` (dates), ``c``
(customers), ``p`` (products), ``pr`` (promotions), ``ch`` (channels) and
``f`` (the fact).  Reference queries of the web reports start with it.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def duck_lenient_double(x: str) -> str:
    """DuckDB expression: the lenient double rule applied to text column ``x``."""
    t = f"trim({x}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def duck_lenient_int(x: str, target: str = "INTEGER") -> str:
    """DuckDB expression: the lenient integer rule (halves away from zero, NULL out of range)."""
    t = f"trim({x}, ' ')"
    exact = f"COALESCE(TRY_CAST({t} AS DECIMAL(38,18)), TRY_CAST({t} AS DOUBLE))"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST(round({exact}) AS {target}) END)"


def duck_date_from_key(x: str) -> str:
    """DuckDB expression: a yyyyMMdd key as a date, NULL when it is not a valid day."""
    return (f"(CASE WHEN regexp_full_match(CAST({x} AS VARCHAR), '[0-9]{{8}}') "
            f"THEN CAST(try_strptime(CAST({x} AS VARCHAR), '%Y%m%d') AS DATE) END)")


_I = duck_lenient_int
_D = duck_lenient_double

CONFORMED_WEB = f"""
WITH d AS (
  SELECT {_I('date_key')} AS date_key, CAST(full_date AS DATE) AS full_date, {_I('day')} AS day,
         {_I('day_of_week')} AS day_of_week, {_I('month')} AS month, month_name,
         {_I('quarter')} AS quarter, {_I('year')} AS year,
         lower(COALESCE(is_holiday, '')) IN ('1', 'true', 't', 'y', 'yes') AS is_holiday
  FROM date_dim),
c AS (
  SELECT {_I('customer_key')} AS customer_key, customer_full_name, gender, {_I('age')} AS age,
         region, city, postal_code, loyalty_tier, preferred_payment
  FROM customer_dim),
p AS (
  SELECT {_I('product_key')} AS product_key, product_sku, product_name, brand, category,
         sub_category, colour, size, material
  FROM product_dim),
pr AS (
  SELECT {_I('promotion_key')} AS promotion_key, promo_code, campaign_name, channel, discount_type,
         {_I('start_date_key')} AS start_date_key, {_I('end_date_key')} AS end_date_key,
         target_audience
  FROM promotion_dim),
ch AS (
  SELECT {_I('web_channel_key')} AS web_channel_key, channel_type, domain, platform, device_type,
         region_of_access
  FROM web_channel_dim),
f AS (
  SELECT {_I('sales_key', 'BIGINT')} AS sales_key, {_I('date_key')} AS date_key,
         {_I('customer_key')} AS customer_key, {_I('product_key')} AS product_key,
         {_I('promotion_key')} AS promotion_key, {_I('web_channel_key')} AS web_channel_key,
         order_number, {_I('order_line_number')} AS order_line_number,
         {_I('quantity')} AS quantity, {_D('unit_price')} AS unit_price,
         COALESCE({_D('discount_amount')}, 0) AS discount_amount,
         COALESCE({_D('cost_amount')}, 0) AS cost_amount,
         COALESCE({_D('sales_amount')},
                  {_I('quantity')} * {_D('unit_price')} - COALESCE({_D('discount_amount')}, 0))
           AS sales_amount,
         source_file, loaded_at
  FROM web_sales_fact)
"""
