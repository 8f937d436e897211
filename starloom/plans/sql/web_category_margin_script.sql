-- Build step 1: typed products; keys must be integers, and repeated rows are kept once.
CREATE OR REPLACE TEMPORARY VIEW typed_product AS
SELECT DISTINCT CAST(product_key AS INT) AS product_key, category
FROM product_dim;

-- Build step 2: typed fact lines; a bad amount becomes NULL (text such as 'oops; n/a' is skipped).
CREATE OR REPLACE TEMPORARY VIEW typed_sales AS
SELECT try_cast(trim(product_key) AS INT) AS product_key,
       try_cast(trim(sales_amount) AS DOUBLE) AS sales_amount,
       coalesce(try_cast(trim(cost_amount) AS DOUBLE), 0) AS cost_amount
FROM web_sales_fact;

/* Build step 3: margin per category; the summary is shared with the last statement; */
CREATE OR REPLACE TEMPORARY VIEW category_margin AS
SELECT coalesce(p.category, '(Unknown)') AS category,
       COUNT(*) AS line_count,
       SUM(s.sales_amount) AS sales,
       SUM(s.cost_amount) AS cost
FROM typed_sales s
LEFT JOIN typed_product p ON s.product_key = p.product_key
GROUP BY coalesce(p.category, '(Unknown)');

SELECT category, line_count, sales, cost,
       round(try_divide(sales - cost, sales) * 100, 2) AS margin_pct
FROM category_margin
ORDER BY sales DESC NULLS LAST, category;
