-- Every retail sale since 2024 with its customer, product and profit, newest first.
WITH detail AS (
  SELECT c.customer_name, c.city, c.region, c.segment, p.product_name, p.category, p.brand,
         try_to_date(s.sale_date, 'yyyy-MM-dd') AS sale_date,
         s.quantity, s.unit_price, s.total_amount, s.discount_percent, s.sales_rep,
         s.total_amount - p.cost * s.quantity AS profit
  FROM retail_sale s
  JOIN retail_customer c ON s.customer_id = c.customer_id
  JOIN retail_product p ON s.product_id = p.product_id
)
SELECT *, round(try_divide(profit, total_amount) * 100, 2) AS profit_margin_pct
FROM detail
WHERE sale_date >= DATE '2024-01-01'
ORDER BY sale_date DESC, total_amount DESC
