-- Retail sales over customer region, product category and age group, with all subtotals.
SELECT c.region,
       p.category,
       c.age_group,
       CAST(grouping_id(c.region, p.category, c.age_group) AS INT) AS grouping_id,
       COUNT(*) AS total_orders,
       SUM(s.total_amount) AS total_sales,
       try_divide(SUM(s.total_amount), COUNT(*)) AS avg_order_value,
       SUM(s.quantity) AS total_quantity
FROM retail_sale s
JOIN retail_customer c ON s.customer_id = c.customer_id
JOIN retail_product p ON s.product_id = p.product_id
GROUP BY CUBE (c.region, p.category, c.age_group)
ORDER BY c.region NULLS LAST, p.category NULLS LAST, c.age_group NULLS LAST
