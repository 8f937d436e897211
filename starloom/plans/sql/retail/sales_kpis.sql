-- Sales KPIs per customer region, product category and segment, for groups with revenue above 500.
SELECT c.region,
       p.category,
       c.segment,
       COUNT(DISTINCT s.sale_id) AS number_of_orders,
       COUNT(DISTINCT s.customer_id) AS unique_customers,
       SUM(s.quantity) AS total_units_sold,
       CAST(SUM(CAST(s.total_amount AS DECIMAL(28, 4))) AS DOUBLE) AS total_revenue,
       AVG(s.total_amount) AS avg_order_value,
       MIN(s.total_amount) AS min_order_value,
       MAX(s.total_amount) AS max_order_value,
       AVG(s.discount_percent) AS avg_discount_pct,
       count_if(s.discount_percent > 0) AS discounted_orders,
       SUM(s.total_amount - p.cost * s.quantity) AS estimated_profit,
       AVG(s.total_amount - p.cost * s.quantity) AS avg_profit_per_order,
       MIN(try_to_date(s.sale_date, 'yyyy-MM-dd')) AS first_sale_date,
       MAX(try_to_date(s.sale_date, 'yyyy-MM-dd')) AS last_sale_date
FROM retail_sale s
JOIN retail_customer c ON s.customer_id = c.customer_id
JOIN retail_product p ON s.product_id = p.product_id
GROUP BY c.region, p.category, c.segment
HAVING total_revenue > 500
ORDER BY total_revenue DESC
