-- Number of sales and revenue per customer region, highest revenue first.
SELECT c.region,
       COUNT(*) AS total_orders,
       SUM(s.total_amount) AS revenue
FROM retail_sale s
JOIN retail_customer c ON s.customer_id = c.customer_id
GROUP BY c.region
ORDER BY revenue DESC
