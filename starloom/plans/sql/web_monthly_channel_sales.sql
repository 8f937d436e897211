-- Monthly web order lines and sales per channel type, straight from the staging tables.
-- Keys and amounts are read leniently, so the query runs on text or typed staging columns.
SELECT d.year,
       d.month,
       ch.channel_type,
       COUNT(*) AS line_count,
       SUM(try_cast(trim(CAST(f.sales_amount AS STRING)) AS DOUBLE)) AS sales
FROM web_sales_fact f
JOIN date_dim d
  ON try_cast(trim(CAST(f.date_key AS STRING)) AS INT) = try_cast(trim(CAST(d.date_key AS STRING)) AS INT)
JOIN web_channel_dim ch
  ON try_cast(trim(CAST(f.web_channel_key AS STRING)) AS INT)
   = try_cast(trim(CAST(ch.web_channel_key AS STRING)) AS INT)
GROUP BY d.year, d.month, ch.channel_type
ORDER BY d.year, d.month, ch.channel_type
