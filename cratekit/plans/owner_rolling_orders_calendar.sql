-- Trimmed monthly rows summed over the calendar month and the two before it.
WITH p AS (
  SELECT order_id, date, trim(unnest(string_split(salesowners, ',')), ' ') AS salesowner FROM crate_orders
  WHERE crate_type = 'Plastic' AND salesowners IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od FROM p
), m AS (
  SELECT salesowner, strftime(od, '%Y-%m') AS year_month, count(order_id) AS monthly_order_count,
         year(min(od)) * 12 + month(min(od)) AS mi
  FROM d WHERE salesowner <> '' AND od IS NOT NULL GROUP BY 1, 2
)
SELECT salesowner, year_month, monthly_order_count,
       CAST(sum(monthly_order_count) OVER (PARTITION BY salesowner ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_3_months_sales
FROM m
