-- Dense rank of trimmed owners within each month by plastic orders.
WITH p AS (
  SELECT order_id, date, trim(unnest(string_split(salesowners, ',')), ' ') AS salesowner FROM crate_orders
  WHERE crate_type = 'Plastic' AND salesowners IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od FROM p
), m AS (
  SELECT strftime(od, '%Y-%m') AS year_month, salesowner, count(order_id) AS monthly_order_count
  FROM d WHERE salesowner <> '' AND od IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year_month ORDER BY monthly_order_count DESC) AS INTEGER) AS month_rank FROM m
