-- Plastic orders per untrimmed bare-comma owner piece and month; null month kept.
WITH p AS (
  SELECT order_id, date, unnest(string_split(salesowners, ',')) AS salesowner FROM crate_orders
  WHERE crate_type = 'Plastic' AND salesowners IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od FROM p
)
SELECT salesowner, strftime(od, '%Y-%m') AS year_month, count(order_id) AS monthly_order_count FROM d GROUP BY ALL
