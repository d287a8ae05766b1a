-- As owner_training_need with pieces trimmed of spaces and empty pieces dropped.
WITH p AS (
  SELECT order_id, date, trim(unnest(string_split(salesowners, ',')), ' ') AS salesowner FROM crate_orders
  WHERE crate_type = 'Plastic' AND salesowners IS NOT NULL
), d AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS od FROM p
)
SELECT salesowner, count(order_id) AS order_count FROM d WHERE od >= DATE '2025-07-01' AND salesowner <> '' GROUP BY salesowner
