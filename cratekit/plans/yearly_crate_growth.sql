-- Orders per year and crate type, growth over the previous calendar year.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, crate_type, count(*) AS orders FROM cur
           WHERE order_date IS NOT NULL AND crate_type IN ('Plastic', 'Wood', 'Metal') GROUP BY 1, 2)
SELECT a.year, a.crate_type, a.orders, 100.0 * (a.orders - b.orders) / b.orders AS growth_pct
FROM y a LEFT JOIN y b ON a.crate_type = b.crate_type AND b.year = a.year - 1
