-- Companies whose last order is before 2025-07-01, as of 2026-07-01.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, f AS (SELECT company_id, count(*) AS orders, max(order_date) AS last_order FROM cur WHERE company_id IS NOT NULL GROUP BY 1)
SELECT company_id, last_order, CAST(DATE '2026-07-01' - last_order AS INTEGER) AS days_since, orders FROM f
WHERE last_order IS NOT NULL AND last_order < DATE '2025-07-01'
