-- Days since the company's previous order in (date, order id) order.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT company_id, order_id, order_date,
       CAST(order_date - lag(order_date) OVER (PARTITION BY company_id ORDER BY order_date, order_id) AS INTEGER) AS gap_days
FROM cur WHERE company_id IS NOT NULL AND order_date IS NOT NULL
