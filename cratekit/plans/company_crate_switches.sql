-- Years in which a company's dominant crate type changed from its previous year with orders.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), counts AS (
  SELECT company_id, CAST(year(order_date) AS INTEGER) AS year, crate_type, count(*) AS n FROM cur
  WHERE company_id IS NOT NULL AND order_date IS NOT NULL AND crate_type IN ('Plastic', 'Wood', 'Metal') GROUP BY ALL
), dominant AS (
  SELECT *, sum(n) OVER (PARTITION BY company_id, year) AS orders FROM counts
  QUALIFY row_number() OVER (PARTITION BY company_id, year ORDER BY n DESC, crate_type) = 1
), switches AS (
  SELECT company_id, year, lag(crate_type) OVER (PARTITION BY company_id ORDER BY year) AS previous_crate,
         crate_type AS new_crate, n / orders AS new_share, CAST(orders AS BIGINT) AS orders
  FROM dominant
)
SELECT * FROM switches WHERE previous_crate IS NOT NULL AND previous_crate <> new_crate
