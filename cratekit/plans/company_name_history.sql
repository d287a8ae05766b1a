-- Runs of consecutive orders under one company name spelling.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, s AS (
  SELECT company_id, company_name, order_date, order_id,
         CASE WHEN lag(company_name) OVER w IS DISTINCT FROM company_name THEN 1 ELSE 0 END AS new_period
  FROM cur WHERE company_id IS NOT NULL AND company_name IS NOT NULL AND order_date IS NOT NULL
  WINDOW w AS (PARTITION BY company_id ORDER BY order_date, order_id)
), n AS (
  SELECT *, sum(new_period) OVER (PARTITION BY company_id ORDER BY order_date, order_id ROWS UNBOUNDED PRECEDING) AS period FROM s
), p AS (
  SELECT company_id, period, any_value(company_name) AS company_name, min(order_date) AS valid_from, count(*) AS orders FROM n GROUP BY 1, 2
)
SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY period) AS BIGINT) AS period, company_name, valid_from, lead(valid_from) OVER (PARTITION BY company_id ORDER BY period) AS valid_to, orders FROM p
