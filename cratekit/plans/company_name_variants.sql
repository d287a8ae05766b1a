-- Company ids with two or more name spellings on current orders.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, p AS (SELECT company_id, company_name, count(*) AS orders FROM cur WHERE company_id IS NOT NULL GROUP BY 1, 2)
SELECT company_id, company_name, orders, count(*) OVER (PARTITION BY company_id) AS spellings FROM p
QUALIFY count(*) OVER (PARTITION BY company_id) >= 2
