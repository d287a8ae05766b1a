-- Each company's most ordered crate type, ties alphabetical, and its share.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
, n AS (SELECT company_id, crate_type, count(*) AS c FROM cur WHERE company_id IS NOT NULL AND crate_type IN ('Plastic', 'Wood', 'Metal') GROUP BY 1, 2)
SELECT company_id, crate_type AS top_crate, c AS top_orders, c / sum(c) OVER (PARTITION BY company_id) AS share FROM n
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY c DESC, crate_type) = 1
