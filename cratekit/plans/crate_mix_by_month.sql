-- Current orders per month with one count column per crate type.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT strftime(order_date, '%Y-%m') AS year_month, count_if(coalesce(crate_type = 'Plastic', false)) AS plastic, count_if(coalesce(crate_type = 'Wood', false)) AS wood,
       count_if(coalesce(crate_type = 'Metal', false)) AS metal, count_if(crate_type IS NULL OR crate_type NOT IN ('Plastic', 'Wood', 'Metal')) AS other
FROM cur WHERE order_date IS NOT NULL GROUP BY 1
