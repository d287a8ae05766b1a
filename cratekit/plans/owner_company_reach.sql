-- Distinct companies and orders per owner on current orders.
WITH cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), lst AS (
  SELECT *, coalesce(list_filter(list_transform(string_split(salesowners, ','), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> ''), []) AS owners FROM cur
)
, p AS (SELECT order_id, company_id, unnest(owners) AS salesowner FROM lst)
SELECT salesowner, count(DISTINCT company_id) AS companies, count(DISTINCT order_id) AS orders FROM p GROUP BY 1
