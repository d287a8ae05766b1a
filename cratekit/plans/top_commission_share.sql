-- Ten owners with the highest total commission and their share of all of it.
WITH docs AS (
  SELECT body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), inv AS (
  SELECT unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), typed AS (
  SELECT json_extract_string(i, '$.orderId') AS order_id,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.grossValue'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.grossValue') AS BIGINT) END AS g,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.vat'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.vat') AS INTEGER) END AS v
  FROM inv
), net AS (
  SELECT string_split(o.salesowners, ', ') AS l,
         CAST(CAST(t.g AS DECIMAL(20,0)) * (100 - CAST(t.v AS BIGINT)) * 0.0001::DECIMAL(5,4) AS DECIMAL(22,4)) AS nv
  FROM typed t JOIN crate_orders o ON t.order_id = o.order_id
), lines AS (
  SELECT l, nv, trim(unnest(l), ' ') AS salesowner FROM net WHERE l IS NOT NULL
), ranked AS (
  SELECT *, coalesce(list_position(l, salesowner), 0) AS rank FROM lines
), totals AS (
  SELECT salesowner,
         CAST(round(sum(CAST(CASE rank WHEN 1 THEN nv * 0.06 WHEN 2 THEN nv * 0.025 WHEN 3 THEN nv * 0.0095 ELSE 0 END AS DECIMAL(30,8))), 2) AS DOUBLE) AS total_commission
  FROM ranked GROUP BY salesowner
)
SELECT CAST(row_number() OVER (ORDER BY total_commission DESC, salesowner) AS INTEGER) AS position, salesowner, total_commission,
       100 * total_commission / (SELECT sum(total_commission) FROM totals WHERE total_commission IS NOT NULL) AS share_pct
FROM totals WHERE total_commission IS NOT NULL ORDER BY total_commission DESC, salesowner LIMIT 10
