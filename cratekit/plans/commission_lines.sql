-- One line per invoice row and comma-space-separated owner, rated by first position of the trimmed name.
WITH docs AS (
  SELECT body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), inv AS (
  SELECT unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), typed AS (
  SELECT json_extract_string(i, '$.id') AS invoice_id, json_extract_string(i, '$.orderId') AS order_id,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.grossValue'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.grossValue') AS BIGINT) END AS g,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.vat'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.vat') AS INTEGER) END AS v
  FROM inv
), net AS (
  SELECT t.invoice_id, t.order_id, string_split(o.salesowners, ', ') AS l,
         CAST(CAST(t.g AS DECIMAL(20,0)) * (100 - CAST(t.v AS BIGINT)) * 0.0001::DECIMAL(5,4) AS DECIMAL(22,4)) AS nv
  FROM typed t JOIN crate_orders o ON t.order_id = o.order_id
), lines AS (
  SELECT invoice_id, order_id, l, nv, trim(unnest(l), ' ') AS salesowner FROM net WHERE l IS NOT NULL
), ranked AS (
  SELECT *, CAST(coalesce(list_position(l, salesowner), 0) AS INTEGER) AS rank FROM lines
)
SELECT invoice_id, order_id, salesowner, rank,
       CAST(CASE rank WHEN 1 THEN nv * 0.06 WHEN 2 THEN nv * 0.025 WHEN 3 THEN nv * 0.0095 ELSE 0 END AS DECIMAL(30,8)) AS commission
FROM ranked
