-- Commission paid on every order row and invoice copy minus commission due on
-- current orders and latest invoice versions, per owner.
WITH docs AS (
  SELECT doc_id, received_at, body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), occ AS (
  SELECT doc_id, received_at, unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i,
         unnest(range(1, CAST(json_array_length(j -> '$.data.invoices') AS BIGINT) + 1)) AS pos
  FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), raw AS (
  SELECT doc_id, received_at, pos, json_extract_string(i, '$.id') AS id, json_extract_string(i, '$.orderId') AS order_id,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.grossValue'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.grossValue') AS BIGINT) END AS g,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.vat'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.vat') AS INTEGER) END AS v
  FROM occ
), ups AS (
  SELECT * FROM raw WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, doc_id DESC, pos DESC) = 1
), cur AS (
  SELECT * FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), paid_net AS (
  SELECT string_split(o.salesowners, ', ') AS l, CAST(CAST(r.g AS DECIMAL(20,0)) * (100 - CAST(r.v AS BIGINT)) * 0.0001::DECIMAL(5,4) AS DECIMAL(22,4)) AS nv
  FROM raw r JOIN crate_orders o ON r.order_id = o.order_id
), due_net AS (
  SELECT string_split(o.salesowners, ', ') AS l, CAST(CAST(u.g AS DECIMAL(20,0)) * (100 - CAST(u.v AS BIGINT)) * 0.0001::DECIMAL(5,4) AS DECIMAL(22,4)) AS nv
  FROM ups u JOIN cur o ON u.order_id = o.order_id
), paid_lines AS (
  SELECT l, nv, trim(unnest(l), ' ') AS salesowner FROM paid_net WHERE l IS NOT NULL
), due_lines AS (
  SELECT l, nv, trim(unnest(l), ' ') AS salesowner FROM due_net WHERE l IS NOT NULL
), paid AS (
  SELECT salesowner, sum(CAST(CASE coalesce(list_position(l, salesowner), 0) WHEN 1 THEN nv * 0.06 WHEN 2 THEN nv * 0.025 WHEN 3 THEN nv * 0.0095 ELSE 0 END AS DECIMAL(30,8))) AS p
  FROM paid_lines GROUP BY 1
), due AS (
  SELECT salesowner, sum(CAST(CASE coalesce(list_position(l, salesowner), 0) WHEN 1 THEN nv * 0.06 WHEN 2 THEN nv * 0.025 WHEN 3 THEN nv * 0.0095 ELSE 0 END AS DECIMAL(30,8))) AS d
  FROM due_lines GROUP BY 1
)
SELECT coalesce(paid.salesowner, due.salesowner) AS salesowner,
       CAST(round(coalesce(p, 0), 2) AS DOUBLE) AS paid, CAST(round(coalesce(d, 0), 2) AS DOUBLE) AS due,
       CAST(round(coalesce(p, 0) - coalesce(d, 0), 2) AS DOUBLE) AS excess
FROM paid FULL OUTER JOIN due ON paid.salesowner = due.salesowner
