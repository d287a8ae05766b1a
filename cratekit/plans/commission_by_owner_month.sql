-- Commission per owner and order month on current orders and latest invoices.
WITH docs AS (
  SELECT doc_id, received_at, body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), occ AS (
  SELECT doc_id, received_at, unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i,
         unnest(range(1, CAST(json_array_length(j -> '$.data.invoices') AS BIGINT) + 1)) AS pos
  FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), raw AS (
  SELECT doc_id, received_at, pos, json_extract_string(i, '$.id') AS id, json_extract_string(i, '$.orderId') AS orderId,
         json_extract_string(i, '$.companyId') AS companyId, json_extract_string(i, '$.grossValue') AS g,
         json_extract_string(i, '$.vat') AS v
  FROM occ
), ups AS (
  SELECT id AS invoice_id, orderId AS order_id, companyId AS company_id,
         CASE WHEN regexp_full_match(g, '-?[0-9]+') THEN try_cast(g AS BIGINT) END AS gross_cents,
         CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN try_cast(v AS INTEGER) END AS vat_pct, doc_id
  FROM raw WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, doc_id DESC, pos DESC) = 1
), cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), jn AS (
  SELECT u.invoice_id, u.order_id, u.company_id AS invoice_company_id, u.gross_cents, u.vat_pct, u.doc_id,
         c.company_id, c.order_date, c.crate_type, c.salesowners,
         CAST(CAST(u.gross_cents AS DECIMAL(20,0)) * (100 - CAST(u.vat_pct AS BIGINT)) * 0.0001::DECIMAL(5,4) AS DECIMAL(22,4)) AS net_value
  FROM ups u JOIN cur c ON u.order_id = c.order_id
)
, lines AS (
  SELECT string_split(salesowners, ', ') AS l, net_value AS nv, strftime(order_date, '%Y-%m') AS year_month,
         trim(unnest(string_split(salesowners, ', ')), ' ') AS salesowner FROM jn WHERE salesowners IS NOT NULL
), r AS (SELECT *, coalesce(list_position(l, salesowner), 0) AS rank FROM lines)
SELECT salesowner, year_month,
       CAST(round(sum(CAST(CASE rank WHEN 1 THEN nv * 0.06 WHEN 2 THEN nv * 0.025 WHEN 3 THEN nv * 0.0095 ELSE 0 END AS DECIMAL(30,8))), 2) AS DOUBLE) AS commission
FROM r GROUP BY 1, 2
