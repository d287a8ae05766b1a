-- Each invoice occurrence joined to every order row with its id; VAT as a share of gross.
WITH docs AS (
  SELECT doc_id, body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), inv AS (
  SELECT unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), typed AS (
  SELECT json_extract_string(i, '$.id') AS invoice_id, json_extract_string(i, '$.orderId') AS order_id,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.grossValue'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.grossValue') AS BIGINT) END AS g,
         CASE WHEN regexp_full_match(json_extract_string(i, '$.vat'), '-?[0-9]+') THEN try_cast(json_extract_string(i, '$.vat') AS INTEGER) END AS v
  FROM inv
)
SELECT t.invoice_id, t.order_id, o.salesowners,
       CAST(CAST(t.g AS DECIMAL(20,0)) * (100 - CAST(t.v AS BIGINT)) * 0.0001::DECIMAL(5,4) AS DECIMAL(22,4)) AS net_value
FROM typed t JOIN crate_orders o ON t.order_id = o.order_id
