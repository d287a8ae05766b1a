-- Every invoice of every valid document, typed: whole-number cents and VAT percent.
WITH docs AS (
  SELECT doc_id, body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), inv AS (
  SELECT doc_id, unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i FROM docs
  WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), raw AS (
  SELECT json_extract_string(i, '$.id') AS id, json_extract_string(i, '$.orderId') AS orderId,
         json_extract_string(i, '$.companyId') AS companyId, json_extract_string(i, '$.grossValue') AS grossValue,
         json_extract_string(i, '$.vat') AS vat
  FROM inv
)
SELECT id AS invoice_id, orderId AS order_id, companyId AS company_id,
       CASE WHEN regexp_full_match(grossValue, '-?[0-9]+') THEN try_cast(grossValue AS BIGINT) END AS gross_cents,
       CASE WHEN regexp_full_match(vat, '-?[0-9]+') THEN try_cast(vat AS INTEGER) END AS vat_pct
FROM raw
