-- Unparseable documents, and invoices whose gross or VAT is not a whole number.
WITH docs AS (
  SELECT doc_id, body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), occ AS (
  SELECT doc_id, unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), raw AS (
  SELECT doc_id, json_extract_string(i, '$.id') AS invoice_id, json_extract_string(i, '$.grossValue') AS grossValue,
         json_extract_string(i, '$.vat') AS vat FROM occ
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(grossValue, '-?[0-9]+') THEN try_cast(grossValue AS BIGINT) END AS g,
            CASE WHEN regexp_full_match(vat, '-?[0-9]+') THEN try_cast(vat AS INTEGER) END AS v FROM raw
)
SELECT doc_id, NULL::VARCHAR AS invoice_id, NULL::VARCHAR AS grossValue, NULL::VARCHAR AS vat, 'bad_document' AS reason
FROM invoice_documents WHERE NOT json_valid(body)
UNION ALL
SELECT doc_id, invoice_id, grossValue, vat, CASE WHEN g IS NULL THEN 'bad_gross' ELSE 'bad_vat' END
FROM typed WHERE g IS NULL OR v IS NULL
