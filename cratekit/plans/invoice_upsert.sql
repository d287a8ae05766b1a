-- Latest occurrence per invoice id: latest document, then larger doc_id, then later position.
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
)
SELECT id AS invoice_id, orderId AS order_id, companyId AS company_id,
       CASE WHEN regexp_full_match(g, '-?[0-9]+') THEN try_cast(g AS BIGINT) END AS gross_cents,
       CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN try_cast(v AS INTEGER) END AS vat_pct,
       doc_id
FROM raw WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, doc_id DESC, pos DESC) = 1
