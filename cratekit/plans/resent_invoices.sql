-- Invoice ids occurring more than once, and whether their raw content differs.
WITH docs AS (
  SELECT doc_id, body::JSON AS j FROM invoice_documents WHERE json_valid(body)
), occ AS (
  SELECT doc_id, unnest(CAST(j -> '$.data.invoices' AS JSON[])) AS i FROM docs WHERE json_type(j -> '$.data.invoices') = 'ARRAY'
), raw AS (
  SELECT doc_id, json_extract_string(i, '$.id') AS id,
         [json_extract_string(i, '$.orderId'), json_extract_string(i, '$.companyId'),
          json_extract_string(i, '$.grossValue'), json_extract_string(i, '$.vat')] AS content
  FROM occ
)
SELECT id AS invoice_id, count(*) AS occurrences, count(DISTINCT doc_id) AS documents,
       count(DISTINCT content) > 1 AS changed
FROM raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
