-- Distinct untrimmed comma-space owners per (company id, name), binary-sorted.
WITH p AS (
  SELECT company_id, company_name, unnest(string_split(salesowners, ', ')) AS o FROM crate_orders WHERE salesowners IS NOT NULL
), d AS (SELECT DISTINCT company_id, company_name, o FROM p WHERE o IS NOT NULL AND o <> '')
SELECT company_id, company_name, array_to_string(list_sort(list(o COLLATE "binary")), ', ') AS list_salesowners
FROM d GROUP BY company_id, company_name
