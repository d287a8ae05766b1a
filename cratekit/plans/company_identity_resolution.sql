-- Company ids linked through shared normalized names, transitively; group_id is the smallest id.
WITH RECURSIVE named AS (
  SELECT DISTINCT company_id,
         lower(regexp_replace(trim(nfc_normalize(company_name), ' ' || chr(9)), '[ \t]+', ' ', 'g')) AS norm
  FROM crate_orders WHERE company_id IS NOT NULL AND company_name IS NOT NULL
), edges AS (
  SELECT DISTINCT a.company_id AS a, b.company_id AS b FROM named a JOIN named b ON a.norm = b.norm
), nodes AS (
  SELECT DISTINCT company_id AS id FROM crate_orders WHERE company_id IS NOT NULL
), reach(id, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT e.b, r.other FROM reach r JOIN edges e ON r.id = e.a
), groups AS (
  SELECT id AS company_id, min(other) AS group_id FROM reach GROUP BY id
)
SELECT company_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
