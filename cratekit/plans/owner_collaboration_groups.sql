-- Owners linked through shared current orders, transitively; group_id is the smallest owner text.
WITH RECURSIVE cur AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
                 THEN try_cast('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2) AS DATE) END AS order_date
  FROM crate_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
), lst AS (
  SELECT order_id, list_distinct(coalesce(list_filter(list_transform(string_split(salesowners, ','), lambda x: trim(x, ' ' || chr(9))), lambda x: x <> ''), [])) AS owners FROM cur
), members AS (
  SELECT DISTINCT order_id, unnest(owners) AS owner FROM lst
), edges AS (
  SELECT DISTINCT a.owner AS a, b.owner AS b FROM members a JOIN members b ON a.order_id = b.order_id
), nodes AS (
  SELECT DISTINCT owner AS id FROM members
), reach(id, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT e.b, r.other FROM reach r JOIN edges e ON r.id = e.a
), groups AS (
  SELECT id AS salesowner, min(other COLLATE "binary") AS group_id FROM reach GROUP BY id
)
SELECT salesowner, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
